"""A repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing only sales of the same parcel controls for changes in the mix of properties sold.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    log,
    year,
)

from deedhouse.analytics.resales import get_purchases_with_next_sale
from deedhouse.session import register_module_by_value

register_module_by_value(__name__)

BASE_INDEX = 100.0

_YEAR_PAIR_KEYS = ("school_district", "buy_year", "sell_year")


def compute_district_index(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute a yearly price index per school district.

    The index is 100 in the year with the most resale pairs, and null for years that no resales connect to that year.
    Least squares needs only the resale count and total log return for each pair of years. Spark pre-aggregates the
    facts to those totals, so the cost of each district's fit depends only on the number of years.
    """
    return _fit_indexes(
        _aggregate_by_year_pair(facts, parcels.dropna(subset="school_district"))
    )


def compute_district_and_county_indexes(
    facts: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return the `compute_district_index` rows plus a county-wide index under a null district.

    The county-wide index covers all parcels, including those without a district.
    """
    spans = _aggregate_by_year_pair(facts, parcels)
    district = col("school_district")
    with_county = spans.withColumn(
        "school_district", explode(array_distinct(array(district, lit(None))))
    )
    return _fit_indexes(
        with_county.groupBy(*_YEAR_PAIR_KEYS)
        .sum("n_pairs", "growth")
        .toDF(*spans.columns)
    )


def _aggregate_by_year_pair(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    year_cols = {"buy_year": year("buy_date"), "sell_year": year("sell_date")}
    resales = (
        get_purchases_with_next_sale(facts)
        .withColumns(year_cols)
        .where(col("sell_year") > col("buy_year"))
    )
    log_return = log(
        col("sell_amount").cast("double") / col("buy_amount").cast("double")
    )
    return (
        resales.join(parcels, "id")
        .groupBy(*_YEAR_PAIR_KEYS)
        .agg(count("*").alias("n_pairs"), F.sum(log_return).alias("growth"))
    )


def _fit_indexes(spans: DataFrame) -> DataFrame:
    return spans.groupBy("school_district").applyInPandas(
        _fit_district_index,
        "school_district string, sale_year int, n_pairs bigint, price_index double",
    )


def _fit_district_index(spans: pd.DataFrame) -> pd.DataFrame:
    years = np.union1d(spans.buy_year, spans.sell_year)
    buy_idx = np.searchsorted(years, spans.buy_year)
    sell_idx = np.searchsorted(years, spans.sell_year)
    adjacency = np.zeros((len(years), len(years)), dtype=np.int64)
    adjacency[buy_idx, sell_idx] = adjacency[sell_idx, buy_idx] = spans.n_pairs
    n_pairs = adjacency.sum(axis=1)
    net_growth = np.bincount(sell_idx, spans.growth, len(years)) - np.bincount(
        buy_idx, spans.growth, len(years)
    )

    base_idx = n_pairs.argmax()
    fit_mask = _find_connected_component(base_idx, adjacency)
    fit_mask[base_idx] = False
    log_index = np.full(len(years), np.nan)
    log_index[base_idx] = 0.0
    log_index[fit_mask] = np.linalg.solve(
        (np.diag(n_pairs) - adjacency)[np.ix_(fit_mask, fit_mask)], net_growth[fit_mask]
    )
    return pd.DataFrame(
        {
            "school_district": spans.school_district.iloc[0],
            "sale_year": years,
            "n_pairs": n_pairs,
            "price_index": BASE_INDEX * np.exp(log_index),
        }
    )


def _find_connected_component(start: int, adjacency: np.ndarray) -> np.ndarray:
    visited = np.arange(len(adjacency)) == start
    while (frontier := adjacency[visited].any(axis=0) & ~visited).any():
        visited |= frontier
    return visited
