"""Approximate aggregations using fixed-size sketches, which shuffle a few kilobytes per group instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    year,
)

from deedhouse.analytics.prices import get_priced_sales
from deedhouse.functions.owners import normalize_owner_name
from deedhouse.operators.facts import filter_dated

# Quantile rank error is at most 0.1% of the group size; distinct count error is about 1%.
_QUANTILE_ACCURACY = 1000
_HLL_LG_CONFIG_K = 13
_SKETCH_MERGE_GROUPS = 1000


def estimate_price_quantiles(
    facts: DataFrame,
    parcels: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate price percentiles, returning one row per municipality, year and percentile."""
    keys = ["municipality", "sale_year"]
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("sales_amount").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    quantiles = (
        get_priced_sales(facts, parcels)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_sales"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    exploded = quantiles.select(
        *keys, "n_sales", explode("estimates").alias("percentile", "approx_amount")
    )
    return exploded.select(*keys, "percentile", "n_sales", "approx_amount")


def estimate_distinct_buyers(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Estimate distinct buyer counts per municipality and for the county, by year and across all years (null year).

    HyperLogLog sketches are built once, by municipality and year, then unioned to produce the coarser levels.
    """
    keys = ["municipality", "sale_year"]
    sales = filter_dated(facts).withColumns(
        {
            "sale_year": year("sales_date"),
            "buyer": normalize_owner_name(col("owner_name")),
        }
    )
    base_sketches = (
        sales.dropna(subset="buyer")
        .join(parcels, "id")
        .groupBy(*keys)
        .agg(
            count("*").alias("n_sales"),
            hll_sketch_agg("buyer", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    cubed = base_sketches.cube(*keys).agg(
        when(grouping("municipality") == 1, "county")
        .otherwise("municipality")
        .alias("area_level"),
        F.sum("n_sales").alias("n_sales"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return cubed.select("area_level", *keys, "n_sales", "approx_buyers")


def find_frequent_keys(
    staged: DataFrame,
    columns: Sequence[str] = ("parcel_id", "owner_name"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values that occur in at least `min_share` of the rows. Values up to 20% below that may also be returned.

    The frequent-items sketch is sized to keep each count's error within `min_share / 10` of the row count. Per-task
    sketches are merged in two stages so that no single task has to read them all.
    """
    n_candidates = lit(int(1.25 / min_share) + 1)
    n_tracked = lit(int(35 / min_share))
    unpivoted = staged.unpivot([], list(columns), "column_name", "value")
    with_merge_group = unpivoted.withColumn(
        "merger", spark_partition_id() % _SKETCH_MERGE_GROUPS
    )
    partial_sketches = with_merge_group.groupBy("column_name", "merger").agg(
        count("*").alias("n_rows"),
        call_function("approx_top_k_accumulate", col("value"), n_tracked).alias(
            "sketch"
        ),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        call_function("approx_top_k_combine", col("sketch"), n_tracked).alias("sketch"),
    )
    candidates = merged.select(
        "*", inline(call_function("approx_top_k_estimate", col("sketch"), n_candidates))
    )
    frequent = candidates.filter(
        col("item").isNotNull() & (col("count") >= 0.9 * min_share * col("n_rows"))
    )
    return frequent.select(
        "column_name", col("item").alias("key_value"), col("count").alias("approx_rows")
    )
