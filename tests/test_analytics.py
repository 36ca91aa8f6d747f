"""Tests for reports with no exact SQL equivalent, and for comparable sales when markets are split into bands."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from deedhouse.analytics import plain_sql, queries, sketches
from deedhouse.analytics.comparables import find_comparable_sales
from deedhouse.analytics.price_index import compute_district_index
from deedhouse.functions.plain_sql import owner
from deedhouse.schemas import DIM_PARCEL, FACT_SALES, RESIDENTIAL_DETAILS
from deedhouse.sources.tables import read_tables
from tests.comparing import assert_equals_sql, run_sql
from tests.odd_tables import write_tables


def sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def crowded_market(tmp_path_factory):
    """A skewed market with distance ties: a third of the sales share a parcel, and a third share an area and date."""
    rng = random.Random(7)
    ids = range(500)
    areas = {n: 1000 if n < 250 else 10 * rng.randrange(60, 160) for n in ids}
    start_date = date(1969, 1, 1)
    sales = [(0, rng.randrange(900)) for _ in range(300)] + [
        (n, 400) for n in range(250)
    ]
    sales += [(rng.choice(ids), 5 * rng.randrange(300)) for _ in range(400)] + [
        (n, 401) for n in range(250, 350)
    ]
    rows = {
        DIM_PARCEL: [{"id": n, "municipality": "Elm"} for n in ids],
        RESIDENTIAL_DETAILS: [
            {"id": n, "style": "ROW", "base_area": str(areas[n])} for n in ids
        ],
        FACT_SALES: [
            {
                "id": n,
                "sales_date": start_date + timedelta(day),
                "sales_amount": Decimal(day + 1),
            }
            for n, day in sales
        ],
    }
    return write_tables(tmp_path_factory.mktemp("market"), rows)


@pytest.mark.parametrize("sales_per_task", [7, 100, 10_000])
def test_comparables_match_all_pairs_sql_at_any_band_size(
    spark, crowded_market, sales_per_task
):
    tables = read_tables(
        spark, crowded_market, FACT_SALES, DIM_PARCEL, RESIDENTIAL_DETAILS
    )
    assert_equals_sql(
        find_comparable_sales(*tables, sales_per_task=sales_per_task),
        plain_sql.COMPARABLE_SALES,
        crowded_market,
    )


def test_price_index_matches_least_squares_over_all_pairs(spark, medium_dir):
    pairs_by_district = defaultdict(list)
    for district, *pair in sql_rows(
        f"""SELECT school_district, year(buy_date) AS a, year(sell_date) AS b, ln(sell_amount / buy_amount)
            FROM ({plain_sql.REPEAT_SALE_PAIRS}) JOIN dim_parcel USING (id)
            WHERE a < b AND school_district IS NOT NULL""",
        medium_dir,
    ):
        pairs_by_district[district].append(pair)

    expected = {}
    for district, resales in pairs_by_district.items():
        pair_counts = Counter(
            year for buy_year, sell_year, _ in resales for year in (buy_year, sell_year)
        )
        years = sorted(pair_counts)
        base_year = max(years, key=pair_counts.get)
        connected = {base_year}
        for _ in years:
            connected |= {
                year
                for *pair_years, _ in resales
                if connected.intersection(pair_years)
                for year in pair_years
            }
        design = np.array(
            [
                [(year == sell_year) - (year == buy_year) for year in years]
                for buy_year, sell_year, _ in resales
            ]
        )
        log_levels = dict(
            zip(
                years,
                np.linalg.lstsq(design, [log_return for *_, log_return in resales])[0],
            )
        )
        for year in years:
            index = (
                pytest.approx(100 * math.exp(log_levels[year] - log_levels[base_year]))
                if year in connected
                else None
            )
            expected[district, year] = (pair_counts[year], index)

    assert {
        row[:2]: row[2:]
        for row in queries.repeat_sales_index(spark, medium_dir).collect()
    } == expected


def test_price_index_is_null_for_years_disconnected_from_base_year(frame):
    sales = [(1, 2000, 100), (1, 2001, 150), (2, 2010, 100), (2, 2011, 300)]
    sales_df = frame(
        FACT_SALES,
        [
            {"id": n, "sales_date": date(y, 1, 1), "sales_amount": Decimal(a)}
            for n, y, a in sales
        ],
    )
    parcels_df = frame(DIM_PARCEL, [{"id": n, "school_district": ""} for n in (1, 2)])
    index = dict(
        compute_district_index(sales_df, parcels_df)
        .select("sale_year", "price_index")
        .collect()
    )
    assert index == {2000: 100, 2001: pytest.approx(150), 2010: None, 2011: None}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT municipality, sale_year, list(amount ORDER BY amount) FROM ({plain_sql.PRICED_SALES}) GROUP BY 1, 2"
    amounts = {
        (municipality, year): sorted_amounts
        for municipality, year, sorted_amounts in sql_rows(sql, data_dir)
    }
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts)
    for municipality, year, percentile, n_sales, estimate in rows:
        sorted_amounts = amounts[municipality, year]
        min_rank = max(n_sales * (percentile - 1) // 100, 1)
        max_rank = math.ceil(n_sales * (percentile + 1) / 100)
        assert n_sales == len(sorted_amounts)
        assert sorted_amounts[min_rank - 1] <= estimate <= sorted_amounts[max_rank - 1]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_distinct_buyers_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT if(grouping(municipality) = 1, 'county', 'municipality'), municipality, y,
               count(*), count(DISTINCT buyer)
        FROM (SELECT municipality, year(sales_date) AS y, {owner()} AS buyer FROM fact_sales JOIN dim_parcel USING (id))
        WHERE y IS NOT NULL AND buyer IS NOT NULL GROUP BY CUBE (municipality, y)"""
    expected = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05))
        for row in sql_rows(sql, data_dir)
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_distinct_buyers(spark, data_dir).collect()
    } == expected


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 305 THEN '' WHEN id % 1000 < 308 THEN 'too rare'
                  WHEN id % 1000 >= 400 THEN CAST(id AS STRING) END"""
    staged_df = spark.range(200_000).selectExpr(
        f"{key_expr} AS parcel_id", "CAST(NULL AS STRING) AS owner_name"
    )
    actual = {
        row[:2]: row.approx_rows
        for row in sketches.find_frequent_keys(staged_df).collect()
    }
    assert actual == pytest.approx(
        {("parcel_id", "hot"): 60_000, ("parcel_id", ""): 1000}, abs=200
    )
