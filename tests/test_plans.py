"""Tests for the query plan properties that let jobs scale to large and skewed tables."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import median, row_number, udf

from deedhouse.analytics.queries import monthly_price_trend
from deedhouse.extract.results import result_records
from deedhouse.extract.site import owner_histories, extract_site_blocks
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.records import filter_valid
from deedhouse.plans.sales_load import load_staged_sales
from deedhouse.schemas import CAPTURED_PAGES, DIM_PARCEL, FACT_SALES, SALES_UPLOAD
from deedhouse.sources.tables import attach_tables, table_path
from tests.building import sale, staged
from tests.plans import assert_scalable_plan, get_final_plan, get_executed_plan


@pytest.mark.parametrize(
    "flawed",
    [
        lambda df: df.crossJoin(df),
        lambda df: df.select(udf(lambda value: value, "bigint")("id")),
        lambda df: df.select(row_number().over(Window.orderBy("id"))),
        lambda df: df.agg(median("id")),
    ],
)
def test_plan_check_detects_each_antipattern(spark, flawed):
    with pytest.raises(AssertionError):
        assert_scalable_plan(flawed(spark.range(10, numPartitions=2)))


def test_join_groups_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    columns = ["nullif(if(id % 3 = 0, 0, id), 1) AS key", "xxhash64(id) AS x"]
    df = spark.range(90_000, numPartitions=8).selectExpr(*columns)
    below_max_df = join_groups(
        df, df.groupBy("key").agg(F.max("x").alias("top")), ["key"]
    ).filter("x < top")
    assert "skew=true" in get_final_plan(below_max_df.groupBy("key").count())


def test_median_report_scans_facts_once_with_pushdown_and_column_pruning(
    spark, small_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = re.findall(
        r"FileScan.*fact_sales.*", get_final_plan(monthly_price_trend(spark, small_dir))
    )
    assert "GreaterThan(sales_amount,0.00)" in scan
    assert "owner_name" not in scan


def test_small_load_filters_stored_tables_before_any_shuffle(
    warehouse, frame, small_dir, settings, written_plans
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    attach_tables(warehouse, small_dir, DIM_PARCEL, FACT_SALES)
    load_staged_sales(
        warehouse, frame(SALES_UPLOAD, staged(sale("1", date(2020, 1, 15)))), "load"
    )
    for table, pushed_filter in [
        (DIM_PARCEL, "(parcel_id,1)"),
        (FACT_SALES, "(sales_date,2020-01-15)"),
    ]:
        (plan,) = [plan for plan in written_plans if f"{table.name}.parquet" in plan]
        above_scan, _ = plan.split(f"{table.name}.parquet")
        assert re.findall(r"\w*Exchange|\w+Join", above_scan)[-1] == "BroadcastHashJoin"
        assert f"GreaterThanOrEqual{pushed_filter}" in plan


@pytest.mark.parametrize(
    "extract",
    [
        lambda pages: filter_valid(result_records(pages)).filter(
            "sales_date > '2020-01-01'"
        ),
        lambda pages: extract_site_blocks(pages).filter("municipality IS NOT NULL"),
        owner_histories,
    ],
)
def test_extractors_parse_each_page_once_without_shuffle(
    spark, small_dir, settings, extract
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        extract(spark.read.parquet(table_path(small_dir, CAPTURED_PAGES)))
    )
    assert plan.count("script|style") == 1
    assert "EqualTo(page_kind" in plan
    assert "Exchange" not in plan
