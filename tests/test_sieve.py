"""Tests for pre-filtering joins with too many keys to broadcast: all matches are kept, few other rows are shuffled."""

import re

import pytest
from pyspark.sql.functions import col

from deedhouse.operators import sieve
from deedhouse.operators.sieve import KeyFilter
from deedhouse.plans import queries
from deedhouse.plans.sales_load import load_staged_sales
from deedhouse.schemas import DIM_PARCEL, FACT_SALES, SALES_UPLOAD
from tests.building import row_multiset, sale, staged
from tests.plans import assert_scalable_plan, get_executed_plan


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(500_000).selectExpr(
        "id", "date_from_unix_date(CAST(id % 9000 AS INT)) AS day", "id % 10 AS lot"
    )
    filtered_df = KeyFilter(df.filter("lot = 0").select("id", "day"), 50_000).sift(df)
    counts_by_match = dict(filtered_df.groupBy(col("lot") == 0).count().collect())
    assert (
        counts_by_match[True] == 50_000
        and counts_by_match.get(False, 0) < 450_000 / 500
    )
    assert (
        filtered_df.columns == df.columns
        and "hashpartitioning" not in get_executed_plan(filtered_df)
    )
    assert_scalable_plan(filtered_df)


def test_key_filter_handles_nulls_duplicates_type_mismatch_and_empty_keys(spark):
    keys_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, "b"), (2, None)], "id bigint, name string"
    )
    matching_rows = [("a", 1), ("a", 1), ("b", None), (None, 2)]
    df = spark.createDataFrame(
        [*matching_rows, ("a", 2), (None, None)], "name string, id int"
    )
    assert row_multiset(KeyFilter(keys_df, 4).sift(df)) == {
        ("a", 1): 2,
        ("b", None): 1,
        (None, 2): 1,
    }
    assert KeyFilter(keys_df.limit(0), 0).sift(df).isEmpty()


def test_key_filter_size_is_capped_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_ADDRESS_BITS", 11)
    df = spark.range(100_000)
    capped_filter = KeyFilter(spark.range(30_000), 30_000)
    counts_by_match = dict(
        capped_filter.sift(df).groupBy(col("id") < 30_000).count().collect()
    )
    assert counts_by_match[True] == 30_000 and counts_by_match[False] < 70_000 / 5
    assert sum(len(row.sieve_words) for row in capped_filter._arrays.collect()) == 2**11
    assert KeyFilter(spark.range(40_000), 40_000).sift(df) is df
