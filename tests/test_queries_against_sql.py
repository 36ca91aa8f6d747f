"""Tests that each query has a scalable plan and exactly matches its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from deedhouse.catalog import find_queries
from deedhouse.plans import plain_sql, sales_load
from tests.comparing import assert_equals_sql
from tests.plans import assert_scalable_plan

QUERIES = find_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".plain_sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


EXACT = [name for name in QUERIES if get_reference_sql(name)]


def check_query(spark, name: str, data_dir: str) -> int:
    """Validate the query plan, compare the result with any reference SQL, and return the row count."""
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable_plan(result_df)
    return (
        assert_equals_sql(result_df, get_reference_sql(name), data_dir)
        if name in EXACT
        else len(result_df.collect())
    )


@pytest.fixture(scope="module")
def checked(spark, request):
    """Return a function that checks a query on a data directory, including the plans of its intermediate writes.

    Queries on small tables leave most cores idle, so the first call per directory runs all selected ones concurrently.
    """
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checked" in item.fixturenames
    }
    write_parquet = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_scalable_plan(writer._df)
        write_parquet(writer, path)

    @cache
    def run_checks(data_dir):
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
            patch.setattr(DataFrameWriter, "parquet", check_and_write)
            return {
                name: pool.submit(check_query, spark, name, data_dir)
                for name in sorted(selected_queries)
            }

    return lambda name, data_dir: run_checks(data_dir)[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_county_tables(checked, small_dir, name):
    checked(name, small_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(checked, odd_dir, name):
    assert checked(name, odd_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(checked, empty_dir, name):
    assert checked(name, empty_dir) == 0 or name in EXACT


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parcel_merge_matches_reference_sql_except_surrogate_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    merged_df = QUERIES["dim_parcel_merge"](spark, data_dir)
    assert_equals_sql(
        merged_df.drop("id"),
        f"SELECT * EXCLUDE (id) FROM ({plain_sql.MERGED_PARCELS})",
        data_dir,
    )

    rows = merged_df.collect()
    assert len({row.id for row in rows}) == len(rows)
    assert min(row.id for row in rows if row.is_new) > max(
        row.id for row in rows if not row.is_new
    )
    assert set(QUERIES["dim_parcel_merge"](spark, data_dir).collect()) == set(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rejects_match_reference_sql_and_include_raw_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rejects_df = QUERIES["warehouse_rejects"](spark, data_dir).filter("raw IS NOT NULL")
    assert assert_equals_sql(rejects_df.drop("raw"), plain_sql.REJECT_REASONS, data_dir)


@pytest.mark.parametrize("name", ["missing_residential", "missing_site"])
def test_work_lists_are_sorted_by_parcel_id_descending(
    spark, small_dir, settings, name
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    parcel_ids = [row.parcel_id for row in QUERIES[name](spark, small_dir).collect()]
    assert parcel_ids == sorted(parcel_ids, reverse=True)


@pytest.mark.parametrize("name", ["load_sales"])
def test_load_matches_reference_sql_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, settings, name
):
    monkeypatch.setattr(sales_load, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_equals_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", ["sale_history_typing", "sales_csv_export"])
def test_results_do_not_depend_on_time_zone_or_ansi_mode(
    spark, odd_dir, settings, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_equals_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)
