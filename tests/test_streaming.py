"""Tests that streaming jobs match the single-batch result across multiple micro-batches and crash recovery."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    SALES_UPLOAD,
    SITE_ATTRIBUTES,
)
from deedhouse.sources.tables import attach_tables, stream_parquet, stream_table
from deedhouse.sources.warehouse import Transaction
from deedhouse.streaming import pages, plain_sql
from tests.building import arrow_table, row_multiset, page, sale, staged
from tests.comparing import assert_equals_sql
from tests.odd_tables import generate_edge_case_rows
from tests.stopping import crash_after, crash_before

ROWS = generate_edge_case_rows()


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Feed a job the edge-case tables in three batches, crashing just before its second commit and after its third."""

    def run_in_batches(job, *tables, in_order=False):
        def run_to_completion():
            streams = [
                stream_parquet(spark, str(tmp_path / table.name), table)
                for table in tables
            ]
            job(*streams, warehouse).awaitTermination()

        for (start, end), failing_commit in [
            ((0, 100), None),
            ((100, 200), crash_before),
            ((200, None), crash_after),
        ]:
            for table in tables:
                rows = (
                    ROWS[table]
                    if in_order
                    else random.Random(8).sample(ROWS[table], len(ROWS[table]))
                )
                (tmp_path / table.name).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(table, rows[start:end]),
                    tmp_path / table.name / f"{start}.parquet",
                )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Transaction, "commit", failing_commit)
                    run_to_completion()
            run_to_completion()

    return run_in_batches


def test_skewed_parcel_join_is_spread_across_tasks(
    spark, warehouse, data_folder, settings, monkeypatch
):
    monkeypatch.setattr(pages, "SALES_PER_LANE", 10)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows_by_table = {
        SALES_UPLOAD: staged(*[sale("1")] * 400),
        CAPTURED_PAGES: [page(n, "site", "", "1") for n in range(3)],
    }
    data_dir = data_folder(rows_by_table)
    pages.match_sales_to_pages(
        *[stream_table(spark, data_dir, table) for table in rows_by_table], warehouse
    ).awaitTermination()
    matches_df = warehouse.read(pages.SALE_PAGE_MATCHES)
    assert row_multiset(matches_df, "src_seq", "page_id") == {
        (seq, n): 1 for seq in range(1, 401) for n in range(3)
    }
    assert max(row_multiset(matches_df.selectExpr("input_file_name()")).values()) < 400


def test_site_pages_enrich_pending_parcels(run, warehouse, odd_dir):
    attach_tables(warehouse, odd_dir, DIM_PARCEL)
    run(pages.enrich_sites, CAPTURED_PAGES, in_order=True)
    columns = ["id", "parcel_id", *SITE_ATTRIBUTES, "last_modified_date", "page_id"]
    parcels_df = warehouse.read(DIM_PARCEL, lineage=True).select(columns)
    assert_equals_sql(parcels_df, plain_sql.STREAM_SITE_ENRICHMENT, odd_dir)


def test_late_arriving_sales_and_pages_are_matched(run, warehouse, odd_dir):
    run(pages.match_sales_to_pages, SALES_UPLOAD, CAPTURED_PAGES)
    assert_equals_sql(
        warehouse.read(pages.SALE_PAGE_MATCHES),
        plain_sql.STREAM_SALE_PAGE_MATCH,
        odd_dir,
    )


def test_late_arriving_attempt_can_merge_two_capture_bursts(run, warehouse, odd_dir):
    run(pages.log_capture_bursts, CAPTURED_PAGES)
    assert_equals_sql(
        warehouse.read(pages.CAPTURE_BURSTS), plain_sql.STREAM_CAPTURE_RETRIES, odd_dir
    )
