"""Extraction queries over all captured pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from deedhouse.extract import pages, results, site
from deedhouse.operators.details import find_parcels_missing_site
from deedhouse.operators.records import filter_valid
from deedhouse.schemas import CAPTURED_PAGES, DIM_PARCEL, REJECTS, SALE_COLUMNS
from deedhouse.sources.folders import materialize
from deedhouse.sources.tables import read_table, read_tables, create_dry_run_warehouse


def result_pages_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed sales from all result pages. Write malformed grid rows to a dry-run warehouse's rejects table."""
    records = materialize(
        results.result_records(read_table(spark, data_dir, CAPTURED_PAGES))
    )
    with create_dry_run_warehouse(spark, data_dir).transaction(
        "extract-results"
    ) as transaction:
        transaction.append(REJECTS, results.build_result_rejects(records))
    return filter_valid(records).select("page_id", "row_pos", *SALE_COLUMNS)


def site_block_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eleven fields from every site page."""
    return site.extract_site_blocks(read_table(spark, data_dir, CAPTURED_PAGES)).drop(
        "captured_at"
    )


def owner_history_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract past sales from every site page as raw strings."""
    return site.owner_histories(read_table(spark, data_dir, CAPTURED_PAGES))


def page_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return pages.extract_page_texts(read_table(spark, data_dir, CAPTURED_PAGES))


def result_rows_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw cells of every result grid, including headers and links, for debugging rejected rows."""
    grid_rows = results.extract_grid_rows(read_table(spark, data_dir, CAPTURED_PAGES))
    return grid_rows.select(
        "page_id", "row_pos", posexplode("cells").alias("cell_pos", "cell_text")
    )


def site_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five site fields stored in the warehouse from each captured parcel's first usable page."""
    return site.extract_first_site_details(
        read_table(spark, data_dir, CAPTURED_PAGES).dropna(subset="parcel_id")
    )
