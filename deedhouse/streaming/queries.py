"""Dry runs of the streaming jobs.

Each function streams all available files from a data folder's tables into a scratch warehouse, and returns
the table that the job maintains there.
"""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.plans.queries import DRY_RUN_JOB, DRY_RUN_OPTIONS, added_facts
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
    SITE_ATTRIBUTES,
)
from deedhouse.sources.pending import start_worklists, worklist_entries
from deedhouse.sources.tables import read_table, stream_table, create_dry_run_warehouse
from deedhouse.streaming import pages


def stream_site_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parcel's site columns and last applied page after all pages have been processed."""
    warehouse = create_dry_run_warehouse(spark, data_dir, DIM_PARCEL)
    pages.enrich_sites(
        stream_table(spark, data_dir, CAPTURED_PAGES), warehouse
    ).awaitTermination()
    parcels = warehouse.read(DIM_PARCEL, lineage=True)
    return parcels.select(
        "id", "parcel_id", *SITE_ATTRIBUTES, "last_modified_date", "page_id"
    )


def stream_sale_page_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged sale to the detail pages captured for its parcel within three days."""
    warehouse = create_dry_run_warehouse(spark, data_dir)
    streams = stream_table(spark, data_dir, SALES_UPLOAD), stream_table(
        spark, data_dir, CAPTURED_PAGES
    )
    pages.match_sales_to_pages(*streams, warehouse).awaitTermination()
    return warehouse.read(pages.SALE_PAGE_MATCHES)


def stream_capture_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of capture attempts for each parcel and page kind."""
    warehouse = create_dry_run_warehouse(spark, data_dir)
    pages.log_capture_bursts(
        stream_table(spark, data_dir, CAPTURED_PAGES), warehouse
    ).awaitTermination()
    return warehouse.read(pages.CAPTURE_BURSTS)
