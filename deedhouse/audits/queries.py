"""Audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.audits import integrity, pages, reconciliation, staging, worklists
from deedhouse.operators.search import Backfill, count_search_matches
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
    SITE_STAGING,
    STREET_SEARCHES,
    WAREHOUSE_TABLES,
)
from deedhouse.sources.tables import read_table, read_tables


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and building details that reference a missing parcel."""
    return integrity.find_orphaned_ids(
        *read_tables(spark, data_dir, DIM_PARCEL, FACT_SALES, RESIDENTIAL_DETAILS)
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each length, not-null and unique constraint on the eight warehouse tables."""
    return integrity.count_constraint_violations(
        {table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES}
    )


def missing_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered worklist of parcels without building details."""
    return worklists.get_building_worklist(
        *read_tables(spark, data_dir, DIM_PARCEL, RESIDENTIAL_DETAILS)
    )


def missing_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered worklist of parcels whose site details are neither stored nor staged."""
    return worklists.get_site_worklist(
        *read_tables(spark, data_dir, DIM_PARCEL, SITE_STAGING)
    )


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog for each kind of enrichment."""
    tables = read_tables(
        spark, data_dir, DIM_PARCEL, RESIDENTIAL_DETAILS, SITE_STAGING, CAPTURED_PAGES
    )
    return worklists.summarize_backlog(*tables)


def capture_queue(
    spark: SparkSession,
    data_dir: str,
    longest_wait_hours: int = worklists.MAX_BACKOFF_HOURS,
) -> DataFrame:
    """Queue the pages that enrichment still needs: untried pages first, then retries with capped exponential backoff."""
    tables = read_tables(
        spark, data_dir, DIM_PARCEL, RESIDENTIAL_DETAILS, SITE_STAGING, CAPTURED_PAGES
    )
    return worklists.build_capture_queue(*tables, longest_wait_hours)


def parcel_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed staged parcel ids and the most likely stored parcel for each."""
    return staging.find_malformed_parcel_ids(
        *read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL)
    )


def staged_sale_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged sale by its expected load outcome."""
    return staging.classify_staged_sales(
        *read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL, FACT_SALES)
    )


def slice_row_counts(
    spark: SparkSession, data_dir: str, first_year: int = 1995, last_year: int = 2024
) -> DataFrame:
    """Count the staged sales in each backfill slice (year and street initial)."""
    return Backfill(first_year, last_year).slice_counts(
        read_table(spark, data_dir, SALES_UPLOAD)
    )


def backfill_missed_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staged sales that no backfill slice covers."""
    return staging.find_unsearchable_streets(read_table(spark, data_dir, SALES_UPLOAD))


def street_search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged sales that match each requested street search."""
    return count_search_matches(
        *read_tables(spark, data_dir, STREET_SEARCHES, SALES_UPLOAD)
    )


def parcel_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored parcel attributes that differ from the latest staged sale."""
    return staging.detect_attribute_drift(
        *read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL)
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged owner histories with stored sales."""
    return reconciliation.reconcile_history_with_facts(
        *read_tables(spark, data_dir, HISTORY_STAGING, DIM_PARCEL, FACT_SALES)
    )


def truncated_amount_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover truncated amounts that match exactly one price in the owner histories."""
    return reconciliation.recover_truncated_amounts(
        *read_tables(spark, data_dir, AMOUNT_ERRORS, HISTORY_STAGING)
    )


def double_recorded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales stored with a date up to two weeks later."""
    return reconciliation.find_double_recorded_sales(
        read_table(spark, data_dir, FACT_SALES)
    )


def page_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labels on residential pages with the expected labels."""
    return pages.summarize_label_usage(read_table(spark, data_dir, CAPTURED_PAGES))


def recapture_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site fields that differ between captures of the same parcel."""
    return pages.find_conflicting_captures(read_table(spark, data_dir, CAPTURED_PAGES))
