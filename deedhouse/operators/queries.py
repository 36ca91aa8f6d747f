"""Queries that preview individual load steps against the tables in a data directory, without running a job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedhouse.operators import details, history, sales
from deedhouse.operators.search import Period, on_street
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    SALE_COLUMNS,
    SALES_UPLOAD,
    SITE_STAGING,
)
from deedhouse.sources.tables import read_table, read_tables


def street_prefix_filter(
    spark: SparkSession, data_dir: str, prefix: str = "m"
) -> DataFrame:
    """Return staged sales whose street starts with `prefix`, regardless of date."""
    staged_df = read_table(spark, data_dir, SALES_UPLOAD)
    return staged_df.filter(on_street(prefix)).select("src_seq", *SALE_COLUMNS)


def sales_date_filter(
    spark: SparkSession, data_dir: str, today: date = date(2024, 12, 31)
) -> DataFrame:
    """Return staged sales in the default search period (the last 365 days), regardless of street."""
    staged_df = read_table(spark, data_dir, SALES_UPLOAD)
    return staged_df.filter(Period.parse(today=today).matches()).select(
        "src_seq", *SALE_COLUMNS
    )


def parcel_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staged parcel in dimension format, with IDs truncated and land use split."""
    return sales.deduplicate_listings(
        sales.build_parcel_listings(
            read_table(spark, data_dir, SALES_UPLOAD), ["src_seq"]
        )
    )


def valid_amount_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadable staged sales with parsed amounts. Nominal transfers get a null amount."""
    return sales.get_loadable_sales(read_table(spark, data_dir, SALES_UPLOAD)).select(
        "src_seq", *SALE_COLUMNS
    )


def sales_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadable staged sales for existing parcels, replacing the parcel ID with its surrogate key."""
    staged_df, parcels = read_tables(spark, data_dir, SALES_UPLOAD, DIM_PARCEL)
    return sales.with_parcel_key(sales.get_loadable_sales(staged_df), parcels).select(
        "src_seq", *FACT_SALES.columns
    )


def fact_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that loading the staged sales would insert for existing parcels."""
    keyed_df = sales_key_lookup(spark, data_dir)
    facts = read_table(spark, data_dir, FACT_SALES)
    return sales.find_new_sales(keyed_df, facts, ["src_seq"])


def sale_history_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged history entry with its raw and parsed date and price, and any validation error."""
    validated_df = history.validate_history(
        read_table(spark, data_dir, HISTORY_STAGING)
    )
    return validated_df.select(
        "src_seq", "sale_date", "sale_price", "sales_date", "sales_amount", "problem"
    )


def site_staging_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site staging rows, excluding parcels whose details are already loaded."""
    site_staging, parcels = read_tables(spark, data_dir, SITE_STAGING, DIM_PARCEL)
    return details.get_pending_site_rows(site_staging, parcels).select(
        *SITE_STAGING.columns
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales and history entries that the next loads would reject, with the reason."""
    staged_df, history_df, parcels = read_tables(
        spark, data_dir, SALES_UPLOAD, HISTORY_STAGING, DIM_PARCEL
    )
    return (
        sales.get_sales_rejects(staged_df)
        .unionByName(history.get_history_rejects(history_df, parcels))
        .drop("raw")
    )
