"""Dry runs of the CSV and database connectors over the tables of a data folder."""

from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedhouse.plans.csv_load import to_staging_rows, stage
from deedhouse.plans.queries import DRY_RUN_JOB, DRY_RUN_OPTIONS
from deedhouse.schemas import (
    DIM_PARCEL,
    FACT_SALES,
    REJECTS,
    SALE_COLUMNS,
    SALES_FILES,
    SALES_UPLOAD,
)
from deedhouse.sources import csv_files
from deedhouse.sources.folders import materialize, scratch_path
from deedhouse.sources.tables import read_table, create_dry_run_warehouse


def sales_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the valid CSV records and return them as typed rows."""
    validated = csv_files.check_csv_records(
        csv_files.split_csv_records(read_table(spark, data_dir, SALES_FILES))
    )
    with create_dry_run_warehouse(spark, data_dir).transaction(
        DRY_RUN_JOB
    ) as transaction:
        staged = stage(
            transaction, to_staging_rows(validated, DRY_RUN_OPTIONS.loaded_at)
        )
    return staged.select(col("batch_id").alias("file_id"), *SALE_COLUMNS)


def sales_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid CSV records to the rejects table and return a validation summary for each file."""
    files = read_table(spark, data_dir, SALES_FILES)
    validated = csv_files.check_csv_records(csv_files.split_csv_records(files))
    validation_results = materialize(
        validated.select("file_id", "parcel_id", "problem", "raw")
    )
    with create_dry_run_warehouse(spark, data_dir).transaction(
        DRY_RUN_JOB
    ) as transaction:
        transaction.append(REJECTS, csv_files.build_record_rejects(validation_results))
    return csv_files.summarize_file_validation(files, validation_results)


def sales_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all staged sales as CSV files and return the rows read back from them."""
    destination = scratch_path(spark, "csv")
    csv_files.export_sales(read_table(spark, data_dir, SALES_UPLOAD), destination)
    return csv_files.read_export(spark, destination)
