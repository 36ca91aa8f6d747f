"""Dry runs of the warehouse jobs.

Each function runs the actual job against a scratch warehouse seeded from the tables in a data directory, and returns
the resulting state. The data directory itself is never modified.
"""

from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from deedhouse.extract.site import extract_first_site_details
from deedhouse.operators.details import find_unstaged_site_parcels
from deedhouse.operators.facts import get_max_daily_amounts
from deedhouse.operators.grouping import join_groups
from deedhouse.operators.numbering import highest
from deedhouse.operators.sales import get_truncated_sales
from deedhouse.operators.search import StreetSearch
from deedhouse.plans import page_loads, sales_load
from deedhouse.plans.release import release_truncated_sales
from deedhouse.plans.repair import repair_warehouse
from deedhouse.plans.requests import enrich_parcels
from deedhouse.plans.screening import validate_inputs
from deedhouse.plans.setup import describe_tables, import_tables, set_up_warehouse
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    BUILDING_TYPES,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    QUARANTINE_TABLES,
    REJECTS,
    RESIDENTIAL_DETAILS,
    RESIDENTIAL_STAGING,
    SALES_FILES,
    SALES_UPLOAD,
    SITE_ATTRIBUTES,
    SITE_STAGING,
    WAREHOUSE_TABLES,
    Table,
)
from deedhouse.sources.folders import scratch_path
from deedhouse.sources.tables import read_table, read_tables, create_dry_run_warehouse
from deedhouse.sources.warehouse import Warehouse

# Dry runs use a fixed job name and load timestamp so that they are reproducible.
DRY_RUN_JOB = "trial"
DRY_RUN_OPTIONS = sales_load.LoadOptions(loaded_at=datetime(2025, 2, 1, tzinfo=UTC))

_SALE_COLUMNS = ("sales_date", "sales_amount", "owner_name")
_SITE_COLUMNS = (
    "id",
    "parcel_id",
    "property_address",
    *SITE_ATTRIBUTES,
    "last_modified_date",
)
_STATE_COLUMNS = (
    "municipality",
    "has_details",
    "bed_rooms",
    "n_sales",
    "total_amount",
    "last_sale_date",
)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the eight tables, import the rows from `data_dir`, rerun setup, and describe every column."""
    location = scratch_path(spark, "warehouse")
    rows_by_table = {
        table: read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES
    }
    import_tables(set_up_warehouse(spark, location), rows_by_table, DRY_RUN_JOB)
    return describe_tables(set_up_warehouse(spark, location))


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged sales as one batch, and return the full fact table with parcel ids."""
    warehouse = create_dry_run_warehouse(
        spark, data_dir, DIM_PARCEL, FACT_SALES, AMOUNT_ERRORS
    )
    sales_load.load_staged_sales(
        warehouse,
        read_table(spark, data_dir, SALES_UPLOAD),
        DRY_RUN_JOB,
        DRY_RUN_OPTIONS,
    )
    facts = warehouse.read(FACT_SALES, lineage=True).withColumn(
        "is_new", _is_written_by_job()
    )
    return facts.join(warehouse.read(DIM_PARCEL), "id", "left").select(
        "parcel_id", *_SALE_COLUMNS, "is_new"
    )


def dim_parcel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new parcels from the staged sales, and return the full dimension table."""
    warehouse = create_dry_run_warehouse(spark, data_dir, DIM_PARCEL)
    with warehouse.transaction(DRY_RUN_JOB) as transaction:
        sales_load.Batch(
            transaction, read_table(spark, data_dir, SALES_UPLOAD)
        ).add_parcels(DRY_RUN_OPTIONS.loaded_at)
    return _with_is_new(warehouse, DIM_PARCEL)


def truncated_amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged sales with truncated amounts, and return the full error table."""
    warehouse = create_dry_run_warehouse(spark, data_dir, AMOUNT_ERRORS)
    with warehouse.transaction(DRY_RUN_JOB) as transaction:
        sales_load.quarantine_truncated_amounts(
            transaction, read_table(spark, data_dir, SALES_UPLOAD)
        )
    return _with_is_new(warehouse, AMOUNT_ERRORS)


def street_sales_load(
    spark: SparkSession,
    data_dir: str,
    street: str = "m",
    today: date = date(2024, 12, 31),
) -> DataFrame:
    """Load the past year's sales for one street search from the result pages, and return the inserted facts."""
    warehouse = create_dry_run_warehouse(
        spark, data_dir, DIM_PARCEL, FACT_SALES, AMOUNT_ERRORS
    )
    pages = read_table(spark, data_dir, CAPTURED_PAGES)
    search = StreetSearch.parse(street, today=today)
    page_loads.load_street(
        warehouse,
        pages,
        search,
        scratch_path(spark, "csv"),
        DRY_RUN_JOB,
        DRY_RUN_OPTIONS,
    )
    return added_facts(warehouse).select(
        "parcel_id", *_SALE_COLUMNS, "page_id", "new_parcel"
    )


def backfill_sales(
    spark: SparkSession, data_dir: str, first_year: int = 2015, last_year: int = 2024
) -> DataFrame:
    """Backfill an empty warehouse from the result pages, and return each parcel with its sales totals."""
    warehouse = create_dry_run_warehouse(spark, data_dir)
    pages = read_table(spark, data_dir, CAPTURED_PAGES)
    page_loads.backfill_years(
        warehouse, pages, first_year, last_year, DRY_RUN_JOB, DRY_RUN_OPTIONS
    )
    return _parcels_with_totals(warehouse).select(
        "parcel_id",
        "tax_map_id",
        "property_address",
        "land_use_type",
        "land_use_subtype",
        "n_sales",
        "total_amount",
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair key violations, and return every fact and details row, retained or quarantined, with its outcome."""
    warehouse = create_dry_run_warehouse(
        spark, data_dir, DIM_PARCEL, *QUARANTINE_TABLES
    )
    repair_warehouse(spark, warehouse.location)
    snapshot = warehouse.snapshot()
    table_dfs = [
        df.withColumn("table_name", lit(table.name))
        for table, quarantine in QUARANTINE_TABLES.items()
        for df in (
            snapshot.read(table).withColumn("outcome", lit("kept")),
            snapshot.read(quarantine),
        )
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return combined.select("table_name", "id", *_SALE_COLUMNS, "outcome")


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release recoverable truncated sales, and return every error row with its outcome and that day's fact amount."""
    warehouse = create_dry_run_warehouse(
        spark, data_dir, AMOUNT_ERRORS, HISTORY_STAGING, DIM_PARCEL, FACT_SALES
    )
    classified = release_truncated_sales(spark, warehouse.location)
    join_keys = ["parcel_id", "sales_date"]
    parcels = warehouse.read(DIM_PARCEL).join(
        classified.select("parcel_id").distinct(), "parcel_id", "left_semi"
    )
    amounts = get_max_daily_amounts(warehouse.read(FACT_SALES)).join(parcels, "id")
    joined = join_groups(
        classified,
        amounts.select(*join_keys, col("sales_amount").alias("fact_amount")),
        join_keys,
        "left",
    )
    return joined.select("parcel_id", *_SALE_COLUMNS, "outcome", "fact_amount")


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all staged rows, CSV files and pages, and return the rejects table."""
    warehouse = create_dry_run_warehouse(spark, data_dir, DIM_PARCEL)
    validate_inputs(
        warehouse,
        *read_tables(
            spark, data_dir, SALES_UPLOAD, SALES_FILES, CAPTURED_PAGES, HISTORY_STAGING
        )
    )
    return warehouse.read(REJECTS)


def added_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts written by jobs, with their lineage, parcel id, address and a `new_parcel` flag."""
    parcels = warehouse.read(DIM_PARCEL, lineage=True)
    parcels = parcels.select(
        "id", "parcel_id", "property_address", _is_written_by_job().alias("new_parcel")
    )
    return _read_written_rows(warehouse, FACT_SALES).join(parcels, "id")


def _is_written_by_job() -> Column:
    """Return a predicate for rows written by a job. Rows from attached data have a null `job`."""
    return col("job").isNotNull()


def _read_written_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table, lineage=True).filter(_is_written_by_job())


def _with_is_new(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table, lineage=True).select(
        *table.columns, _is_written_by_job().alias("is_new")
    )


def _parcel_states(warehouse: Warehouse) -> DataFrame:
    details = warehouse.read(RESIDENTIAL_DETAILS).select(
        "id", lit(True).alias("has_details"), "bed_rooms"
    )
    parcels = _parcels_with_totals(warehouse).join(details, "id", "left")
    return parcels.fillna({"has_details": False})


def _parcels_with_totals(warehouse: Warehouse) -> DataFrame:
    snapshot = warehouse.snapshot()
    totals = (
        snapshot.read(FACT_SALES, lineage=True)
        .groupBy("id")
        .agg(
            count("*").alias("n_sales"),
            count_if(col("page_id").isNotNull() & col("batch_id").isNull()).alias(
                "n_history"
            ),
            F.sum("sales_amount").alias("total_amount"),
            F.max("sales_date").alias("last_sale_date"),
        )
    )
    return (
        snapshot.read(DIM_PARCEL)
        .join(totals, "id", "left")
        .fillna(0, ["n_sales", "n_history"])
    )
