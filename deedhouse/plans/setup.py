"""Create a warehouse, import existing data, and profile its tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from deedhouse.operators.sieve import semi_join_keys
from deedhouse.plans.jobs import begin_next_run
from deedhouse.schemas import CAPTURED_PAGES, WAREHOUSE_TABLES, Table
from deedhouse.session import run_concurrently
from deedhouse.sources.folders import materialize
from deedhouse.sources.pending import sync_worklists_after_import, start_worklists
from deedhouse.sources.warehouse import Warehouse


def set_up_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Create any missing warehouse tables, empty and typed, and initialize the worklists. Existing tables are kept."""
    warehouse = Warehouse(spark, location)
    snapshot = warehouse.snapshot()
    missing = [table for table in WAREHOUSE_TABLES if not snapshot.has_table(table)]
    if missing:
        with begin_next_run(warehouse, "setup") as transaction:
            run_concurrently(
                spark, *[partial(transaction.create, table) for table in missing]
            )
    start_worklists(warehouse)
    return warehouse


def import_tables(
    warehouse: Warehouse, dfs: Mapping[Table, DataFrame], job: str
) -> None:
    """Append each DataFrame to its table unchanged, in a single commit."""
    if not warehouse.has_finished(job):
        with warehouse.transaction(job) as transaction:
            run_concurrently(
                warehouse.spark,
                *[partial(transaction.append, table, dfs[table]) for table in dfs]
            )
            sync_worklists_after_import(transaction, *dfs)


def store_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Append captured pages that are not yet stored, in files sorted by kind and parcel, with Bloom filters."""
    with begin_next_run(warehouse, "store-pages") as transaction:
        if transaction.has_table(CAPTURED_PAGES):
            new_page_ids = pages.select("page_id").join(
                transaction.read(CAPTURED_PAGES), "page_id", "left_anti"
            )
            pages = semi_join_keys(pages, materialize(new_page_ids))
        transaction.append(CAPTURED_PAGES, pages)


def compact_tables(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> None:
    """Compact small files from incremental loads and copy attached data into the warehouse. Rows are unchanged."""
    with begin_next_run(warehouse, "compact") as transaction:
        for table in tables:
            transaction.keep(table, lambda df: df.hint("rebalance"))


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and column with its position, data type, row count and null count."""
    snapshot = warehouse.snapshot()
    return reduce(
        DataFrame.unionByName,
        [
            _describe_table(table.name, snapshot.read(table))
            for table in WAREHOUSE_TABLES
        ],
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    non_null_counts = array(*[count(column) for column in df.columns])
    counts = df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
    return counts.select("n_rows", posexplode("filled").alias("at", "n_filled")).select(
        lit(table_name).alias("table_name"),
        get(lit(df.columns), "at").alias("column_name"),
        (col("at") + 1).alias("column_position"),
        get(lit([data_type for _, data_type in df.dtypes]), "at").alias("data_type"),
        "n_rows",
        (col("n_rows") - col("n_filled")).alias("n_null"),
    )
