"""Readers for a data folder: one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from deedhouse.schemas import CAPTURED_PAGES, SALES_FILES, WAREHOUSE_TABLES, Table
from deedhouse.sources.folders import scratch_path
from deedhouse.sources.pending import sync_worklists_after_import
from deedhouse.sources.warehouse import Warehouse, new_job_name


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files with the table's declared schema."""
    df = spark.read.schema(table.schema).parquet(path)
    return (
        repartition_for_parsing(df, table.columns[0])
        if table in (CAPTURED_PAGES, SALES_FILES)
        else df
    )


def repartition_for_parsing(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores if the input has fewer partitions than cores. Larger inputs are not shuffled.

    Pages and CSV text compress so well that a single input split can take minutes to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_column)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a data folder, or from a single snapshot if `data_dir` is a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.exists():
        return [
            read_parquet(spark, table_path(data_dir, table), table) for table in tables
        ]
    snapshot = warehouse.snapshot()
    for table in tables:
        if table not in WAREHOUSE_TABLES and not snapshot.has_table(table):
            raise FileNotFoundError(
                f"{table.name} is not attached to the warehouse at {data_dir}"
            )
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def attach_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Register tables from a data folder in a warehouse without copying them."""
    with warehouse.transaction(new_job_name("attach")) as transaction:
        for table in tables:
            transaction.attach(table, table_path(data_dir, table))
        sync_worklists_after_import(transaction, *tables)


def create_dry_run_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with tables from a data folder, to preview a job's changes to them."""
    if tables and Warehouse(spark, data_dir).exists():
        raise FileNotFoundError(
            f"a trial starts from a data folder, but {data_dir} is a warehouse"
        )
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    attach_tables(warehouse, data_dir, *tables)
    return warehouse


def stream_parquet(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first, with the table's declared schema.

    Overrides `maxFileAge`, as by default Spark ignores files a week older than the newest, such as a late-arriving batch.
    """
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream a table from a data folder. The path is a glob because the file source rejects a plain file name."""
    return stream_parquet(spark, f"{data_dir}/{{{table.name}}}.parquet", table)
