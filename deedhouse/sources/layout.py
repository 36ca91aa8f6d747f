"""Partitioning and sort order of table files, so that reads and updates can skip most of the data."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from deedhouse.schemas import Table
from deedhouse.sources.folders import NO_SUCCESS_FILE

# Updates rewrite whole key ranges, and each range is a folder. Increase this once tables exceed a few thousand ranges.
RANGE_SETTING = "spark.deedhouse.rowsPerRange"
ROWS_PER_RANGE = 50_000

_FILE_OPTIONS = {
    # Bloom filters let lookups skip row groups that lack the id. Each filter is sized adaptively to the ids it holds.
    "parquet.bloom.filter.enabled#parcel_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    **NO_SUCCESS_FILE,
}
# `monotonically_increasing_id` starts each task at a multiple of this number.
_IDS_PER_TASK = 1 << 33


def table_writer(
    table: Table, df: DataFrame, n_tasks: int | None = None
) -> DataFrameWriter:
    """Return a writer partitioned by `part`: the table's partition value, its key range, or 0 if it has neither."""
    if table.partition:
        partitioned = df.withColumn("part", expr(f"coalesce({table.partition}, 0)"))
        partitioned = (
            partitioned.repartition(n_tasks, "part")
            if n_tasks
            else partitioned.hint("rebalance", "part")
        )
    else:
        partitioned = (
            _partition_by_key_range(df, table.key, n_tasks)
            if table.key
            else df.withColumn("part", lit(0))
        )
    if sort_columns := table.order or table.key:
        partitioned = partitioned.sortWithinPartitions("part", *sort_columns)
    return partitioned.write.options(**_FILE_OPTIONS).partitionBy("part")


def _partition_by_key_range(
    df: DataFrame, key: tuple[str, ...], n_tasks: int | None
) -> DataFrame:
    """Assign sorted rows to key ranges by row count, so that range size is bounded regardless of key skew."""
    rows_per_range = int(df.sparkSession.conf.get(RANGE_SETTING, str(ROWS_PER_RANGE)))
    sorted_df = (
        df.coalesce(1) if n_tasks == 1 else df.repartitionByRange(*key)
    ).sortWithinPartitions(*key)
    numbered_df = sorted_df.withColumn("part", monotonically_increasing_id())
    row_id = col("part")
    return numbered_df.withColumn(
        "part", row_id - row_id % _IDS_PER_TASK % rows_per_range
    )
