"""Generate row IDs, surrogate keys and row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from deedhouse.sources.folders import materialize

# Number of independent hash buckets for surrogate key generation, which caps its parallelism.
KEY_BUCKETS = 16384


def highest(column: str, df: DataFrame, *other_dfs: DataFrame) -> int:
    """Return the maximum of an integer column across all DataFrames, with a lower bound of 0.

    `other_dfs` are filtered to values above the maximum of `df`, so Parquet statistics let most data be skipped.
    """
    max_df = df.agg(greatest(F.max(column), lit(0)).alias(column))
    if other_dfs:
        union_df = reduce(
            DataFrame.union, [other_df.select(column) for other_df in other_dfs]
        )
        max_df = (
            union_df.filter(col(column) > max_df.scalar())
            .agg(F.max(column).alias(column))
            .select(coalesce(column, max_df.scalar()))
        )
    return max_df.collect()[0][0]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique `row_id` to distinguish duplicate rows, and materialize the result to keep it stable across reads."""
    return materialize(df.withColumn("row_id", monotonically_increasing_id()))


def with_surrogate_keys(
    df: DataFrame, output_col: str, natural_key: str, max_existing_key: int
) -> DataFrame:
    """Add a unique integer key greater than `max_existing_key`. Rows must be unique by `natural_key`.

    Rows are hashed into buckets, and bucket n assigns keys from offset n with a stride of `KEY_BUCKETS`. The keys have
    gaps, but depend only on the set of input rows, so they are deterministic across task retries and reruns.
    """
    bucket = pmod(xxhash64(natural_key), lit(KEY_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(
        output_col, index_in_bucket * KEY_BUCKETS + bucket + (max_existing_key + 1)
    )


def with_position(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based global row number, sorted by `order_by`.

    Rows are sorted globally and numbered within each partition. Only one summary row per partition is collected to
    the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"part": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("part")
        .agg(count("*").alias("size"), F.min(output_col).alias("first"))
        .collect()
    )
    start_positions = accumulate((row.size for row in partition_stats), initial=1)
    offsets = pa.table(
        {
            "part": pa.array([row.part for row in partition_stats], pa.int32()),
            "shift": pa.array(
                [
                    start - row.first
                    for row, start in zip(partition_stats, start_positions)
                ],
                pa.int64(),
            ),
        }
    )
    joined_df = sorted_df.join(df.sparkSession.createDataFrame(offsets), "part")
    return joined_df.select(
        *df.columns, (col(output_col) + col("shift")).alias(output_col)
    )
