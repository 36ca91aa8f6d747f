"""Uniform shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2008).

Each input partition permutes its rows. The matrix specifies how many of them go to each destination, and is sampled
from the distribution that a uniform permutation of all rows would produce. After one exchange, each destination
permutes the rows it received. Every row order is then equally likely, without a global sort.

A destination is a piece of a shard, so no task has to process a whole shard. The matrix is never materialized: each
task samples the row it needs by bisecting the partition range, using seeds shared by all tasks.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from deedhouse.llm.frames import get_unused_column_name
from deedhouse.sources.folders import materialize

# `monotonically_increasing_id` stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, piece_rows: int = 50_000
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both contiguous from 0, replacing columns with those names.

    Shard sizes differ by at most one row, with larger shards first. Assignment ignores column values, so nulls and
    duplicates are treated like any other row. The result is deterministic for the same partitions and `seed`.
    `piece_rows` caps the number of rows one task sorts. Each text must fit in task memory. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_col = get_unused_column_name(df, "place")
    dest_col = get_unused_column_name(df, "seat")
    indexed_df = df.withColumn(row_id_col, monotonically_increasing_id())
    permuted_df = indexed_df.sortWithinPartitions(
        xxhash64(lit(seed), lit("send"), row_id_col)
    )
    # Materialize the row IDs so they stay stable across task retries.
    staged_df = materialize(
        permuted_df.withColumn(row_id_col, monotonically_increasing_id())
    )

    counts = (
        staged_df.groupBy(shiftright(row_id_col, _POSITION_BITS).alias("source"))
        .count()
        .toArrow()
        .sort_by("source")
    )
    sources = counts["source"].to_numpy()
    sizes = counts["count"].to_numpy()
    shard, first_slot, capacity = _plan_destinations(
        int(sizes.sum()), n_shards, piece_rows
    )

    def assign_destinations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=2)
        def get_bounds(source: int) -> np.ndarray:
            return np.cumsum(
                sample_allocation_row(
                    sizes, capacity, int(np.searchsorted(sources, source)), seed
                )
            )

        for row_ids in batches:
            source, rank = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            destination = np.empty(len(rank), np.int64)
            for source_id in np.unique(source):
                destination[source == source_id] = np.searchsorted(
                    get_bounds(source_id), rank[source == source_id], side="right"
                )
            yield pa.StructArray.from_arrays(
                [shard[destination], first_slot[destination]], ["shard", "first_slot"]
            )

    assigned_df = staged_df.withColumn(
        dest_col,
        arrow_udf(assign_destinations, "shard int, first_slot bigint")(row_id_col),
    )
    dest_window = Window.partitionBy(dest_col).orderBy(
        xxhash64(lit(seed), lit("receive"), row_id_col), row_id_col
    )
    slot = col(dest_col)["first_slot"] + row_number().over(dest_window) - 1
    return assigned_df.withColumns(
        {"shard": col(dest_col)["shard"], "slot": slot}
    ).drop(row_id_col, dest_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory with one `shard=N` partition per shard and each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_allocation_row(
    sizes: np.ndarray, capacity: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample how many rows `source` sends to each destination. Matrix rows sum to `sizes` and columns to `capacity`."""
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % (1 << 64), low, high])
        lower_half = draw_hypergeometric(rng, capacity, int(sizes[low:middle].sum()))
        low, high, capacity = (
            (low, middle, lower_half)
            if source < middle
            else (middle, high, capacity - lower_half)
        )
    return capacity


def draw_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, n: int
) -> np.ndarray:
    """Sample `n` items without replacement and return the count per category. NumPy's sampler is limited to 10^9 items.

    Bernoulli sampling gives a uniform subset of approximately the right size. Adding or removing a uniform subset
    preserves uniformity, and each iteration reduces the size error to about its square root.
    """
    sampled = np.zeros_like(population)
    while delta := n - int(sampled.sum()):
        pool = population - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def _plan_destinations(
    n_rows: int, n_shards: int, piece_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard, first slot and slot count of each destination."""
    shard_rows = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    n_pieces = shard_rows[0] // piece_rows + 1
    shard, piece = np.divmod(np.arange(n_shards * n_pieces), n_pieces)
    first_slot = piece * shard_rows[shard] // n_pieces
    end = (piece + 1) * shard_rows[shard] // n_pieces
    return shard.astype(np.int32), first_slot, end - first_slot
