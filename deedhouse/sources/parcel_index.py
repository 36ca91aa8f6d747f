"""Surrogate key lookup for parcel sets too large to broadcast, without shuffling the dimension.

The (`parcel_id`, `id`) pairs are copied into an index table bucketed and sorted by `parcel_id`, so a join shuffles only
the other side. Pairs are immutable and ids increase monotonically, so the index stays valid up to its maximum id.
Newer parcels are joined from the dimension until there are enough of them to justify a rebuild.
"""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from deedhouse.operators.sieve import semi_join_keys
from deedhouse.schemas import DIM_PARCEL, PARCEL_INDEX
from deedhouse.sources.folders import Folder, materialize
from deedhouse.sources.warehouse import Snapshot, Transaction

KEYS_PER_BUCKET = 4_000_000
# Rebuild the index once the dimension has grown by this fraction, so all builds together cost five times the last.
REBUILD_GROWTH_THRESHOLD = 0.25

_FOLDER = f"{PARCEL_INDEX.name}/buckets-{{}}"


class _Index(NamedTuple):
    folder: str
    n_buckets: int
    n_parcels: int
    last_id: int


def look_up_keys(transaction: Transaction, parcel_ids: DataFrame) -> DataFrame:
    """Return the stored `parcel_id` and `id` of the given parcels. Any index built here is committed with the job."""
    parcels = transaction.read(DIM_PARCEL).select("parcel_id", "id")
    if not (index := _current_index(transaction, parcels)):
        return parcels
    lookup_keys = materialize(parcel_ids.distinct())
    indexed = _read_index(transaction, index)
    unindexed = parcels.filter(col("id") > index.last_id)
    return indexed.join(lookup_keys, "parcel_id", "left_semi").union(
        semi_join_keys(unindexed, lookup_keys)
    )


def find_unused_indexes(snapshot: Snapshot) -> list[str]:
    """Return the index folders that were superseded, or orphaned by an interrupted job."""
    in_use = {row.folder for row in snapshot.read(PARCEL_INDEX).collect()}
    index_folders = Folder(snapshot.spark, snapshot.location).matching(
        _FOLDER.format("*")
    )
    return [
        f"{snapshot.location}/{folder}"
        for folder in index_folders
        if folder not in in_use
    ]


def _current_index(transaction: Transaction, parcels: DataFrame) -> _Index | None:
    """Return the index, building it if missing or stale, or None for an empty dimension.

    Imported parcels may have ids within the indexed range; comparing row counts detects this.
    """
    index = transaction.read(PARCEL_INDEX).first()
    is_covered = col("id") <= index.last_id if index else lit(False)
    n_parcels, n_covered, last_id = parcels.agg(
        count("*"), count_if(is_covered), F.max("id")
    ).first()
    if (
        index
        and n_covered == index.n_parcels
        and n_parcels <= n_covered * (1 + REBUILD_GROWTH_THRESHOLD)
    ):
        return _Index(*index)
    return _build_index(transaction, parcels, n_parcels, last_id) if n_parcels else None


def _build_index(
    transaction: Transaction, parcels: DataFrame, n_parcels: int, last_id: int
) -> _Index:
    spark = transaction.spark
    table_name = _catalog_name()
    n_buckets = max(
        -(-n_parcels // KEYS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    index = _Index(_FOLDER.format(uuid4().hex), n_buckets, n_parcels, last_id)
    writer = (
        parcels.repartition(n_buckets, "parcel_id")
        .write.bucketBy(n_buckets, "parcel_id")
        .sortBy("parcel_id")
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{transaction.location}/{index.folder}"
    )
    spark.sql(f"DROP TABLE {table_name}")
    transaction.replace(
        PARCEL_INDEX, spark.range(1).select(*map(lit, index)).toDF(*index._fields)
    )
    return index


def _read_index(snapshot: Snapshot, index: _Index) -> DataFrame:
    """Read the index as a bucketed table.

    Spark gets bucketing metadata only from its catalog, so an external table is registered and dropped once resolved.
    """
    table_name = _catalog_name()
    location = re.sub(r"['\\]", r"\\\g<0>", f"{snapshot.location}/{index.folder}")
    snapshot.spark.sql(
        f"CREATE TABLE {table_name} (parcel_id string, id bigint) USING parquet "
        f"CLUSTERED BY (parcel_id) SORTED BY (parcel_id) INTO {index.n_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return snapshot.spark.table(table_name)
    finally:
        snapshot.spark.sql(f"DROP TABLE {table_name}")


def _catalog_name() -> str:
    return f"deedhouse_parcel_index_{uuid4().hex}"
