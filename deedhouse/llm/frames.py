"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, translate, xxhash64

from deedhouse.session import default_settings
from deedhouse.sources.folders import materialize

# Maximum number of narrow rows to broadcast. Larger tables use a shuffle join.
BROADCAST_ROWS = 1_000_000

_LARGE_WRITE_SETTINGS = {
    # Shuffle files are unused once a step's result is written, but would otherwise remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Large Arrow batches use off-heap buffers, which the allocator does not release.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # By default Parquet writes at least 100 rows per page, regardless of row size.
    "parquet.page.size.row.check.min": "1",
}


def large_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for large writes that keeps buffers small and cleans up shuffle files."""
    return default_settings(spark, _LARGE_WRITE_SETTINGS)


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with `large_write_settings` applied."""
    with large_write_settings(rows.sparkSession):
        return materialize(rows)


def broadcast_if_few(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most `max_rows` rows. Triggers a count."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose `document_key` is in the `key` column of the materialized `keys` table."""
    return _join_on_document_key(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose `document_key` is in the `key` column of the materialized `keys` table."""
    return _join_on_document_key(docs, keys, "left_anti")


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_col = get_unused_column_name(docs, "key")
    return docs.join(
        broadcast_if_few(keys.select(col("key").alias(key_col))),
        document_key() == col(key_col),
        how,
    )
