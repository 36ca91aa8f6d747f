"""Copy-on-write row updates that rewrite only the folders containing the affected rows."""

from collections.abc import Callable
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract

from deedhouse.operators.grouping import join_groups
from deedhouse.schemas import Table
from deedhouse.sources.folders import materialize
from deedhouse.sources.warehouse import Transaction

# Folders written by the warehouse have the form `<table>/<write>/<partition>`.
_PARENT_FOLDER_PATTERN = r"([^/]+/[^/]+/[^/]+)/[^/]+\z"


def upsert(transaction: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Upsert `df`, replacing all existing rows with the same keys. Return the upserted rows, materialized."""
    updates = _materialize_rows(transaction, table, df)
    replace_rows(transaction, table, updates.select(*table.key), updates)
    return updates


def update(
    transaction: Transaction, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write back and return the rows that `transform` selects and modifies. It must preserve their keys and columns.

    Each row carries its source `file` through the transform, so finding the affected folders needs no second scan.
    """
    file_path = col("_metadata.file_path") if transaction.folders(table) else lit("")
    with_file = _materialize_rows(
        transaction,
        table,
        transform(transaction.read(table, lineage=True).withColumn("file", file_path)),
    )
    updates = with_file.drop("file")
    _rewrite_folders(
        transaction,
        table,
        _get_row_folders(transaction, table, with_file),
        updates.select(*table.key),
        updates,
    )
    return updates


def replace_rows(
    transaction: Transaction,
    table: Table,
    keys: DataFrame,
    new_rows: DataFrame | None = None,
) -> None:
    """Delete the existing rows that match `keys` on all of its columns, and insert `new_rows`.

    Both inputs are read several times and should be materialized. Other rows in a rewritten folder keep their lineage.
    """
    if folders := _find_folders_with_keys(transaction, table, keys):
        _rewrite_folders(transaction, table, folders, keys, new_rows)
    elif new_rows is not None:
        transaction.append(table, new_rows)


def _materialize_rows(
    transaction: Transaction, table: Table, df: DataFrame
) -> DataFrame:
    if not table.key:
        raise ValueError(f"{table.name} has no key to update by")
    return materialize(df.withColumn("job", lit(transaction.job)), transaction.spark)


def _rewrite_folders(
    transaction: Transaction,
    table: Table,
    folders: list[str],
    keys: DataFrame,
    new_rows: DataFrame | None,
) -> None:
    def apply_changes(existing: DataFrame) -> DataFrame:
        unchanged = join_groups(existing, keys, keys.columns, "left_anti")
        return (
            unchanged
            if new_rows is None
            else unchanged.unionByName(new_rows, allowMissingColumns=True)
        )

    transaction.keep(table, apply_changes, folders)


def _find_folders_with_keys(
    transaction: Transaction, table: Table, keys: DataFrame
) -> list[str]:
    """Return the folders that contain any of the given keys.

    The bounds of the first key column are pushed down to the scan, so only footers are read for other key ranges.
    """
    if not transaction.folders(table):
        return []
    leading_key = col(keys.columns[0])
    min_key, max_key = (
        keys.agg(agg_func(leading_key)).scalar() for agg_func in (F.min, F.max)
    )
    candidates = transaction.read(table).filter(
        leading_key.between(min_key, max_key) | leading_key.isNull()
    )
    with_file = candidates.select(*keys.columns, input_file_name().alias("file"))
    return _get_row_folders(
        transaction, table, join_groups(with_file, keys, keys.columns, "left_semi")
    )


def _get_row_folders(
    transaction: Transaction, table: Table, df: DataFrame
) -> list[str]:
    """Return the table folders referenced by the `file` column. All attached data is treated as one folder."""
    files = df.select("file").distinct()
    folders = transaction.folders(table)
    parents = {
        folder
        for (folder,) in files.select(
            regexp_extract("file", _PARENT_FOLDER_PATTERN, 1)
        ).collect()
    }
    has_attached_rows = not parents <= set(folders)
    return [
        folder
        for folder in folders
        if folder in parents or (has_attached_rows and urlparse(folder).scheme)
    ]
