"""Persisted worklists of the parcels still missing each kind of detail.

Loads add new parcels and enrichments remove finished ones in the same commit that changes the tables, so worklists stay
consistent and no dimension scan is needed. A warehouse without worklists falls back to scanning its tables.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from deedhouse.operators.details import (
    find_parcels_missing_building,
    find_parcels_missing_site,
)
from deedhouse.schemas import (
    DIM_PARCEL,
    FINISHED_PARCELS,
    RESIDENTIAL_DETAILS,
    WORKLISTS,
    Table,
)
from deedhouse.session import run_concurrently
from deedhouse.sources.updates import replace_rows
from deedhouse.sources.warehouse import Snapshot, Transaction, Warehouse

DETAIL_KINDS = tuple(WORKLISTS)


def has_worklists(snapshot: Snapshot) -> bool:
    return all(map(snapshot.has_table, WORKLISTS.values()))


def check_kind(kind: str) -> None:
    if kind not in DETAIL_KINDS:
        raise ValueError(
            f"the kind of detail must be one of {DETAIL_KINDS}, not {kind!r}"
        )


def pending_parcels(snapshot: Snapshot, kind: str) -> DataFrame:
    """Return the `parcel_id`, `id` and originating `batch_id` of the parcels missing the given kind of detail."""
    check_kind(kind)
    return (
        snapshot.read(WORKLISTS[kind])
        if has_worklists(snapshot)
        else _find_parcels_missing_details(snapshot, kind)
    )


def pending_counts(snapshot: Snapshot) -> dict[str, int]:
    """Count the parcels missing each kind of detail."""
    counts = run_concurrently(
        snapshot.spark,
        *[pending_parcels(snapshot, kind).count for kind in DETAIL_KINDS],
    )
    return dict(zip(DETAIL_KINDS, counts))


def worklist_entries(snapshot: Snapshot) -> DataFrame:
    """Return all current and past worklist entries, with `is_pending` and the page that finished each, if any."""
    finished = snapshot.read(FINISHED_PARCELS).withColumn("is_pending", lit(False))
    pending_dfs = [
        pending_parcels(snapshot, kind).withColumns(
            {"detail_kind": lit(kind), "is_pending": lit(True)}
        )
        for kind in DETAIL_KINDS
    ]
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), pending_dfs, finished
    )
    return entries.select(
        "detail_kind", "parcel_id", "batch_id", "is_pending", "page_id"
    )


def start_worklists(warehouse: Warehouse) -> None:
    """Initialize the worklists if the warehouse does not have them yet."""
    if not has_worklists(warehouse.snapshot()):
        with warehouse.transaction("start-worklists") as transaction:
            rebuild_worklists(transaction)


def rebuild_worklists(transaction: Transaction) -> None:
    """Rebuild both worklists by scanning the tables for missing details."""
    worklists = {
        table: _find_parcels_missing_details(transaction, kind)
        for kind, table in WORKLISTS.items()
    }
    run_concurrently(
        transaction.spark,
        *[partial(transaction.replace, table, df) for table, df in worklists.items()],
    )


def sync_worklists_after_import(
    transaction: Transaction, *imported_tables: Table
) -> None:
    """Rebuild existing worklists if their source tables received rows from outside the library's loads."""
    if has_worklists(transaction) and {DIM_PARCEL, RESIDENTIAL_DETAILS} & set(
        imported_tables
    ):
        rebuild_worklists(transaction)


def enlist(
    transaction: Transaction,
    kind: str,
    new_parcels: DataFrame,
    n_tasks: int | None = None,
) -> None:
    if has_worklists(transaction):
        transaction.append(WORKLISTS[kind], new_parcels, n_tasks)


def mark_parcels_finished(
    transaction: Transaction, kind: str, finished: DataFrame
) -> None:
    """Move parcels from a worklist to `finished_parcels`, given their `id` and the `page_id` that finished them."""
    if has_worklists(transaction):
        worklist = WORKLISTS[kind]
        entries = transaction.read(worklist).join(
            finished.select("id", "page_id"), "id"
        )
        appended = transaction.append(
            FINISHED_PARCELS, entries.withColumn("detail_kind", lit(kind))
        )
        replace_rows(transaction, worklist, appended.select(*worklist.key))


def _find_parcels_missing_details(snapshot: Snapshot, kind: str) -> DataFrame:
    parcels = snapshot.read(DIM_PARCEL, lineage=True)
    pending = (
        find_parcels_missing_site(parcels)
        if kind == "site"
        else find_parcels_missing_building(parcels, snapshot.read(RESIDENTIAL_DETAILS))
    )
    return pending.select(*WORKLISTS[kind].columns)
