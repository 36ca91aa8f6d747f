"""Tests for warehouse commits, idempotent replays, upserts and setup."""

from datetime import date

import pytest

from deedhouse import Warehouse
from deedhouse.plans.setup import compact_tables, import_tables, set_up_warehouse
from deedhouse.schemas import DIM_PARCEL, FACT_SALES, REJECTS, WAREHOUSE_TABLES, Table
from deedhouse.sources.tables import attach_tables, read_table
from deedhouse.sources.updates import upsert
from deedhouse.sources.warehouse import ConcurrentWriteError
from tests.building import row_multiset
from tests.plans import get_executed_plan

NOTES = Table(
    "notes",
    {"place": "string", "note": "int"},
    key=("place",),
    partition="length(place)",
)


@pytest.fixture
def notes(frame):
    return lambda *rows: frame(NOTES, [dict(zip(NOTES.columns, row)) for row in rows])


def test_transaction_is_atomic(warehouse, frame):
    with pytest.raises(KeyboardInterrupt), warehouse.transaction("load") as transaction:
        transaction.append(DIM_PARCEL, frame(DIM_PARCEL, [{"id": 1}]))
        assert transaction.read(DIM_PARCEL).count() == 1
        assert warehouse.read(DIM_PARCEL).isEmpty()
        raise KeyboardInterrupt
    assert warehouse.read(DIM_PARCEL).isEmpty()
    assert not warehouse.has_finished("load")


def test_replaying_job_or_step_is_idempotent(warehouse, notes):
    for step in (0, 0, 1, 0, 1):
        with warehouse.transaction("stream", step) as transaction:
            transaction.append(NOTES, notes(("a", step)))
    assert row_multiset(warehouse.read(NOTES)) == {("a", 0): 1, ("a", 1): 1}


def test_second_concurrent_commit_to_same_table_fails(warehouse, notes):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction(
        "slow"
    ) as slow_transaction:
        slow_transaction.append(NOTES, notes(("slow", 1)))
        with warehouse.transaction("fast") as fast_transaction:
            fast_transaction.append(NOTES, notes(("fast", 1)))
    assert row_multiset(warehouse.read(NOTES)) == {("fast", 1): 1}


def test_empty_writes_create_no_data_folders(warehouse, notes, frame, tmp_path):
    with warehouse.transaction("nothing") as transaction:
        transaction.append(NOTES, notes())
        upsert(transaction, NOTES, notes())
        transaction.replace(REJECTS, frame(REJECTS, []))
    assert [path.parent.name for path in tmp_path.glob("warehouse/*/[0-9]*")] == [
        "_versions"
    ]


def test_readers_keep_their_snapshot_when_table_is_replaced(warehouse, notes):
    import_tables(warehouse, {NOTES: notes(("a", 1))}, "first")
    snapshot_df = warehouse.read(NOTES)
    with warehouse.transaction("second") as transaction:
        transaction.replace(NOTES, snapshot_df.selectExpr("place", "note + 1 AS note"))
    assert (row_multiset(snapshot_df), row_multiset(warehouse.read(NOTES))) == (
        {("a", 1): 1},
        {("a", 2): 1},
    )


def test_only_replaced_folders_count_as_unused(spark, warehouse, notes):
    with warehouse.transaction("load") as transaction:
        transaction.append(NOTES, notes(("replaced", 1)))
        transaction.replace(NOTES, notes(("a", 1)))
        upsert(transaction, NOTES, notes(("elsewhere", 1)))
    assert row_multiset(
        spark.read.parquet(*warehouse.snapshot().unused_folders()), "place"
    ) == {("replaced",): 1}


def test_upsert_replaces_all_rows_for_key_and_rewrites_only_affected_partitions(
    warehouse, notes
):
    import_tables(
        warehouse, {NOTES: notes(("kept", 0), ("a", 0), ("a", 0), (None, 0))}, "base"
    )
    unaffected_files = (
        warehouse.snapshot().read(NOTES, parts=[len("kept")]).inputFiles()
    )
    for step, rows in enumerate(
        [[("a", 1), ("b", 1)], [(None, 2)], [("a", 3), ("a", 4)], [], [(None, 5)]]
    ):
        with warehouse.transaction("updates", step) as transaction:
            upsert(transaction, NOTES, notes(*rows))
    upserted_rows = [("a", 3), ("a", 4), ("b", 1), (None, 5)]
    expected = {
        ("kept", 0, "base"): 1,
        **{(*row, "updates"): 1 for row in upserted_rows},
    }
    assert row_multiset(warehouse.read(NOTES, lineage=True)) == expected
    assert unaffected_files and set(unaffected_files) < set(
        warehouse.read(NOTES).inputFiles()
    )
    assert not [
        node
        for node in ("Exchange", "Join", "Union")
        if node in get_executed_plan(warehouse.read(NOTES))
    ]
    compact_tables(warehouse, [NOTES])
    assert row_multiset(warehouse.read(NOTES, lineage=True)) == expected
    assert len(warehouse.read(NOTES).inputFiles()) == len(
        {len(place or "") for place, _, _ in expected}
    )


def test_compaction_preserves_rows_and_partitions_attached_facts_by_year(
    warehouse, odd_dir
):
    attach_tables(warehouse, odd_dir, FACT_SALES)
    original_facts = row_multiset(warehouse.read(FACT_SALES))
    compact_tables(warehouse)
    assert row_multiset(warehouse.read(FACT_SALES)) == original_facts
    latest_year = max(sale_date or date.min for _, sale_date, *_ in original_facts).year
    latest_year_facts = {
        fact: count
        for fact, count in original_facts.items()
        if fact[1] and fact[1].year == latest_year
    }
    assert (
        row_multiset(warehouse.snapshot().read(FACT_SALES, parts=[latest_year]))
        == latest_year_facts
    )


def test_append_rejects_missing_columns(warehouse, notes):
    with pytest.raises(ValueError, match="note"), warehouse.transaction(
        "load"
    ) as transaction:
        transaction.append(NOTES, notes(("a", 1)).drop("note"))


def test_setup_creates_only_missing_tables(spark, warehouse, frame):
    import_tables(warehouse, {FACT_SALES: frame(FACT_SALES, [{"id": 1}])}, "before")
    snapshot = set_up_warehouse(spark, warehouse.location).snapshot()
    for table in WAREHOUSE_TABLES:
        assert snapshot.read(table).count() == (table is FACT_SALES)
        parquet_types = dict(
            spark.read.parquet(*snapshot.read(table).inputFiles()).dtypes
        )
        assert parquet_types == table.stored_types
    assert (
        set_up_warehouse(spark, warehouse.location).snapshot().version
        == snapshot.version
    )


def test_attach_tables_is_idempotent_and_does_not_copy_data(spark, tmp_path, small_dir):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with spaces"))
    for _ in range(2):
        attach_tables(warehouse, small_dir, FACT_SALES)
    assert row_multiset(
        read_table(spark, warehouse.location, FACT_SALES)
    ) == row_multiset(read_table(spark, small_dir, FACT_SALES))
    assert not list(tmp_path.rglob("*.parquet"))
