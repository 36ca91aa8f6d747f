"""Tests for key repair, release of truncated sales from quarantine, and input validation. All rows are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from deedhouse.audits.queries import constraint_check, foreign_key_check
from deedhouse.plans import queries
from deedhouse.plans.release import release_truncated_sales
from deedhouse.plans.repair import repair_warehouse
from deedhouse.plans.sales_load import load_staged_sales
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    QUARANTINE_TABLES,
    RESIDENTIAL_DETAILS,
    SALES_FILES,
    SALES_UPLOAD,
)
from deedhouse.sources.warehouse import Transaction
from tests.building import row_multiset, page, sale, staged
from tests.stopping import crash_before

DAY = date(2020, 1, 15)
NEXT_DAY = date(2020, 1, 16)
PARCELS = [{"id": n, "parcel_id": str(n)} for n in (1, 2)]


def fact(key, day, amount, owner):
    return dict(zip(FACT_SALES.columns, (key, day, amount and Decimal(amount), owner)))


# Fact rows paired with their expected repair outcomes.
FACTS = [
    (fact(1, DAY, 200, "B"), "kept"),
    (fact(1, DAY, 200, "B"), "duplicate"),
    (fact(1, DAY, 200, "B"), "duplicate"),
    (fact(1, DAY, 200, "a"), "conflict"),
    (fact(1, DAY, 200, None), "conflict"),
    (fact(1, DAY, 100, "A"), "conflict"),
    (fact(1, DAY, 100, "A"), "conflict"),
    (fact(1, DAY, None, "A"), "conflict"),
    (fact(1, NEXT_DAY, None, None), "kept"),
    (fact(1, NEXT_DAY, None, None), "duplicate"),
    (fact(2, None, 5, "A"), "kept"),
    (fact(2, None, 5, "A"), "kept"),
    (fact(2, date(1999, 1, 1), 5, "A"), "kept"),
    (fact(9, DAY, 5, "A"), "orphan"),
    (fact(9, DAY, 5, "A"), "orphan"),
    (fact(2**40, None, 5, "A"), "orphan"),
]
INVALID_TABLES = {
    DIM_PARCEL: PARCELS,
    FACT_SALES: [row for row, _ in FACTS],
    RESIDENTIAL_DETAILS: [
        {"id": 1, "bed_rooms": 3},
        {"id": 8, "bed_rooms": 4, "style": "ROW"},
    ],
}


def test_repair_returns_each_row_once_with_its_outcome(spark, data_folder):
    expected = [(FACT_SALES.name, *row.values(), outcome) for row, outcome in FACTS]
    expected += [
        (RESIDENTIAL_DETAILS.name, key, None, None, None, outcome)
        for key, outcome in [(1, "kept"), (8, "orphan")]
    ]
    actual = row_multiset(queries.warehouse_repair(spark, data_folder(INVALID_TABLES)))
    assert actual == {row: expected.count(row) for row in expected}


def test_repair_is_atomic_and_idempotent(spark, stock, frame, monkeypatch):
    warehouse = stock(INVALID_TABLES)
    tables = [DIM_PARCEL, *QUARANTINE_TABLES, *QUARANTINE_TABLES.values()]

    def list_data_files():
        return [set(warehouse.read(table).inputFiles()) for table in tables]

    files_before = list_data_files()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Transaction, "commit", crash_before)
        repair_warehouse(spark, warehouse.location)
    assert list_data_files() == files_before

    assert repair_warehouse(spark, warehouse.location) == {
        "duplicate": 3,
        "conflict": 5,
        "orphan": 4,
    }
    files_after = list_data_files()
    assert files_after[0] == files_before[0] and [
        path.split("/")[-2] for path in files_after[1] & files_before[1]
    ] == ["part=1999"]
    assert foreign_key_check(spark, warehouse.location).isEmpty()
    assert constraint_check(spark, warehouse.location).filter("n_rows > 0").isEmpty()
    quarantined_df = warehouse.read(
        QUARANTINE_TABLES[RESIDENTIAL_DETAILS], lineage=True
    )
    assert row_multiset(quarantined_df, "id", "bed_rooms", "style", "written_by") == {
        (8, 4, "ROW", "stock"): 1
    }

    assert (
        repair_warehouse(spark, warehouse.location) == {}
        and list_data_files() == files_after
    )
    load_staged_sales(warehouse, frame(SALES_UPLOAD, staged(sale("new"))), "load")
    assert warehouse.read(DIM_PARCEL).filter("parcel_id = 'new'").first().id > 2**40


def test_repair_deduplicates_skewed_facts_without_window_or_explode(
    spark, stock, written_plans
):
    warehouse = stock(
        {
            DIM_PARCEL: PARCELS,
            FACT_SALES: [fact(1, DAY, 5, "A"), *[fact(2, None, 5, "A")] * 2] * 10_000,
        }
    )
    assert repair_warehouse(spark, warehouse.location) == {"duplicate": 9_999}
    assert not [
        plan for plan in written_plans if "Window" in plan or "Generate" in plan
    ]


def cut_off(parcel_id, day, amount, owner="A"):
    return sale(parcel_id, day, amount, owner)


# Each error table row, its expected outcome, and the amount stored for its parcel and date after release.
TRUNCATED_SALES = [
    (cut_off("1", DAY, "13...", "B"), "released", 1350),
    (cut_off("1", DAY, "13...", "B"), "duplicate", 1350),
    (cut_off("1", DAY, "135...", "B"), "duplicate", 1350),
    (cut_off("1", DAY, "13...", None), "duplicate", 1350),
    (cut_off("1", DAY, "12...", "A"), "duplicate", 1350),
    (cut_off("1", DAY, "1..."), "unrecovered", 1350),
    (cut_off("1", None, "13..."), "unrecovered", None),
    (cut_off("2", DAY, "7..."), "already_stored", None),
    (cut_off("3", DAY, "7..."), "unknown_parcel", None),
]
PRICES = [("1", "$1,250"), ("1", "$1,350"), ("2", "700"), ("3", "700")]
UNRELEASED = {
    DIM_PARCEL: PARCELS,
    FACT_SALES: [fact(2, DAY, None, "GIFT")],
    AMOUNT_ERRORS: [row for row, _, _ in TRUNCATED_SALES],
    HISTORY_STAGING: staged(
        *[
            {"parcel_id": n, "sale_date": "1/15/2020", "sale_price": price}
            for n, price in PRICES
        ]
    ),
}


def test_release_assigns_outcome_to_each_truncated_sale(spark, data_folder):
    columns = ("parcel_id", "sales_date", "sales_amount", "owner_name")
    expected = {
        (*map(row.get, columns), outcome, amount): 1
        for row, outcome, amount in TRUNCATED_SALES
    }
    assert (
        row_multiset(queries.quarantine_release(spark, data_folder(UNRELEASED)))
        == expected
    )


def test_release_is_atomic_and_idempotent(spark, stock, monkeypatch):
    warehouse = stock(UNRELEASED)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Transaction, "commit", crash_before)
        release_truncated_sales(spark, warehouse.location)
    assert [warehouse.read(table).count() for table in (FACT_SALES, AMOUNT_ERRORS)] == [
        1,
        9,
    ]

    for n_evaluated in (9, 3):
        assert release_truncated_sales(spark, warehouse.location).count() == n_evaluated
        assert row_multiset(warehouse.read(FACT_SALES)) == {
            (2, DAY, None, "GIFT"): 1,
            (1, DAY, 1350, "B"): 1,
        }
        remaining_errors = row_multiset(
            warehouse.read(AMOUNT_ERRORS), "parcel_id", "sales_amount"
        )
        assert remaining_errors == {
            ("1", "1..."): 1,
            ("1", "13..."): 1,
            ("3", "7..."): 1,
        }
