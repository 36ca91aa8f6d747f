"""Tests for loading sales from staging, CSV folders and result pages."""

import os
import random
from datetime import date
from decimal import Decimal

import pytest

from deedhouse import Warehouse
from deedhouse.operators.search import Backfill, Period, StreetSearch
from deedhouse.plans import page_loads, sales_load
from deedhouse.plans.csv_load import load_csv_folder
from deedhouse.plans.page_loads import backfill_years, load_street
from deedhouse.plans.sales_load import LoadOptions, RejectedRowsError, load_staged_sales
from deedhouse.plans.setup import import_tables
from deedhouse.schemas import (
    AMOUNT_ERRORS,
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    LOADED_FILES,
    REJECTS,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
)
from deedhouse.sources.csv_files import export_sales, read_export
from deedhouse.sources.warehouse import Transaction
from tests.building import row_multiset, page, results_html, sale, staged

# Synthetic batch with one case for each load rule.
EDGE_CASES = """ParcelID,TaxMapID,OwnerName,PropertyAddress,SalesDate,SalesAmount,LandUseDescription
00000000001,01-01-001:000,PARK SAM,12 ASH STREET,01/15/2020,260000,R-Single Family
00000000001,01-01-001:000,"O'NEIL, PAT",12 ASH ST,01/15/2020,250000,R-Single Family
00000000001,01-01-001:000,"O'NEIL, PAT",12 ASH ST,01/15/2020,250000,R-Single Family
00000000002,01-01-002:000,"THE ""OAK"" TRUST",7 BIRCH RD,12/31/2020,1,C - Retail
00000000003,01-01-003:000,ACME LLC,9 2ND AVE,03/02/2019,1250...,R-Semi-Detached
00000000004,01-01-004:000,KIM JO,4 CEDAR LN,04/04/2019,,Vacant
000000000059,01-01-005:000999,RAY ALEX,5 ASPEN CT,05/05/2019,90000,RES-Condo
00000000006,01-01-006:000,DOE CHRIS,6 ELM ST,,0,
00000000006,01-01-006:000,DOE CHRIS,6 ELM ST,,$5,
00000000007,01-01-007:000,DOE CHRIS,7 ELM ST,02/30/2020,5,
"""


def table_row_counts(warehouse):
    return [
        warehouse.read(table).count()
        for table in (DIM_PARCEL, FACT_SALES, AMOUNT_ERRORS)
    ]


def parcel_sales(warehouse, *parcel_columns):
    joined_df = warehouse.read(FACT_SALES).join(warehouse.read(DIM_PARCEL), "id")
    return row_multiset(
        joined_df,
        "parcel_id",
        "sales_date",
        "sales_amount",
        "owner_name",
        *parcel_columns,
    )


def stop(*_, **__):
    raise RuntimeError("stopped")


def test_csv_folder_load_applies_all_rules_and_ingests_each_file_once(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = tmp_path / "incoming files"
    folder.mkdir()
    assert load_csv_folder(spark, str(folder), warehouse.location) == 0
    (folder / "b.csv").write_text(EDGE_CASES)
    (folder / "notes.txt").write_text("not\nsales")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(sales_load.Batch, "add_facts", stop)
        load_csv_folder(spark, str(folder), warehouse.location)
    assert table_row_counts(warehouse) == [0, 0, 0]

    assert load_csv_folder(spark, str(folder), warehouse.location) == 1
    assert parcel_sales(warehouse, "property_address") == {
        (
            "00000000001",
            date(2020, 1, 15),
            Decimal(250000),
            "O'NEIL, PAT",
            "12 ASH ST",
        ): 1,
        ("00000000002", date(2020, 12, 31), None, 'THE "OAK" TRUST', "7 BIRCH RD"): 1,
        ("00000000006", None, Decimal(0), "DOE CHRIS", "6 ELM ST"): 1,
    }
    assert row_multiset(warehouse.read(REJECTS), "source", "parcel_id", "reason") == {
        ("sales_files", "000000000059", "long_id"): 1,
        ("sales_files", "00000000006", "bad_amount"): 1,
        ("sales_files", "00000000007", "bad_date"): 1,
    }
    parcels_before = row_multiset(warehouse.read(DIM_PARCEL))

    assert load_csv_folder(spark, str(folder), warehouse.location) == 0
    assert table_row_counts(warehouse) == [6, 3, 1]
    (folder / "a.csv").write_text(EDGE_CASES)
    assert load_csv_folder(spark, str(folder), warehouse.location) == 1
    assert table_row_counts(warehouse) == [6, 4, 2]
    assert row_multiset(warehouse.read(DIM_PARCEL)) == parcels_before
    assert row_multiset(warehouse.read(SALES_UPLOAD), "batch_id") == {(2,): 9}
    assert row_multiset(warehouse.read(LOADED_FILES), "file_id") == {(1,): 1, (2,): 1}


def test_csv_records_are_ranked_by_raw_field_values(spark, warehouse, tmp_path):
    records = ["000000000019,a,,LONG ID,,,", "00000000001,z,,EXACT ID,,,"]
    records += ["2,t,,ANY,2020-01-05,10,", "2,t,,ANY,1/5/2020,20,"]
    records += [
        f"2,t,,ANY,1/{day}/2020,{amount},"
        for day, amount in [(6, 90000), (6, 100000), (7, 1), (7, 0)]
    ]
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "a.csv").write_text("\n".join(["header", *records]))
    load_csv_folder(spark, str(tmp_path / "incoming"), warehouse.location)
    assert row_multiset(warehouse.read(DIM_PARCEL), "property_address") == {
        ("EXACT ID",): 1,
        ("ANY",): 1,
    }
    assert row_multiset(warehouse.read(FACT_SALES), "sales_amount") == {
        (20,): 1,
        (100000,): 1,
        (0,): 1,
    }


def test_file_is_reloaded_only_when_content_changes(spark, warehouse, tmp_path):
    csv_path = tmp_path / "incoming" / "a.csv"
    csv_path.parent.mkdir()
    for mtime, (owner, n_loaded) in enumerate(
        [("OLD", 1), ("NEW", 1), ("NEW", 0)], start=1
    ):
        csv_path.write_text(f"header\n1,t,{owner},,,10,")
        os.utime(csv_path, (mtime, mtime))
        assert (
            load_csv_folder(spark, str(csv_path.parent), warehouse.location) == n_loaded
        )
    assert row_multiset(warehouse.read(FACT_SALES), "owner_name") == {
        ("OLD",): 1,
        ("NEW",): 1,
    }


def test_folder_load_skips_superseded_exports(spark, warehouse, frame, tmp_path):
    folder = tmp_path / "sales 100%"
    folder.mkdir()
    (folder / "own.csv").write_text("header\nown,t,,,,10,")
    for parcel_id in ("old", "new"):
        export_sales(frame(SALES_UPLOAD, staged(sale(parcel_id))), str(folder))
    load_csv_folder(spark, str(folder), warehouse.location)
    assert row_multiset(warehouse.read(DIM_PARCEL), "parcel_id") == {
        ("own",): 1,
        ("new",): 1,
    }


def test_load_prunes_fact_partitions_to_batch_years(warehouse, frame, monkeypatch):
    def make_batch(*years):
        return frame(
            SALES_UPLOAD, staged(*[sale("1", date(year, 1, 15)) for year in years])
        )

    load_staged_sales(warehouse, make_batch(1990, 2005, 2020), "first")
    input_files = []
    original_append = Transaction.append
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda *args: input_files.extend(args[2].inputFiles())
        or original_append(*args),
    )
    load_staged_sales(warehouse, make_batch(1990, 2020, 2021), "second")
    assert {path.split("/")[-2] for path in input_files if FACT_SALES.name in path} == {
        "part=1990",
        "part=2020",
    }
    assert warehouse.read(FACT_SALES).count() == 4


def test_batch_replay_is_idempotent_per_job(warehouse, frame):
    batch_df = frame(
        SALES_UPLOAD, staged(sale("1"), sale("1", day=None), sale("2", amount="12..."))
    )
    for job, expected in [
        ("first", [2, 2, 1]),
        ("first", [2, 2, 1]),
        ("second", [2, 3, 2]),
    ]:
        load_staged_sales(warehouse, batch_df, job)
        assert table_row_counts(warehouse) == expected


@pytest.mark.parametrize(
    "bad", [sale("2", amount="1.50"), sale("2", amount="3000000000"), sale("2" * 12)]
)
def test_strict_load_fails_atomically_on_any_reject(warehouse, frame, bad):
    with pytest.raises(RejectedRowsError):
        load_staged_sales(
            warehouse,
            frame(SALES_UPLOAD, staged(sale("1"), bad)),
            "load",
            LoadOptions(strict=True),
        )
    assert not warehouse.exists()


@pytest.mark.parametrize("id_length", [1, 12])
def test_strict_load_allows_missing_and_truncated_amounts(warehouse, frame, id_length):
    batch_df = frame(
        SALES_UPLOAD,
        staged(sale("1" * id_length, amount=None), sale("2" * id_length, amount="...")),
    )
    load_staged_sales(warehouse, batch_df, "load", LoadOptions(strict=True))
    assert table_row_counts(warehouse) == [2, 0, 1]


def test_new_parcels_do_not_reuse_orphaned_surrogate_keys(warehouse, frame):
    orphans = {
        table: frame(table, [{"id": key}])
        for table, key in [(FACT_SALES, 2**40), (RESIDENTIAL_DETAILS, 2**41)]
    }
    import_tables(warehouse, orphans, "orphans")
    load_staged_sales(warehouse, frame(SALES_UPLOAD, staged(sale("1"))), "load")
    assert warehouse.read(DIM_PARCEL).first().id > 2**41


def test_search_start_and_end_dates_default_independently():
    today = date(2024, 12, 31)
    assert Period.parse(today=today) == Period(date(2024, 1, 1), today)
    assert Period.parse(end="2024-06-30", today=today) == Period(
        date(2024, 1, 1), date(2024, 6, 30)
    )
    assert Period.parse(start="2001-02-03", today=today) == Period(
        date(2001, 2, 3), today
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("m", "2021-02-30"),
        ("m", None, "12/31/2020"),
        ("m", "20210203"),
        ("m", ""),
        ("",),
    ],
)
def test_street_search_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        StreetSearch.parse(*arguments)


@pytest.mark.parametrize(
    ("years", "error"),
    [
        ((2021, 2020), ValueError),
        ((0, 2020), ValueError),
        (("2020", 2021), TypeError),
        ((True, 2021.0), TypeError),
    ],
)
def test_backfill_rejects_invalid_year_ranges(years, error):
    with pytest.raises(error):
        Backfill(*years)


def test_custom_backfill_initials_match_numbered_streets(frame):
    sales_df = frame(
        SALES_UPLOAD,
        staged(sale("1", property_address="9 2ND AVE"), sale("2"), sale("2")),
    )
    counts_df = Backfill(2020, 2020, initials="2xa").slice_counts(sales_df)
    assert sorted(row_multiset(counts_df, "run_order", "prefix", "n_rows")) == [
        (1, "2", 1),
        (2, "x", 0),
        (3, "a", 2),
    ]


def test_street_load_returns_match_count_and_is_idempotent(
    spark, warehouse, frame, tmp_path
):
    records = [
        ["1", "t", "A", "5 maple rd", "01/01/2024", "10", ""],
        ["1", "t", "B", "5 MAPLE RD", "01/01/2024", "20", ""],
        ["2", "t", "C", "MAIN ST", "12/31/2024", "30...", ""],
        ["3", "t", "D", "5 MAIN ST", "12/31/2023", "40", ""],
        ["4", "t", "E", "5 ELM ST", "06/30/2024", "50", ""],
        ["too", "short"],
    ]
    pages_df = frame(CAPTURED_PAGES, [page(1, "results", results_html(records))])
    search = StreetSearch.parse("Ma", today=date(2024, 12, 31))
    export_dir = str(tmp_path / "csv")
    for job, n_matches in [("first", 3), ("first", None), ("second", 3)]:
        assert load_street(warehouse, pages_df, search, export_dir, job) == n_matches
        assert parcel_sales(warehouse) == {("1", date(2024, 1, 1), Decimal(10), "A"): 1}
    assert row_multiset(read_export(spark, export_dir), "owner_name") == {
        ("A",): 1,
        ("B",): 1,
        ("C",): 1,
    }
    assert row_multiset(warehouse.read(REJECTS), "source", "reason") == {
        ("results", "bad_width"): 1
    }


def test_strict_street_load_fails_only_on_invalid_amounts_in_matching_rows(
    warehouse, frame, tmp_path
):
    records = [
        ["1", "t", "A", f"5 {street} ST", "1/1/2024", amount, ""]
        for street, amount in ("E1", "O?")
    ]
    pages_df = frame(CAPTURED_PAGES, [page(1, "results", results_html(records))])
    strict_options = LoadOptions(strict=True)
    elm_search, oak_search = (
        StreetSearch.parse(street, today=date(2024, 12, 31)) for street in "eo"
    )
    assert (
        load_street(
            warehouse,
            pages_df,
            elm_search,
            str(tmp_path / "csv"),
            "elm",
            strict_options,
        )
        == 1
    )
    with pytest.raises(RejectedRowsError, match="bad_amount in results 1"):
        load_street(
            warehouse,
            pages_df,
            oak_search,
            str(tmp_path / "csv"),
            "oak",
            strict_options,
        )


def test_result_page_is_parsed_once_across_searches(
    warehouse, frame, tmp_path, monkeypatch
):
    pages = [
        page(
            n,
            "results",
            results_html([[str(n), "t", "A", "5 ELM ST", "1/1/2024", "10", ""]]),
        )
        for n in (1, 2)
    ]
    parsed_ids = []
    original_parse = page_loads.result_records
    monkeypatch.setattr(
        page_loads,
        "result_records",
        lambda df: parsed_ids.append(row_multiset(df, "page_id")) or original_parse(df),
    )
    for street, input_pages, n_matches in [
        ("oak", pages[:1], 0),
        ("elm", pages, 2),
        ("e", pages[1:], 1),
    ]:
        search = StreetSearch.parse(street, today=date(2024, 12, 31))
        assert (
            load_street(
                warehouse,
                frame(CAPTURED_PAGES, input_pages),
                search,
                str(tmp_path / "csv"),
                street,
            )
            == n_matches
        )
    assert parsed_ids == [{(1,): 1}, {(2,): 1}, {}]


def test_backfill_matches_sequential_loads_by_year_and_letter(
    spark, warehouse, frame, tmp_path
):
    rng = random.Random(3)
    records = [
        [
            str(n % 9),
            "t",
            f"OWNER {n}",
            f"{n} {rng.choice('aB2')}",
            f"1/1/{rng.randint(2018, 2020)}",
            str(n),
            "",
        ]
        for n in range(60)
    ]
    pages_df = frame(
        CAPTURED_PAGES,
        [page(n, "results", results_html(records[n::2])) for n in range(2)],
    )
    empty_slices = backfill_years(warehouse, pages_df, 2019, 2020, "backfill")
    assert empty_slices == [
        (year, letter) for year in (2020, 2019) for letter in "cdefghijklmnopqrstuvwxyz"
    ]
    assert backfill_years(warehouse, pages_df, 2019, 2020, "backfill") is None

    sequential_warehouse = Warehouse(spark, str(tmp_path / "in-turn"))
    for year, letter in [(2020, "a"), (2020, "b"), (2019, "a"), (2019, "b")]:
        search = StreetSearch.parse(letter, f"{year}-01-01", f"{year}-12-31")
        load_street(
            sequential_warehouse, pages_df, search, str(tmp_path / "csv"), str(search)
        )
    assert parcel_sales(warehouse, "property_address") == parcel_sales(
        sequential_warehouse, "property_address"
    )
