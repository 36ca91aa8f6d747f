"""Tests for the audits, using small tables with hand-computed expected results. All names and IDs are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from deedhouse.analytics.queries import sale_qualification
from deedhouse.audits import queries
from deedhouse.operators.queries import staging_rejects
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    RESIDENTIAL_DETAILS,
    SALES_UPLOAD,
    SITE_STAGING,
)
from tests.building import row_multiset, page, sale, site_html, staged

DAY = date(2020, 1, 15)


def parcels(*keys, **common_fields):
    return [{"id": key, "parcel_id": str(key), **common_fields} for key in keys]


def fact(key, amount=500, owner="LEE KIM", day=DAY):
    return {
        "id": key,
        "sales_date": day,
        "sales_amount": amount and Decimal(amount),
        "owner_name": owner,
    }


def test_capture_queue_lists_incomplete_parcels_without_usable_capture(
    spark, data_folder
):
    captures = [
        page(1, "site", site_html([("Municipality", "Elm")]), "1"),
        page(2, "site", site_html([("Property Type", "Exempt")]), "2"),
        page(3, "site", None, "3"),
        page(4, "site", "<p>Please try again</p>", "3"),
        page(5, "residential", "<p>No labels</p>", "1"),
    ]
    tables = {
        DIM_PARCEL: parcels(1, 2, 3, 4, 5) + parcels(6, municipality="Oak"),
        RESIDENTIAL_DETAILS: [{"id": key} for key in (2, 3, 4, 5)],
        SITE_STAGING: staged({"parcel_id": "5"}),
        CAPTURED_PAGES: captures,
    }
    queue_df = queries.capture_queue(spark, data_folder(tables)).selectExpr(
        "queue_position",
        "page_kind",
        "parcel_id",
        "n_attempts",
        "timestampdiff(HOUR, last_attempt_at, retry_after)",
    )
    assert list(map(tuple, queue_df.collect())) == [
        (1, "residential", "6", 0, None),
        (2, "site", "4", 0, None),
        (3, "site", "2", 1, 1),
        (4, "site", "3", 2, 2),
    ]


def test_tax_map_id_disambiguates_parcel_id_repairs(spark, data_folder):
    correct_id = "07000000001"
    similar_id = "00700000000"
    defects = {
        "007000000001": "too_long",
        "070000000019": "too_long",
        "07-000-000001": "extra_characters",
        "7000000001/2": "extra_characters",
        "\t07000000001 ": "padded",
        "7000000001": "too_short",
    }
    parcel_rows = [
        {"id": 1, "parcel_id": correct_id, "tax_map_id": "01-01-001:000"},
        {"id": 2, "parcel_id": similar_id},
    ]
    staged_rows = staged(*map(sale, [*defects, correct_id, "N/A", "55", "55"]))
    assert row_multiset(
        queries.parcel_id_repairs(
            spark, data_folder({DIM_PARCEL: parcel_rows, SALES_UPLOAD: staged_rows})
        )
    ) == {
        **{
            (raw_id, defect, correct_id, 1, 1, True): 1
            for raw_id, defect in defects.items()
        },
        ("N/A", "no_number", None, None, 1, False): 1,
        ("55", "too_short", "00000000055", None, 2, False): 1,
    }


def test_sale_qualification_assigns_each_verdict(spark, data_folder):
    market_sales = [
        fact(key, 200_000 + 1000 * key, f"BUYER {key}") for key in range(1, 31)
    ]
    duplicate = market_sales[0] | {"sales_date": DAY + timedelta(2)}
    edge_cases = [
        fact(31, None),
        *[fact(key, 450_000, "ACME LLC") for key in (32, 33)],
        fact(34, 9_000_000),
        fact(99),
    ]
    parcel_rows = parcels(*range(1, 35), municipality="Elm", land_use_type="R")
    verdicts_df = sale_qualification(
        spark,
        data_folder(
            {
                DIM_PARCEL: parcel_rows,
                FACT_SALES: [*market_sales, duplicate, *edge_cases],
            }
        ),
    )
    assert row_multiset(verdicts_df, "id", "verdict") == {
        **{(key, "open_market"): 1 for key in range(1, 31)},
        (1, "recorded_twice"): 1,
        (31, "no_price"): 1,
        (32, "package"): 1,
        (33, "package"): 1,
        (34, "outlier"): 1,
        (99, "unknown_parcel"): 1,
    }


def test_staged_row_outcomes_and_reject_reasons(spark, data_folder):
    long_id = "1" * 12
    cases = [
        (sale("1"), "already_stored", None),
        (sale("2"), "loaded", None),
        (sale("2", amount="7"), "duplicate", None),
        (sale("2", None), "loaded", None),
        (sale("2", None), "duplicate", None),
        (sale("3", amount=None), "no_amount", None),
        (sale("3", amount="12..."), "cut_amount", None),
        (sale("3", amount="$5"), "bad_amount", "bad_amount"),
        (sale(long_id), "long_id", "long_id"),
        (sale(long_id, amount=None), "no_amount", None),
    ]
    history = [
        ("1", "1/1/2000", "$5"),
        ("1", "2/30/2000", "$5"),
        ("1", "1/1/2000", "EXEMPT"),
        ("9", "1/1/2000", "$5"),
    ]
    tables = {
        DIM_PARCEL: parcels(1),
        FACT_SALES: [fact(1)],
        SALES_UPLOAD: staged(*[row for row, _, _ in cases]),
        HISTORY_STAGING: staged(
            *[
                dict(zip(("parcel_id", "sale_date", "sale_price"), entry))
                for entry in history
            ]
        ),
    }
    data_dir = data_folder(tables)
    expected_outcomes = {
        (seq, outcome): 1 for seq, (_, outcome, _) in enumerate(cases, start=1)
    }
    assert (
        row_multiset(
            queries.staged_sale_outcomes(spark, data_dir), "src_seq", "outcome"
        )
        == expected_outcomes
    )
    assert row_multiset(
        staging_rejects(spark, data_dir), "source", "source_id", "reason"
    ) == {
        **{
            ("sales_upload", seq, reason): 1
            for seq, (_, _, reason) in enumerate(cases, start=1)
            if reason
        },
        ("stg_sale_history", 2, "bad_date"): 1,
        ("stg_sale_history", 3, "bad_amount"): 1,
        ("stg_sale_history", 4, "unknown_parcel"): 1,
    }


def test_exponential_backoff_is_capped_at_max_wait(spark, data_folder):
    data_dir = data_folder(
        {
            DIM_PARCEL: parcels(1),
            CAPTURED_PAGES: [page(n, "site", None, "1") for n in range(10)],
        }
    )
    for kwargs, expected_hours in [({}, 168), ({"longest_wait_hours": 1000}, 512)]:
        (retry,) = (
            queries.capture_queue(spark, data_dir, **kwargs)
            .filter("page_kind = 'site'")
            .collect()
        )
        assert (
            retry.retry_after - retry.last_attempt_at
        ).total_seconds() == expected_hours * 3600


def test_detects_orphans_and_constraint_violations(spark, data_folder):
    tables = {
        DIM_PARCEL: [*parcels(1), {"id": 2, "parcel_id": "1", "land_use_type": "RR"}],
        FACT_SALES: [fact(1), fact(1, 600), fact(9, day=None), fact(9, day=None)],
        RESIDENTIAL_DETAILS: [{"id": 2}, {"id": 8}],
        SALES_UPLOAD: staged(
            sale("1", owner="é" * 255), sale("1", owner="x" * 256, tax_map_id=None)
        ),
    }
    data_dir = data_folder(tables)
    expected_orphans = {
        ("fact_sales", 9, 2): 1,
        ("dim_parcel_residential_details", 8, 1): 1,
    }
    assert row_multiset(queries.foreign_key_check(spark, data_dir)) == expected_orphans
    assert row_multiset(
        queries.constraint_check(spark, data_dir).filter("n_rows > 0")
    ) == {
        ("dim_parcel", "parcel_id", "unique", 2): 1,
        ("dim_parcel", "land_use_type", "length", 1): 1,
        ("fact_sales", "id,sales_date", "unique", 2): 1,
        ("sales_upload", "owner_name", "length", 1): 1,
        ("sales_upload", "tax_map_id", "not_null", 1): 1,
    }
