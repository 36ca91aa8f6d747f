"""Tests comparing the market reports with hand-calculated results for a synthetic four-parcel county."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from deedhouse.analytics import queries
from deedhouse.analytics.cycles import find_downturns
from deedhouse.analytics.investors import compute_investor_flows
from deedhouse.analytics.revaluation import revalue_parcels
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    RESIDENTIAL_DETAILS,
    SITE_LABELS,
)
from tests.building import NOON, row_multiset, page, site_html
from tests.odd_tables import write_tables

day = date.fromisoformat


def make_fact_rows(*rows):
    return [
        {
            "id": key,
            "sales_date": sale_date and day(sale_date),
            "sales_amount": amount and Decimal(amount),
            "owner_name": owner,
        }
        for key, sale_date, amount, owner in rows
    ]


def site(page_id, parcel_id, property_type, homestead_status, days_later=0):
    fields = [
        "municipality",
        "property_type",
        "homestead_status_current",
        "homestead_status_next",
    ]
    html = site_html(
        zip(
            map(SITE_LABELS.get, fields),
            ["Elm", property_type, homestead_status, "Approved"],
        )
    )
    return page(page_id, "site", html, parcel_id, NOON + timedelta(days_later))


PARCEL_COLUMNS = (
    "id",
    "land_use_type",
    "municipality",
    "school_district",
    "property_address",
    "land_use_subtype",
)
PARCELS = [
    (1, "R", "Elm", "North", "1 Ash St", "Row"),
    (2, "R", "Elm", "North", "2 ASH ST", "Row"),
    (3, "R", None, None, "OAK LN", None),
    (4, "C", "Elm", "North", "4 ASH ST", "Shop"),
]
HOME_COLUMNS = (
    "id",
    "year_built_effective_year",
    "base_area",
    "bed_rooms",
    "remodeled_year",
)
HOMES = [(1, "1931 / 1941", "1,000", 2, "1999"), (2, "1939 /", "2000", 3, "19999")]
HOMES += [(3, "0 / 0", "N/A"), (4,), (9, "1950")]
COUNTY = {
    DIM_PARCEL: [dict(zip(PARCEL_COLUMNS, row)) for row in PARCELS],
    RESIDENTIAL_DETAILS: [dict(zip(HOME_COLUMNS, row)) for row in HOMES],
    FACT_SALES: make_fact_rows(
        (1, "2022-11-10", 100, "Lee  Kim"),
        (1, "2023-01-20", 300, "ACME, INC."),
        (1, "2024-03-01", None, "acme, inc."),
        (2, "2022-11-30", 200, "LEE KIM"),
        (2, None, 50, "UNDATED"),
        (3, "2023-02-05", 100, "ZINC AL"),
        (4, "2023-06-01", 900, "ACME, INC."),
        (9, "2024-01-01", 70, None),
    ),
    CAPTURED_PAGES: [
        site(1, "1", "Residential", "Approved", days_later=1),
        site(2, "1", "Residential", "Denied"),
        site(3, "2", "Residential", ""),
        site(4, "4", "Commercial", "Approved"),
    ],
}

NORTH_TOTALS = [
    (2022, 2, 2, 0, 300),
    (2023, 2, 2, 0, 1200),
    (2024, 1, 1, 1, None),
    (None, 5, 3, 1, 1500),
]
NULL_LOCATION_TOTALS = [(2023, 1, 1, 0, 100), (None, 1, 1, 0, 100)]
COUNTY_TOTALS = [
    (2022, 2, 2, 0, 300),
    (2023, 3, 3, 0, 1300),
    (2024, 1, 1, 1, None),
    (None, 6, 4, 1, 1600),
]
LATER_OWNERS = [
    (1, "ACME, INC.", 2, 0.5),
    (2, "LEE KIM", 1, 0.25),
    (3, "ZINC AL", 1, 0.25),
]

EXPECTED = {
    "yearly_price_change": [
        ("North", 2022, 2, 150, None, None, 1),
        ("North", 2023, 1, 300, 150, 2, 1),
        (None, 2023, 1, 100, None, None, 2),
    ],
    "trailing_year_prices": [
        ("Elm", day("2022-11-01"), 2, 2, 150, 150),
        ("Elm", day("2022-12-01"), 0, 2, 150, 150),
        ("Elm", day("2023-01-01"), 1, 3, 200, 200),
        (None, day("2023-02-01"), 1, 1, 100, 100),
    ],
    "seasonal_profile": [
        ("R", 1, 1, 0.25, 1.5),
        ("R", 2, 1, 0.25, 0.5),
        ("R", 11, 2, 0.5, 1),
        ("C", 6, 1, 1, 1),
        *[("R", month, 0, 0, None) for month in [*range(3, 11), 12]],
        *[("C", month, 0, 0, None) for month in range(1, 13) if month != 6],
    ],
    "top_streets": [("Elm", 2020, 1, "ASH ST", 3, 200)],
    "market_rollup": [
        *[("county", None, None, *totals) for totals in COUNTY_TOTALS],
        *[("district", "North", None, *totals) for totals in NORTH_TOTALS],
        *[("municipality", "North", "Elm", *totals) for totals in NORTH_TOTALS],
        *[
            (level, None, None, *totals)
            for level in ("district", "municipality")
            for totals in NULL_LOCATION_TOTALS
        ],
    ],
    "parcel_turnover": [
        ("Elm", 2022, 3, 2, 0, 2 / 3),
        ("Elm", 2023, 3, 2, 0, 2 / 3),
        ("Elm", 2024, 3, 0, 1, 0),
        (None, 2023, 1, 1, 0, 1),
        *[("Elm", year, 3, 0, 0, 0) for year in range(1985, 2022)],
        *[(None, year, 1, 0, 0, 0) for year in range(1985, 2025) if year != 2023],
    ],
    "quick_resale_rates": [
        ("Elm", 2022, 2, 1, 0.5, 200),
        ("Elm", 2023, 2, 0, 0, None),
        (None, 2023, 1, 0, 0, None),
    ],
    "holding_time_survival": [
        ("Row", 0, 4, 1, 0.75),
        ("Row", 1, 2, 1, 0.375),
        ("Row", 2, 1, 0, 0.375),
        ("Shop", 1, 1, 0, 1),
        (None, 1, 1, 0, 1),
    ],
    "ownership_periods": [
        (1, day("2022-11-10"), day("2023-01-20"), "LEE KIM", None, 100, 1),
        (1, day("2023-01-20"), None, "ACME, INC.", "LEE KIM", 300, 2),
        (2, day("2022-11-30"), None, "LEE KIM", None, 200, 1),
        (3, day("2023-02-05"), None, "ZINC AL", None, 100, 1),
        (4, day("2023-06-01"), None, "ACME, INC.", None, 900, 1),
        (9, day("2024-01-01"), None, None, None, 70, 1),
    ],
    "year_end_top_owners": [
        (2022, 1, "LEE KIM", 2, 1),
        *[(year, *row) for year in (2023, 2024) for row in LATER_OWNERS],
    ],
    "housing_stock_profile": [
        ("Elm", 1930, 2, 1500, 2.5, None, 1),
        (None, None, 1, None, None, None, 0),
    ],
    "homestead_share": [("Elm", 2, 1, 2, 0.5)],
}


def normalize_rows(rows):
    """Return the rows in a deterministic order, with numeric values converted to rounded floats."""
    numeric_types = (int, float, Decimal)
    return sorted(
        (
            [round(float(x), 9) if isinstance(x, numeric_types) else x for x in row]
            for row in rows
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def county_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("county"), COUNTY)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, county_dir, name):
    assert normalize_rows(
        getattr(queries, name)(spark, county_dir).collect()
    ) == normalize_rows(EXPECTED[name])


def test_investor_holdings_reflect_purchases_and_sales(frame):
    sales = make_fact_rows(
        (1, "2001-01-01", 5, "oak bank"),
        (1, "2021-03-01", None, "ACME,INC."),
        (1, "2021-12-31", 5, "ZINC AL"),
        (1, "2023-01-01", 5, "ELM L.P."),
        (2, "2021-05-01", 5, None),
        (2, "2023-05-01", 5, "LLC"),
        (2, "2023-06-01", 5, " llc"),
        (2, "2030-01-01", 5, "LEE KIM"),
        (3, "2030-01-01", 5, "ACME LP"),
        (4, "2021-01-01", 5, "SHOP CORP"),
    )
    assert set(
        row_multiset(
            compute_investor_flows(
                frame(FACT_SALES, sales * 2),
                frame(DIM_PARCEL, COUNTY[DIM_PARCEL]),
                2020,
                2023,
            )
        )
    ) == {
        ("Elm", 2020, 0, 0, 0, 1, 1, 1),
        ("Elm", 2021, 3, 1, 2, 2, 0, 0),
        ("Elm", 2022, 0, 0, 0, 2, 0, 0),
        ("Elm", 2023, 2, 1, 0, 2, 1, 0.5),
        *[(None, year, 0, 0, 0, 0, 0, None) for year in range(2020, 2024)],
    }


def test_downturn_spans_peak_to_recovery(spark):
    series = [
        (5, 90),
        (5, 100),
        (5, 80),
        (4, 10),
        (5, 80),
        (4, 500),
        (5, 100),
        (5, 100),
        (5, 200),
        (5, 150),
        (5, 190),
    ]
    rows = [
        (None, date(2020, month, 1), n_sales, float(price))
        for month, (n_sales, price) in enumerate(series, 1)
    ]
    rows += [("Rising", date(2020, month, 1), 5, float(month)) for month in (1, 2)]
    trailing_df = spark.createDataFrame(
        rows, ["municipality", "sale_month", "n_trailing", "trailing_median"]
    )
    assert row_multiset(find_downturns(trailing_df)) == {
        (
            None,
            day("2020-02-01"),
            100,
            day("2020-03-01"),
            80,
            0.2,
            day("2020-07-01"),
            5,
        ): 1,
        (None, day("2020-09-01"), 200, day("2020-10-01"), 150, 0.25, None, None): 1,
    }


def test_revaluation_uses_district_index_with_county_fallback(frame):
    districts = ["North", None, None, "North", "North", "South", "North", "North"]
    parcels = frame(
        DIM_PARCEL,
        [{"id": key, "school_district": name} for key, name in enumerate(districts)],
    )
    resales = [
        (0, 2020, 100),
        (0, 2024, 200),
        (1, 2020, 100),
        (1, 2024, 800),
        (2, 2022, 100),
        (2, 2024, 150),
    ]
    other_sales = [
        (3, 2020, 10),
        (3, 2020, 9),
        (3, 2021, 0),
        (4, 2022, 10),
        (5, 2020, 10),
        (6, 2019, 10),
        (7, 2025, 10),
    ]
    sales = frame(
        FACT_SALES,
        make_fact_rows(
            *[
                (key, f"{year}-06-01", amount, None)
                for key, year, amount in resales + other_sales
            ]
        ),
    )
    assert normalize_rows(
        revalue_parcels(sales, parcels, 2024).collect()
    ) == normalize_rows(
        [
            (0, day("2024-06-01"), 200, "district", 200),
            (1, day("2024-06-01"), 800, "county", 800),
            (2, day("2024-06-01"), 150, "county", 150),
            (3, day("2020-06-01"), 10, "district", 20),
            (4, day("2022-06-01"), 10, "county", 15),
            (5, day("2020-06-01"), 10, "county", 40),
            (6, day("2019-06-01"), 10, None, None),
            (7, None, None, None, None),
        ]
    )
