"""Tests for enrichment and full refresh: reruns, interruptions and restarts."""

from itertools import product

import pytest
from deedhouse.extract.site import extract_first_site_details
from deedhouse.plans import queries
from deedhouse.plans.requests import enrich_parcels
from deedhouse.plans.setup import import_tables
from deedhouse.schemas import (
    CAPTURED_PAGES,
    DIM_PARCEL,
    FACT_SALES,
    HISTORY_STAGING,
    REJECTS,
    RESIDENTIAL_DETAILS,
    RESIDENTIAL_STAGING,
    SALES_UPLOAD,
    SITE_STAGING,
)
from deedhouse.sources.tables import read_table
from tests.building import row_multiset, page, residential_html, sale, site_html, staged

HISTORY = [["PAGE", day, "$3"] for day in ("01/15/2020", "1/15/2010", "1/15/2000")] + [
    ["UNDATED", "", "$1"]
]


@pytest.fixture
def pages(frame):
    return frame(
        CAPTURED_PAGES,
        [
            page(1, "residential", None, "1"),
            page(
                2,
                "residential",
                residential_html([("Bed Rooms", "3"), ("Full Baths", "1.5")]),
                "1",
            ),
            page(3, "residential", residential_html([("Bed Rooms", "9")]), "1"),
            page(4, "site", "<p>Please try again</p>", "1"),
            page(
                5,
                "site",
                site_html(
                    [("Municipality", "Elm")], [*HISTORY, ["BAD", "1/1/2001", "EXEMPT"]]
                ),
                "1",
            ),
            page(6, "site", site_html([("Municipality", "Oak")], HISTORY), "1"),
            page(7, "site", site_html([("Property Type", "Exempt")]), "2"),
        ],
    )


@pytest.fixture
def one_parcel(warehouse, frame):
    import_tables(
        warehouse,
        {DIM_PARCEL: frame(DIM_PARCEL, [{"id": 10, "parcel_id": "1"}])},
        "import",
    )
    return warehouse


def stop(*_):
    raise RuntimeError("stopped")


def test_enriches_only_requested_parcel_when_others_are_staged(stock, pages):
    parcels = [{"id": n, "parcel_id": str(n)} for n in (1, 2, 3)]
    staged_sites = staged(
        *[{"parcel_id": str(n), "municipality": "Staged"} for n in (1, 2, 3, 4)]
    )
    warehouse = stock(
        {
            DIM_PARCEL: parcels,
            SITE_STAGING: staged_sites,
            HISTORY_STAGING: staged({"parcel_id": "2"}),
        }
    )
    enrich_parcels(warehouse, pages, "1", "request")
    assert row_multiset(warehouse.read(DIM_PARCEL), "id", "municipality") == {
        (1, "Staged"): 1,
        (2, None): 1,
        (3, None): 1,
    }
    assert row_multiset(warehouse.read(SITE_STAGING), "parcel_id") == {
        ("2",): 1,
        ("3",): 1,
        ("4",): 1,
    }
    assert warehouse.read(HISTORY_STAGING).count() == 1
    assert row_multiset(warehouse.read(REJECTS), "source") == {
        ("residential",): 1,
        ("site",): 1,
    }
