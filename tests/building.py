"""Builders for test rows and HTML pages. All names, addresses and prices are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime
from html import escape

import pyarrow as pa

from deedhouse.schemas import MONEY, SALE_COLUMNS, Table

NOON = datetime(2025, 1, 10, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(19, 2),
}


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in table.types.items()]),
    )


def row_multiset(df, *columns) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sale(
    parcel_id, day=date(2020, 1, 15), amount="1000", owner="LEE KIM", **others
) -> dict:
    values = (
        parcel_id,
        "01-01-001:000",
        owner,
        "12 ASH ST",
        day,
        amount,
        "R-Single Family",
    )
    return {
        "batch_id": 1,
        "scraped_at": NOON,
        **dict(zip(SALE_COLUMNS, values)),
        **others,
    }


def staged(*rows: dict) -> list[dict]:
    return [{"src_seq": position, **row} for position, row in enumerate(rows, start=1)]


def page(page_id, kind, html, parcel_id=None, captured_at=NOON) -> dict:
    url = f"https://county.invalid/{kind}"
    return dict(
        page_id=page_id,
        page_kind=kind,
        parcel_id=parcel_id,
        url=url,
        html=html,
        captured_at=captured_at,
    )


def table_rows_html(rows) -> str:
    return "".join(
        "<tr>" + "".join(f"<td>{escape(cell or '')}</td>" for cell in row) + "</tr>"
        for row in rows
    )


def results_html(records) -> str:
    rows_html = table_rows_html(
        [["Search results"], ["Criteria"], [""], ["Headings"], *records]
    )
    return f'<form id="Form1"><table><tr><td><center><table>{rows_html}</table></center></td></tr></table></form>'


def residential_html(fields) -> str:
    """Render (label, value) pairs as an HTML table, omitting the data cell when the value is None."""
    cells = (
        f'<td class="DataletSideHeading">{escape(label)}</td>'
        + ("" if value is None else f'<td class="DataletData">{escape(value)}</td>')
        for label, value in fields
    )
    return "<table>" + "".join(f"<tr>{row}</tr>" for row in cells) + "</table>"


def site_html(fields, history=()) -> str:
    parcel_rows = table_rows_html([f"{label}:", value] for label, value in fields)
    owner_rows = table_rows_html(
        [["Owner", "Book", "Page", "Sale Date", "Sale Price"], *history]
    )
    return f'<table id="Parcel">{parcel_rows}</table><table id="Owner History">{owner_rows}</table>'
