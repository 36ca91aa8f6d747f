"""Tests for the page extractors, using synthetic HTML pages."""

from datetime import date

from deedhouse.extract import results, site
from deedhouse.operators.records import filter_valid
from deedhouse.schemas import CAPTURED_PAGES, SALE_COLUMNS, SITE_LABELS
from tests.building import row_multiset, page, results_html, site_html

RECORD = [
    "00000000001",
    "01-01-001:000",
    "LEE & KIM",
    "12 ASH ST",
    "01/15/2020",
    "",
    "R-Single Family",
]


def test_finds_results_grid_regardless_of_surrounding_markup(frame):
    base_html = results_html([[*RECORD[:2], "Map Link", *RECORD[2:]]])
    decoy = (
        results_html([["decoy", *RECORD[1:]]])
        .removeprefix('<form id="Form1">')
        .removesuffix("</form>")
    )
    layouts = [
        base_html,
        base_html.replace("<table>", "<TABLE border=1>\n<tbody>").replace(
            "</table>", "</tbody></TABLE>"
        ),
        decoy
        + base_html.replace(
            '"Form1">',
            f"'Form1'><input type=hidden><p>Note<div>{decoy}</div><!-- {decoy} -->",
        ),
        base_html.replace(
            "<tr><td><center>",
            "</table><table><tr><td>x</td></tr><tr><td></td><td><center><br>",
        ),
        base_html.replace(
            "<td>Criteria</td>",
            "<td><table><tr><td>a</td></tr><tr><td>b</td></tr></table></td>",
        ),
    ]
    pages_df = frame(
        CAPTURED_PAGES,
        [page(n, "results", html) for n, html in enumerate([*layouts, decoy, None])],
    )
    expected_sale = (*RECORD[:4], date(2020, 1, 15), None, RECORD[6])
    actual = row_multiset(
        filter_valid(results.result_records(pages_df)),
        "page_id",
        "row_pos",
        *SALE_COLUMNS,
    )
    assert actual == {(n, 4, *expected_sale): 1 for n in range(len(layouts))}


def test_malformed_grid_rows_are_rejected_with_raw_values(frame):
    records = [
        RECORD[:6],
        ["", *RECORD[1:]],
        [*RECORD[:4], "02/30/2020", *RECORD[5:]],
        RECORD,
    ]
    pages_df = frame(CAPTURED_PAGES, [page(9, "results", results_html(records))])
    rejects_df = results.build_result_rejects(results.result_records(pages_df))
    assert row_multiset(rejects_df, "source_id", "reason") == {
        (9, "bad_width"): 1,
        (9, "missing_id"): 1,
        (9, "bad_date"): 1,
    }
    assert "02/30/2020" in rejects_df.filter("reason = 'bad_date'").first().raw


def test_extracts_site_fields_by_label(frame):
    block = """<div id="Parcel"><div>Heading</div><br>School District Elm School District<br>
        <div>Legal Description: 2 STY HSE<br>LOT: 7<br>Municipality's edge<br></div>Site Location:12 ASH ST<br>
        Homestead %<br>Site Location: later<br>Additional Info: a:b<br>Veteran's Exemption: No</div>
        <br>Municipality: outside"""
    row = (
        site.extract_site_blocks(frame(CAPTURED_PAGES, [page(1, "site", block)]))
        .select(*SITE_LABELS)
        .first()
    )
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "site_location": "12 ASH ST",
        "legal_description": "2 STY HSE LOT 7 Municipality's edge",
        "school_district": "Elm School District",
        "homestead_percent": "",
        "additional_info": "a b",
    }


def test_history_reads_date_and_price_from_last_two_cells(frame):
    rows = [["O'NEIL, PAT", "10", "20", "01/15/2020", "$250,000"], [""], ["", "x", "y"]]
    rows += [["FOX LEE", "", "$1"], ["A", "B"]]
    history_df = site.owner_histories(
        frame(CAPTURED_PAGES, [page(1, "site", site_html([], rows))])
    )
    assert sorted(
        row_multiset(history_df, "entry_pos", "owner", "sale_date", "sale_price")
    ) == [
        (0, "O'NEIL, PAT", "01/15/2020", "$250,000"),
        (1, "FOX LEE", "", "$1"),
        (2, "A", "A", "B"),
    ]
