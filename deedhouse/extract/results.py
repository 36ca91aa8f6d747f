"""Extract sale records from search result pages, which list one sale per grid row."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, posexplode, struct, to_json

from deedhouse.extract.pages import prepare_captures
from deedhouse.functions.html import (
    find_element_by_path,
    find_elements_by_tag,
    row_cells,
)
from deedhouse.operators.records import (
    validate_sale_fields,
    prevent_inlining,
    to_rejects,
)

# The layout of the county's printable result page.
GRID_ROOT_ID = "Form1"
GRID_PATH = ("table", "tr", "td", "center", "table")
NUM_HEADER_ROWS = 4
LINK_CELL_TEXT = "Map Link"


def extract_grid_rows(pages: DataFrame) -> DataFrame:
    """Return all result grid rows, including headers, with a zero-based `row_pos` and the cell text in `cells`."""
    rows = prepare_captures(pages, "results").select(
        "page_id", "captured_at", _explode_grid_rows()
    )
    return rows.withColumn("cells", _extract_cells()).drop("row")


def result_records(pages: DataFrame) -> DataFrame:
    """Parse non-header grid rows into validated sale records, dropping the link cell regardless of its position."""
    rows = extract_grid_rows(pages).filter(col("row_pos") >= NUM_HEADER_ROWS)
    records = rows.withColumn("fields", array_remove("cells", LINK_CELL_TEXT))
    return validate_sale_fields(records, raw=to_json(struct("row_pos", "cells"))).drop(
        "cells"
    )


def build_result_rejects(records: DataFrame) -> DataFrame:
    """Build reject records for grid rows with a `problem`. Malformed rows include their position and cells."""
    return to_rejects(records, "results", "page_id", col("raw"))


@cache
def _explode_grid_rows() -> Column:
    grid = find_element_by_path(col("html"), GRID_ROOT_ID, GRID_PATH)
    return posexplode(find_elements_by_tag(grid, "tr")).alias("row_pos", "row")


@cache
def _extract_cells() -> Column:
    return prevent_inlining(row_cells(col("row")))
