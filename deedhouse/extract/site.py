"""Extract the labelled parcel details block and the owner history table from site pages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    trim,
)

from deedhouse.extract.pages import prepare_captures
from deedhouse.functions.html import (
    find_element_by_id,
    find_elements_by_tag,
    row_cells,
    visible_text,
)
from deedhouse.operators.grouping import first_per_key
from deedhouse.operators.records import prevent_inlining
from deedhouse.schemas import CLOSING_SITE_LABEL, SITE_LABELS, STAGED_SITE_FIELDS

# The layout of the county's site page.
BLOCK_ID = "Parcel"
HISTORY_ID = "Owner History"
HISTORY_HEADING = "Owner"

_LABEL_PATTERN = "|".join(
    rf"\Q{label}\E" for label in (*SITE_LABELS.values(), CLOSING_SITE_LABEL)
)
_FIELD_START_PATTERN = f"(?:{_LABEL_PATTERN})(?=[: ]|$)"
# Matches a line that starts with a label, plus any unlabelled continuation lines.
_FIELD_PATTERN = (
    rf"(?md)^{_FIELD_START_PATTERN}.*+(?:\n(?!{_FIELD_START_PATTERN}).*+)*+"
)


def extract_site_blocks(pages: DataFrame) -> DataFrame:
    """Return one row with the eleven site fields for each page that has a parcel block.

    Fields are matched by label, so their order does not matter. A missing label yields null, and a label without a
    value yields an empty string. If a label is duplicated, the first occurrence is used.
    """
    return _add_site_fields(pages).select(
        "page_id", "parcel_id", "captured_at", *SITE_LABELS
    )


def extract_first_site_details(
    pages: DataFrame, with_history: bool = False
) -> DataFrame:
    """Extract the fields stored in the warehouse from each parcel's first page that has a parcel block.

    If `with_history` is set, also extract that page's past sales in the same pass, for `explode_history_entries`.
    """
    history_cols = [_extract_history_rows().alias("history")] if with_history else []
    sites = _add_site_fields(pages).select(
        "parcel_id", "page_id", *STAGED_SITE_FIELDS, *history_cols
    )
    return first_per_key(sites, ["parcel_id"], ["page_id"])


def owner_histories(pages: DataFrame) -> DataFrame:
    """Extract the owner history entries from every site page. See `explode_history_entries`."""
    return explode_history_entries(
        prepare_captures(pages, "site").withColumn(
            "history", prevent_inlining(_extract_history_rows())
        )
    )


def explode_history_entries(sites: DataFrame) -> DataFrame:
    """Explode the `history` column into one row per past sale, with string values and a zero-based `entry_pos`.

    Older entries lack the book and page cells, so date and price are indexed from the end of the row.
    """
    return sites.select(
        "page_id", "parcel_id", posexplode("history").alias("entry_pos", "cells")
    ).select(
        "page_id",
        "entry_pos",
        "parcel_id",
        element_at("cells", 1).alias("owner"),
        element_at("cells", -2).alias("sale_date"),
        element_at("cells", -1).alias("sale_price"),
    )


def normalize_field_value(value: Column) -> Column:
    """Collapse runs of spaces, colons and line breaks into single spaces, and trim the result."""
    return trim(regexp_replace(value, r"[ :\n]++", " "))


@cache
def _extract_field_value(label: str) -> Column:
    field = get(F.filter("fields", lambda text: text.startswith(label)), 0)
    return normalize_field_value(substr(field, lit(len(label) + 1)))


@cache
def _fields() -> Column:
    text = visible_text(find_element_by_id(col("html"), BLOCK_ID))
    return prevent_inlining(regexp_extract_all(text, lit(_FIELD_PATTERN), 0))


def _add_site_fields(pages: DataFrame) -> DataFrame:
    blocks = (
        prepare_captures(pages, "site")
        .withColumn("fields", _fields())
        .filter(col("fields").isNotNull())
    )
    return blocks.withColumns(
        {column: _extract_field_value(label) for column, label in SITE_LABELS.items()}
    )


@cache
def _extract_history_rows() -> Column:
    """Extract the cells of each sale row in the owner history table."""
    rows = transform(
        find_elements_by_tag(
            find_element_by_id(col("html"), HISTORY_ID, tag="table"), "tr"
        ),
        row_cells,
    )
    return F.filter(
        rows,
        lambda cells: (size(cells) >= 2) & ~get(cells, 0).isin("", HISTORY_HEADING),
    )
