"""Shared helpers for all kinds of captured pages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count

from deedhouse.functions.html import preprocess_html, visible_text, strip_hidden_markup
from deedhouse.operators.lookup import ParcelList
from deedhouse.sources.folders import materialize


def filter_successful_captures(pages: DataFrame, page_kind: str) -> DataFrame:
    return pages.filter((col("page_kind") == page_kind) & col("html").isNotNull())


def prepare_captures(pages: DataFrame, page_kind: str) -> DataFrame:
    """Return the successful captures of `page_kind`, with `html` preprocessed for element extraction."""
    return filter_successful_captures(pages, page_kind).withColumn(
        "html", _preprocessed_html()
    )


def get_first_captures(
    pages: DataFrame, page_kind: str, parcels: ParcelList
) -> DataFrame:
    """Return each listed parcel's first successful `page_kind` capture, selected by id to avoid parsing the others."""
    captures = filter_successful_captures(pages, page_kind)
    first_page_ids = (
        parcels.pick(captures)
        .groupBy("parcel_id")
        .agg(F.min("page_id").alias("page_id"))
    )
    return parcels.narrow(captures).join(
        materialize(first_page_ids.select("page_id")), "page_id", "left_semi"
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract the visible text and line count of each page. Both are null for a failed capture."""
    page_text = visible_text(strip_hidden_markup(col("html")))
    texts = pages.select("page_id", "page_kind", page_text.alias("visible_text"))
    return texts.withColumn("n_lines", regexp_count("visible_text", lit(r"[^\n]++")))


@cache
def _preprocessed_html() -> Column:
    return preprocess_html(col("html"))
