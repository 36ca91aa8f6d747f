"""Checks on captured pages that detect site layout changes and conflicts between repeated captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from deedhouse.extract.residential import building_sheets, labelled_values
from deedhouse.extract.site import extract_site_blocks
from deedhouse.schemas import BUILDING_ATTRIBUTES, STAGED_SITE_FIELDS


def summarize_label_usage(pages: DataFrame) -> DataFrame:
    """Summarize each observed or expected label on residential pages. A renamed label is reported as unexpected."""
    values = labelled_values(building_sheets(pages)).filter(col("label") != "")
    value_stats = values.groupBy("label", "label_value").agg(
        count("*").alias("n"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )
    observed = value_stats.groupBy("label").agg(
        F.sum("n").alias("n_pages"),
        F.sum(when(col("label_value") == "", col("n"))).alias("n_empty"),
        count_if(col("label_value") != "").alias("n_values"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    labels = lit([attribute.label for attribute in BUILDING_ATTRIBUTES])
    expected = (
        pages.sparkSession.tvf.explode(labels)
        .toDF("label")
        .withColumn("is_expected", lit(True))
    )
    joined = expected.join(observed, "label", "full")
    return joined.fillna(
        {"is_expected": False, "n_pages": 0, "n_empty": 0, "n_values": 0}
    )


def find_conflicting_captures(pages: DataFrame) -> DataFrame:
    """Find site fields that differ across a parcel's pages. Enrichment uses the first page, so these may be stale."""
    fields = [
        struct(lit(name).alias("field_name"), col(name).alias("value"))
        for name in STAGED_SITE_FIELDS
    ]
    blocks = extract_site_blocks(pages.filter(col("parcel_id").isNotNull()))
    unpivoted = blocks.select("parcel_id", "page_id", inline(array(*fields)))
    value_stats = unpivoted.groupBy("parcel_id", "field_name", "value").agg(
        count("*").alias("n"),
        F.min("page_id").alias("first_page"),
        F.max("page_id").alias("last_page"),
    )
    field_stats = value_stats.groupBy("parcel_id", "field_name").agg(
        F.sum("n").alias("n_pages"),
        count("*").alias("n_values"),
        min_by("value", "first_page").alias("first_value"),
        max_by("value", "last_page").alias("last_value"),
    )
    return field_stats.filter("n_values > 1")
