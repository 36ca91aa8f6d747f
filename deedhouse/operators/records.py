"""Validate raw sale records from CSV files or search result grids, and build reject rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, size, when

from deedhouse.functions.values import empty_to_null, to_sale_date
from deedhouse.schemas import SALE_COLUMNS

RECORD_PROBLEMS = ("bad_width", "missing_id", "bad_date")


def validate_sale_fields(records: DataFrame, raw: Column) -> DataFrame:
    """Map the `fields` array by position to the seven-column sale schema and validate it. Empty fields become null.

    Adds the sale columns, the unparsed date (`date_text`), and the first of `RECORD_PROBLEMS` that excludes the
    record from staging (`problem`, null if valid). `raw` is populated only for invalid records.
    """
    mapped_df = records.withColumns(
        {name: _get_field(index) for index, name in enumerate(SALE_COLUMNS)}
    )
    typed_df = mapped_df.withColumns(
        {"date_text": col("sales_date"), "sales_date": to_sale_date(col("sales_date"))}
    )
    validated_df = typed_df.withColumn("problem", _record_problem())
    return validated_df.withColumn("raw", when(col("problem").isNotNull(), raw)).drop(
        "fields"
    )


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Keep rows that passed validation and drop the `problem` column."""
    return validated_df.filter(col("problem").isNull()).drop("problem")


def to_rejects(
    validated_df: DataFrame, source: str, source_id_col: str, raw: Column
) -> DataFrame:
    """Convert rows with a `problem` to the rejects table schema. `source_id_col` identifies the source record."""
    return validated_df.filter(col("problem").isNotNull()).select(
        lit(source).alias("source"),
        col(source_id_col).alias("source_id"),
        "parcel_id",
        col("problem").alias("reason"),
        raw.alias("raw"),
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection, which would parse
    a page once per reference. Catalyst does not push down filters on a generator's output.
    """
    return explode(array(expr))


@cache
def _get_field(at: int) -> Column:
    return empty_to_null(get("fields", at))


@cache
def _record_problem() -> Column:
    return prevent_inlining(
        when(size("fields") != len(SALE_COLUMNS), "bad_width")
        .when(col("parcel_id").isNull() | col("tax_map_id").isNull(), "missing_id")
        .when(col("date_text").isNotNull() & col("sales_date").isNull(), "bad_date")
    )
