"""Transform staged sales into rows for the parcel dimension, the sales fact table and the truncated amounts table."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from deedhouse.functions.parcels import (
    truncate_parcel_id,
    truncate_tax_map_id,
    land_use_subtype,
    land_use_type,
    parcel_id_fits,
)
from deedhouse.functions.values import is_truncated, nominal_price_to_null, to_dollars
from deedhouse.operators.facts import filter_dated
from deedhouse.operators.grouping import first_per_key
from deedhouse.operators.numbering import with_surrogate_keys
from deedhouse.operators.records import to_rejects
from deedhouse.schemas import FACT_SALES, SALE_COLUMNS, SALES_UPLOAD, SITE_ATTRIBUTES

LISTED_ATTRIBUTES = (
    "tax_map_id",
    "property_address",
    "land_use_type",
    "land_use_subtype",
)


def with_parcel_attributes(staged_df: DataFrame) -> DataFrame:
    """Conform staged rows to the parcel dimension: truncate IDs and split land use into type and subtype."""
    return staged_df.withColumns(
        {
            "parcel_id": truncate_parcel_id(col("parcel_id")),
            "tax_map_id": truncate_tax_map_id(col("tax_map_id")),
            "land_use_type": land_use_type(col("land_use_description")),
            "land_use_subtype": land_use_subtype(col("land_use_description")),
        }
    )


def build_parcel_listings(
    staged_df: DataFrame,
    precedence: Sequence[Column | str],
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Extract each row's parcel attributes, regardless of amount or date. Precedence is computed before truncation."""
    ranked_df = staged_df.withColumn("precedence", struct(*precedence))
    return with_parcel_attributes(ranked_df).select(
        "parcel_id", *LISTED_ATTRIBUTES, *lineage, "precedence"
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the first row per parcel, by precedence, from the output of `build_parcel_listings`."""
    return first_per_key(listings, ["parcel_id"], ["precedence"]).drop("precedence")


def to_new_parcel_rows(
    parcels: DataFrame, max_existing_key: int, loaded_at: datetime
) -> DataFrame:
    """Build dimension rows for new parcels, with a surrogate key, the load timestamp and null site attributes."""
    null_attributes = dict.fromkeys(SITE_ATTRIBUTES, lit(None).cast("string"))
    keyed_df = with_surrogate_keys(parcels, "id", "parcel_id", max_existing_key)
    return keyed_df.withColumns(
        {**null_attributes, "last_modified_date": lit(loaded_at)}
    )


@cache
def amount_problem() -> Column:
    """Return the error code for a staged amount (`no_amount`, `cut_amount` or `bad_amount`), or null if valid."""
    amount = col("sales_amount")
    return (
        when(amount.isNull(), "no_amount")
        .when(is_truncated(amount), "cut_amount")
        .when(to_dollars(amount).isNull(), "bad_amount")
    )


def sale_problem() -> Column:
    """Return the error code for a staged row (`amount_problem` first, then `long_id`), or null if it is loadable."""
    return amount_problem().when(~parcel_id_fits(col("parcel_id")), "long_id")


def get_loadable_sales(staged_df: DataFrame) -> DataFrame:
    """Return staged rows that can be loaded as facts, with parsed amounts. Nominal transfers get a null amount."""
    amount = to_dollars(col("sales_amount"))
    loadable_df = staged_df.filter(
        amount.isNotNull() & parcel_id_fits(col("parcel_id"))
    )
    return loadable_df.withColumn("sales_amount", nominal_price_to_null(amount))


def get_truncated_sales(staged_df: DataFrame) -> DataFrame:
    """Return staged rows whose amount was truncated by the source site, unchanged, for manual review."""
    return staged_df.filter(is_truncated(col("sales_amount"))).select(*SALE_COLUMNS)


def with_sale_problems(validated_df: DataFrame) -> DataFrame:
    """Extend `problem` and `raw` on validated records to cover unparseable amounts and parcel IDs that are too long.

    Rows with a missing or truncated amount are not rejected here, regardless of ID: the former are not sales, and the
    latter go to the error table.
    """
    problem = coalesce(
        "problem", when(sale_problem().isin("bad_amount", "long_id"), sale_problem())
    )
    return validated_df.withColumns(
        {"problem": problem, "raw": coalesce("raw", to_json(struct(*SALE_COLUMNS)))}
    )


def get_sales_rejects(staged_df: DataFrame) -> DataFrame:
    """Return rejects for invalid rows in the sales staging table."""
    validated_df = with_sale_problems(
        staged_df.withColumns(dict.fromkeys(("problem", "raw"), lit(None)))
    )
    return to_rejects(validated_df, SALES_UPLOAD.name, "src_seq", col("raw"))


def find_new_sales(
    keyed_df: DataFrame,
    facts: DataFrame,
    precedence: Sequence[Column | str],
    undated_scope: Sequence[str] = (),
) -> DataFrame:
    """Return the fact rows to insert, given parsed sales with a parcel surrogate key.

    Dated sales are deduplicated by parcel and date, keeping the first by `precedence`, and skipped if already stored.
    Undated sales never match existing facts, and are deduplicated by parcel, amount, owner and `undated_scope`.
    """
    lineage = [column for column in FACT_SALES.lineage if column in keyed_df.columns]
    projected_df = keyed_df.select(
        *FACT_SALES.columns, *lineage, struct(*precedence).alias("precedence")
    )
    keys = ["id", "sales_date"]
    existing_df = filter_dated(facts).select(*keys).distinct()
    new_dated_df = first_per_key(filter_dated(projected_df), keys, ["precedence"]).join(
        existing_df, keys, "left_anti"
    )
    undated_df = projected_df.filter(col("sales_date").isNull())
    new_undated_df = first_per_key(
        undated_df, ["id", "sales_amount", "owner_name", *undated_scope], ["precedence"]
    )
    return new_dated_df.unionByName(new_undated_df).drop("precedence")


def with_parcel_key(df: DataFrame, parcels: DataFrame) -> DataFrame:
    """Look up each row's parcel surrogate key `id`. Rows with no matching parcel are dropped."""
    return df.join(parcels.select("parcel_id", "id"), "parcel_id")


def get_stored_sale_dates(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return the distinct (`parcel_id`, `sales_date`) pairs of the dated facts."""
    return (
        filter_dated(facts)
        .join(parcels, "id")
        .select("parcel_id", "sales_date")
        .distinct()
    )
