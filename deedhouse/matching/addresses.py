"""Standardize parcel addresses by selecting one address per parcel from the variants in county records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from deedhouse.functions.addresses import ADDRESS_PARTS, parse_address, clean_address
from deedhouse.functions.parcels import truncate_parcel_id
from deedhouse.functions.values import empty_to_null


def standardize_addresses(
    staged_sales: DataFrame, parcels: DataFrame, site_staging: DataFrame
) -> DataFrame:
    """Return one row per parcel with its address components and full address, all null if no source has one.

    The parcel dimension, the site pages and each sale vote for their normalized address; duplicate staged rows add
    no votes. Addresses with a house number rank first, then those with the most votes. Ties prefer the address
    without a unit, then the stored one. `agreement` is the selected address's vote share, so low values flag
    parcels for review.
    """
    votes = _count_address_variants(staged_sales, parcels, site_staging).withColumn(
        "address", clean_address(col("address"))
    )
    candidates = (
        votes.withColumns(parse_address(col("address")))
        .groupBy("parcel_id", *ADDRESS_PARTS)
        .agg(F.sum("votes").alias("votes"), bool_or("is_stored").alias("is_stored"))
    )
    has_street = col("street").isNotNull()
    is_number_missing = col("house_number").isNull()
    has_unit = col("unit").isNotNull()
    sort_key = struct(
        ~has_street,
        is_number_missing,
        -col("votes"),
        has_unit,
        ~col("is_stored"),
        *ADDRESS_PARTS,
    )
    best_addresses = candidates.groupBy("parcel_id").agg(
        min_by(struct(*ADDRESS_PARTS, "votes"), sort_key).alias("winner"),
        F.sum(when(has_street, col("votes")).otherwise(0)).alias("n_votes"),
        count_if(has_street).alias("n_addresses"),
    )
    return best_addresses.select("*", "winner.*").select(
        "parcel_id",
        *ADDRESS_PARTS,
        empty_to_null(concat_ws(" ", *ADDRESS_PARTS)).alias("standard_address"),
        "n_addresses",
        "n_votes",
        try_divide("votes", "n_votes").alias("agreement"),
    )


def _count_address_variants(
    staged_sales: DataFrame, parcels: DataFrame, site_staging: DataFrame
) -> DataFrame:
    """Count `votes` per parcel and raw address. Aggregating first means each variant is parsed only once."""
    null_date = lit(None).cast("date")
    address_records = (
        staged_sales.select(
            truncate_parcel_id(col("parcel_id")),
            "property_address",
            lit("sale"),
            "sales_date",
        )
        .union(
            parcels.select("parcel_id", "property_address", lit("stored"), null_date)
        )
        .union(
            site_staging.select(
                truncate_parcel_id(trim("parcel_id")),
                "site_location",
                lit("site"),
                null_date,
            )
        )
        .toDF("parcel_id", "address", "source", "sales_date")
    )
    return (
        address_records.dropna(subset="parcel_id")
        .distinct()
        .groupBy("parcel_id", "address")
        .agg(
            count("*").alias("votes"),
            bool_or(col("source") == "stored").alias("is_stored"),
        )
    )
