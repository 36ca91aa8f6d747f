"""Estimate each parcel's current value by adjusting its latest price with a repeat-sales index."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from deedhouse.analytics.price_index import compute_district_and_county_indexes
from deedhouse.operators.facts import filter_priced
from deedhouse.sources.folders import materialize


def revalue_parcels(facts: DataFrame, parcels: DataFrame, year: int) -> DataFrame:
    """Return every parcel with its latest price as of the end of `year` and that price indexed to `year`.

    `basis` names the index used: `district` if the parcel's school district index covers both the sale year and
    `year`, otherwise `county`. `current_value` is null if neither index applies or the parcel has no price.
    """
    latest_sale = F.max(
        struct(
            col("sales_date").alias("last_price_date"),
            col("sales_amount").alias("last_price"),
        )
    )
    latest_prices = (
        filter_priced(facts)
        .filter(col("sales_date") <= date(year, 12, 31))
        .groupBy("id")
        .agg(latest_sale.alias("latest"))
    )
    parcel_prices = parcels.join(latest_prices, "id", "left").select(
        "id", "school_district", "latest.*"
    )

    district = col("school_district")
    index_level = col("price_index")
    target_level = F.max(when(col("sale_year") == year, index_level)).over(
        Window.partitionBy(district)
    )
    growth_factors = materialize(
        compute_district_and_county_indexes(facts, parcels).withColumn(
            "factor", target_level / index_level
        )
    )
    district_factors = growth_factors.select(
        district, "sale_year", col("factor").alias("district")
    )
    county_factors = growth_factors.filter(district.isNull()).select(
        "sale_year", col("factor").alias("county")
    )
    return (
        parcel_prices.withColumn("sale_year", F.year("last_price_date"))
        .join(district_factors, ["school_district", "sale_year"], "left")
        .join(county_factors, "sale_year", "left")
        .select(
            "id",
            "last_price_date",
            "last_price",
            when(isnotnull("district"), "district")
            .when(isnotnull("county"), "county")
            .alias("basis"),
            (col("last_price").cast("double") * coalesce("district", "county")).alias(
                "current_value"
            ),
        )
    )
