"""Sales volume and parcel turnover by area and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    sequence,
    when,
    year,
)

from deedhouse.operators.facts import filter_dated
from deedhouse.operators.grouping import join_groups
from deedhouse.schemas import MONEY_TOTAL


def compute_area_totals(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Compute county, school district and municipality totals, by year and across all years (null year).

    Each parcel belongs to one area, so distinct parcel counts are additive across areas. They are also additive across
    years if each parcel is counted only in its first year, so every level can be rolled up from the finest grain.
    """
    parcel_years = (
        filter_dated(facts)
        .groupBy("id", year("sales_date").alias("sale_year"))
        .agg(
            count("*").alias("n_sales"),
            count_if(col("sales_amount").isNull()).alias("n_nominal"),
            F.sum("sales_amount").alias("total_amount"),
        )
    )
    is_first_year = col("sale_year") == F.min("sale_year").over(
        Window.partitionBy("id")
    )
    enriched = parcel_years.withColumn("is_first_year", is_first_year).join(
        parcels, "id"
    )

    keys = ["school_district", "municipality", "sale_year"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_sales", "n_nominal", "total_amount")
    ]
    base_totals = enriched.groupBy(*keys).agg(
        *sum_exprs,
        count("*").alias("n_year"),
        count_if("is_first_year").alias("n_ever")
    )

    area_groupings = ([], ["school_district"], ["school_district", "municipality"])
    area_level = (
        when(grouping("school_district") == 1, "county")
        .when(grouping("municipality") == 1, "district")
        .otherwise("municipality")
    )
    n_parcels = when(grouping("sale_year") == 1, F.sum("n_ever")).otherwise(
        F.sum("n_year")
    )
    totals = base_totals.groupingSets(
        [
            area_keys + year_keys
            for area_keys in area_groupings
            for year_keys in ([], ["sale_year"])
        ],
        *keys
    ).agg(area_level.alias("area_level"), n_parcels.alias("n_parcels"), *sum_exprs)
    return totals.select(
        "area_level",
        *keys,
        "n_sales",
        "n_parcels",
        "n_nominal",
        col("total_amount").cast(MONEY_TOTAL)
    )


def turnover(
    facts: DataFrame, parcels: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the share of parcels sold and the number with only unpriced transfers, by municipality and year."""
    keys = ["municipality", "sale_year"]
    parcel_years = (
        facts.withColumn("sale_year", year("sales_date"))
        .filter(col("sale_year").between(first_year, last_year))
        .groupBy("id", "sale_year")
        .agg((count_if(col("sales_amount") > 0) > 0).alias("was_sold"))
    )
    transfer_counts = (
        parcel_years.join(parcels, "id")
        .groupBy(*keys)
        .agg(
            count_if("was_sold").alias("n_sold"),
            count_if(~col("was_sold")).alias("n_transferred"),
        )
    )
    parcel_counts = parcels.groupBy("municipality").agg(count("*").alias("n_parcels"))
    years = explode(sequence(lit(first_year), lit(last_year)))
    year_spine = parcel_counts.select(
        "municipality", years.alias("sale_year"), "n_parcels"
    )
    yearly_counts = join_groups(year_spine, transfer_counts, keys, "left").fillna(
        0, ["n_sold", "n_transferred"]
    )
    return yearly_counts.withColumn("turnover", col("n_sold") / col("n_parcels"))
