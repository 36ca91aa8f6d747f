"""Fact table transformations shared by reports.

`get_max_daily_amounts` and `get_deeds` aggregate the facts to one row per parcel and date. This bounds a parcel's row
count by the number of dates, however many facts it has, so `parcel_date_window` is safe to use on skewed data.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from deedhouse.functions.owners import normalize_owner_name
from deedhouse.functions.parcels import parse_floor_area
from deedhouse.operators.grouping import first_per_key
from deedhouse.schemas import FACT_SALES

RESIDENTIAL_LAND_USE = "R"


def parcel_date_window() -> WindowSpec:
    """Return a window partitioned by parcel and ordered by sale date."""
    return Window.partitionBy("id").orderBy("sales_date")


def filter_dated(facts: DataFrame) -> DataFrame:
    return facts.filter(col("sales_date").isNotNull())


def filter_priced(facts: DataFrame) -> DataFrame:
    """Keep dated facts with a positive amount, which excludes nominal transfers."""
    return filter_dated(facts).filter(col("sales_amount") > 0)


def get_max_daily_amounts(facts: DataFrame) -> DataFrame:
    """Return the maximum `sales_amount` per parcel and date, or null if all amounts are null."""
    return (
        filter_dated(facts)
        .groupBy("id", "sales_date")
        .agg(F.max("sales_amount").alias("sales_amount"))
    )


def deed_precedence(amount_col: str = "sales_amount") -> list[Column]:
    """Return sort keys for sales with the same parcel and date: amount descending, then owner name, nulls last."""
    return [
        isnull(amount_col),
        -col(amount_col),
        isnull("owner_name"),
        col("owner_name"),
    ]


def get_deeds(facts: DataFrame) -> DataFrame:
    """Deduplicate facts per parcel and date by `deed_precedence`, and add the normalized buyer name as `owner`."""
    deduped_df = first_per_key(
        filter_dated(facts).select(*FACT_SALES.columns),
        ["id", "sales_date"],
        deed_precedence(),
    )
    return deduped_df.withColumn("owner", normalize_owner_name(col("owner_name")))


def filter_residential(parcels: DataFrame) -> DataFrame:
    """Keep parcels with residential land use."""
    return parcels.filter(col("land_use_type") == RESIDENTIAL_LAND_USE)


def filter_valid_area(details: DataFrame) -> DataFrame:
    """Parse the floor `area` and keep the building details where it is valid."""
    return details.withColumn("area", parse_floor_area(col("base_area"))).filter(
        col("area").isNotNull()
    )
