"""Housing stock and owner-occupancy reports."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from deedhouse.extract.site import extract_site_blocks
from deedhouse.functions.parcels import parse_floor_area, year_built
from deedhouse.functions.values import to_decade
from deedhouse.operators.grouping import last_per_key
from deedhouse.operators.medians import summarize
from deedhouse.schemas import BUILDING_TYPES

# Values as they appear on the county's site pages.
RESIDENTIAL_PROPERTY = "Residential"
HOMESTEAD_APPROVED = "Approved"


def summarize_housing_stock_by_decade(
    parcels: DataFrame, details: DataFrame
) -> DataFrame:
    """Summarize homes by municipality and decade built, excluding placeholder rows with no building attributes."""
    keys = ["municipality", "decade_built"]
    has_attributes = reduce(or_, [col(name).isNotNull() for name in BUILDING_TYPES])
    homes = details.filter(has_attributes).join(parcels, "id")
    with_decade = homes.withColumn(
        "decade_built", to_decade(year_built(col("year_built_effective_year")))
    )
    room_columns = ("bed_rooms", "full_baths")
    totals = {
        "n_homes": lit(1),
        "n_remodeled": when(col("remodeled_year").rlike(r"\A\d{4}\z"), 1).otherwise(0),
        **{f"all_{name}": col(name) for name in room_columns},
        **{
            f"n_with_{name}": col(name).isNotNull().cast("int") for name in room_columns
        },
    }
    return summarize(
        with_decade, keys, parse_floor_area(col("base_area")), totals
    ).select(
        *keys,
        "n_homes",
        col("median").alias("median_area"),
        *[
            try_divide(f"all_{name}", f"n_with_{name}").alias(f"mean_{name}")
            for name in room_columns
        ],
        "n_remodeled",
    )


def compute_owner_occupancy(pages: DataFrame) -> DataFrame:
    """Compute the share of homes with a homestead exemption (owner-occupants only) from each parcel's latest page."""
    status_columns = {
        "n_approved": "homestead_status_current",
        "n_approved_next": "homestead_status_next",
    }
    site_blocks = extract_site_blocks(
        pages.filter(col("parcel_id").isNotNull())
    ).select(
        "parcel_id",
        "captured_at",
        "page_id",
        "municipality",
        "property_type",
        *status_columns.values(),
    )
    latest_blocks = last_per_key(site_blocks, ["parcel_id"], ["captured_at", "page_id"])
    counts = (
        latest_blocks.filter(col("property_type") == RESIDENTIAL_PROPERTY)
        .groupBy("municipality")
        .agg(
            count("*").alias("n_parcels"),
            *[
                count_if(col(column) == HOMESTEAD_APPROVED).alias(name)
                for name, column in status_columns.items()
            ],
        )
    )
    return counts.withColumn("approved_share", col("n_approved") / col("n_parcels"))
