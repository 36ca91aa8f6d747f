"""Ownership reports: parcel profiles, ownership history, top owners and package deals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    when,
    year,
)

from deedhouse.functions.owners import normalize_owner_name
from deedhouse.operators.facts import get_deeds, parcel_date_window, filter_priced
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize


def build_parcel_profiles(
    parcels: DataFrame, details: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per parcel with its location, building details, current owner and last sale price."""
    priced_sale_date = when(col("sales_amount") > 0, col("sales_date"))
    sales_summary = (
        get_deeds(facts)
        .groupBy("id")
        .agg(
            count("*").alias("n_sales"),
            F.min("sales_date").alias("first_sale_date"),
            F.max("sales_date").alias("last_sale_date"),
            max_by("owner_name", "sales_date").alias("current_owner"),
            max_by("sales_amount", priced_sale_date).alias("last_price"),
            F.max(priced_sale_date).alias("last_price_date"),
        )
    )
    return (
        parcels.select("id", "parcel_id", "property_address", "municipality")
        .join(details.select("id", "style", "bed_rooms"), "id", "left")
        .join(sales_summary, "id", "left")
        .fillna(0, ["n_sales"])
    )


def build_ownership_periods(facts: DataFrame) -> DataFrame:
    """Build each parcel's ownership periods, merging consecutive deeds to the same owner. `valid_to` is exclusive."""
    window = parcel_date_window()
    deeds = get_deeds(facts).withColumns(
        {
            "deed_no": row_number().over(window),
            "n_all": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "previous_owner": lag("owner").over(window),
        }
    )
    period_starts = deeds.filter(
        (col("deed_no") == 1) | ~col("owner").eqNullSafe(col("previous_owner"))
    )
    return period_starts.select(
        "id",
        col("sales_date").alias("valid_from"),
        lead("sales_date").over(window).alias("valid_to"),
        "owner",
        "previous_owner",
        col("sales_amount").alias("purchase_amount"),
        (
            coalesce(lead("deed_no").over(window), col("n_all") + 1) - col("deed_no")
        ).alias("n_deeds"),
    )


def rank_top_owners(
    facts: DataFrame, first_year: int, last_year: int, top: int = 20
) -> DataFrame:
    """Return the `top` owners by parcel count at each year end, with their share of all parcels held."""
    periods = materialize(_build_portfolio_periods(facts, first_year, last_year))
    as_of_year = explode(sequence("from_year", "to_year")).alias("as_of_year")
    period_totals = periods.groupBy("from_year", "to_year").agg(
        F.sum("n_parcels").alias("n_parcels")
    )
    yearly_totals = (
        period_totals.select(as_of_year, "n_parcels")
        .groupBy("as_of_year")
        .agg(F.sum("n_parcels").alias("n_held"))
    )

    rank = row_number().over(
        Window.partitionBy("as_of_year").orderBy(desc("n_parcels"), "owner")
    )
    ranked = periods.select(as_of_year, "owner", "n_parcels").withColumn(
        "owner_rank", rank
    )
    return (
        ranked.filter(col("owner_rank") <= top)
        .join(yearly_totals, "as_of_year")
        .select(
            "as_of_year",
            "owner_rank",
            "owner",
            "n_parcels",
            (col("n_parcels") / col("n_held")).alias("parcel_share"),
        )
    )


def allocate_package_deal_prices(facts: DataFrame) -> DataFrame:
    """Identify multi-parcel sales (same buyer, date and price) and split the price evenly across their parcels."""
    deal_keys = ["owner", "sales_date", "sales_amount"]
    sales = (
        filter_priced(facts)
        .withColumn("owner", normalize_owner_name(col("owner_name")))
        .dropna(subset="owner")
    )
    deal_parcels = sales.select(*deal_keys, "id").distinct()
    packages = (
        deal_parcels.groupBy(*deal_keys)
        .agg(count("*").alias("n_parcels"))
        .filter("n_parcels > 1")
    )
    allocated_amount = col("sales_amount").cast("double") / col("n_parcels")
    return join_groups(deal_parcels, packages, deal_keys).withColumn(
        "allocated_amount", allocated_amount
    )


def _build_portfolio_periods(
    facts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build the year ranges, `from_year` to `to_year`, over which an owner's year-end parcel count is constant.

    Each deed is a +1 delta for the buyer and a -1 delta for the previous owner. Pre-aggregating the deltas by year
    leaves at most one row per year, even for the largest owner.
    """
    transfers = get_deeds(
        facts.filter(col("sales_date") <= date(last_year, 12, 31))
    ).select(
        greatest(year("sales_date"), lit(first_year)).alias("from_year"),
        col("owner").alias("buyer"),
        lag("owner").over(parcel_date_window()).alias("seller"),
    )
    deltas = transfers.selectExpr(
        "from_year", "stack(2, buyer, 1, seller, -1) AS (owner, change)"
    )
    yearly_deltas = (
        deltas.dropna(subset="owner")
        .groupBy("owner", "from_year")
        .agg(F.sum("change").alias("change"))
    )
    year_window = Window.partitionBy("owner").orderBy("from_year")
    return yearly_deltas.select(
        "owner",
        "from_year",
        (lead("from_year", default=last_year + 1).over(year_window) - 1).alias(
            "to_year"
        ),
        F.sum("change").over(year_window).alias("n_parcels"),
    ).filter("n_parcels > 0")
