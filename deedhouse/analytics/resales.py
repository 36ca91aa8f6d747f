"""Resale analysis over consecutive sales of a parcel: holding periods, gains and flip rates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    lead,
    lit,
    log,
    product,
    when,
    year,
)

from deedhouse.operators.facts import (
    parcel_date_window,
    filter_priced,
    get_max_daily_amounts,
)
from deedhouse.operators.medians import summarize
from deedhouse.schemas import MONEY

DAYS_PER_YEAR = 365.25


def get_purchases_with_next_sale(facts: DataFrame) -> DataFrame:
    """Pair each priced sale with the parcel's next priced sale. The sell columns are null if there is none."""
    paired = get_max_daily_amounts(filter_priced(facts)).select(
        "id",
        col("sales_date").alias("buy_date"),
        lead("sales_date").over(parcel_date_window()).alias("sell_date"),
        col("sales_amount").alias("buy_amount"),
        lead("sales_amount").over(parcel_date_window()).alias("sell_amount"),
    )
    gain = (col("sell_amount") - col("buy_amount")).cast(MONEY)
    return paired.withColumns(
        {"days_held": datediff("sell_date", "buy_date"), "gain": gain}
    )


def build_resale_pairs(facts: DataFrame) -> DataFrame:
    """Return pairs of consecutive priced sales of a parcel, with the gain and annualized log return."""
    log_return = log(
        col("sell_amount").cast("double") / col("buy_amount").cast("double")
    )
    resold = get_purchases_with_next_sale(facts).filter(col("sell_date").isNotNull())
    return resold.withColumn(
        "annual_log_return", log_return * DAYS_PER_YEAR / col("days_held")
    )


def compute_flip_rates(
    facts: DataFrame, parcels: DataFrame, within_days: int = 365
) -> DataFrame:
    """Compute the share of purchases resold within `within_days` and their median gain, by municipality and year."""
    keys = ["municipality", "purchase_year"]
    purchases = (
        get_purchases_with_next_sale(facts)
        .join(parcels, "id")
        .withColumn("purchase_year", year("buy_date"))
    )
    flip_gain = when(col("days_held") <= within_days, col("gain"))
    return summarize(purchases, keys, flip_gain, totals={"n_purchases": lit(1)}).select(
        *keys,
        "n_purchases",
        col("n_values").alias("n_flipped"),
        (col("n_values") / col("n_purchases")).alias("flip_share"),
        col("median").cast("double").alias("median_gain"),
    )


def estimate_holding_survival(
    facts: DataFrame, parcels: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the share of owners who still hold a property, by land-use subtype and years held.

    Uses the Kaplan-Meier estimator, treating owners who have not sold by `as_of` as right-censored.
    Averaging only completed holding periods would severely underestimate their length.
    """
    transfers = (
        facts.filter(col("sales_date") <= as_of).select("id", "sales_date").distinct()
    )
    holdings = transfers.withColumn(
        "sold_on", lead("sales_date").over(parcel_date_window())
    ).join(parcels, "id")
    years_held = floor(
        datediff(coalesce("sold_on", lit(as_of)), "sales_date") / 365
    ).cast("int")
    exit_counts = holdings.groupBy(
        "land_use_subtype", years_held.alias("years_held")
    ).agg(count("*").alias("n_ended"), count("sold_on").alias("n_sold"))
    duration_window = Window.partitionBy("land_use_subtype").orderBy("years_held")
    n_at_risk = F.sum("n_ended").over(
        duration_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    at_risk = exit_counts.select(
        "land_use_subtype", "years_held", n_at_risk.alias("n_at_risk"), "n_sold"
    )
    return at_risk.withColumn(
        "survival", product(1 - col("n_sold") / col("n_at_risk")).over(duration_window)
    )
