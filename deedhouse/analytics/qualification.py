"""Separate open-market sales from transfers and data errors that would distort trends or valuations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from deedhouse.analytics.ownership import allocate_package_deal_prices
from deedhouse.analytics.prices import find_price_outliers
from deedhouse.audits.reconciliation import find_double_recorded_sales
from deedhouse.operators.facts import get_deeds
from deedhouse.schemas import FACT_SALES
from deedhouse.sources.folders import materialize

OPEN_MARKET = "open_market"


def qualify_sales(facts: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return one fact per parcel and date, classified in a `verdict` column.

    The verdict is the first match among `unknown_parcel`, `no_price`, `recorded_twice`, `package` and `outlier`, and
    defaults to `open_market`. Outlier detection runs only on sales that pass the other checks.
    """
    known_ids = parcels.select("id", lit(True).alias("is_known"))
    initial_verdict = (
        when(col("is_known").isNull(), "unknown_parcel")
        .when(coalesce("sales_amount", lit(0)) <= 0, "no_price")
        .otherwise(OPEN_MARKET)
    )
    joined = get_deeds(facts).join(known_ids, "id", "left")
    sales = materialize(
        joined.select(*FACT_SALES.columns, initial_verdict.alias("verdict"))
    )
    duplicates_flagged = _mark_disqualified(
        sales, find_double_recorded_sales(sales), "recorded_twice"
    )
    packages_flagged = materialize(
        _mark_disqualified(
            duplicates_flagged, allocate_package_deal_prices(sales), "package"
        )
    )
    return _mark_disqualified(
        packages_flagged,
        find_price_outliers(filter_open_market_sales(packages_flagged), parcels),
        "outlier",
    )


def filter_open_market_sales(qualified: DataFrame) -> DataFrame:
    """Return the facts that passed every check, as a drop-in replacement for the fact table in any report or model."""
    return qualified.filter(col("verdict") == OPEN_MARKET).drop("verdict")


def _mark_disqualified(
    sales: DataFrame, disqualified: DataFrame, verdict: str
) -> DataFrame:
    join_keys = ["id", "sales_date"]
    flagged = sales.join(
        disqualified.select(*join_keys, lit(True).alias("is_found")), join_keys, "left"
    )
    should_update = col("is_found") & (col("verdict") == OPEN_MARKET)
    return flagged.withColumn(
        "verdict", when(should_update, verdict).otherwise(col("verdict"))
    ).drop("is_found")
