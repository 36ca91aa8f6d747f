"""Forecast sales volume by municipality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_date,
    month,
    sequence,
)

from deedhouse.operators.facts import filter_dated
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

# Weight of each year relative to the following year when estimating a municipality's level.
_YEARLY_DECAY = 0.8


def forecast_volumes(facts: DataFrame, parcels: DataFrame, year: int) -> DataFrame:
    """Forecast monthly sales counts per municipality for `year` from prior years, and return them with the actuals.

    A municipality's annual level is an exponentially weighted mean of its prior years. Its monthly counts are too
    small to estimate seasonality, so the level is allocated to months using county-wide seasonal shares.
    """
    date_parts = [
        F.year("sales_date").alias("year"),
        month("sales_date").alias("month"),
    ]
    counts = materialize(
        filter_dated(facts)
        .join(parcels, "id")
        .groupBy("municipality", *date_parts)
        .count()
    )
    prior_counts = counts.filter(col("year") < year)

    weighted_sum = F.sum(col("count") * F.pow(_YEARLY_DECAY, year - 1 - col("year")))
    total_weight = (1 - F.pow(_YEARLY_DECAY, year - F.min("year"))) / (
        1 - _YEARLY_DECAY
    )
    levels = prior_counts.groupBy("municipality").agg(
        (weighted_sum / total_weight).alias("level")
    )
    monthly_totals = prior_counts.groupBy("month").agg(
        F.sum("count").alias("n_in_month")
    )
    seasonal_share = (coalesce("n_in_month", lit(0)) + 1) / (
        prior_counts.agg(F.sum("count")).scalar() + 12
    )

    month_spine = levels.withColumn("month", explode(sequence(lit(1), lit(12)))).join(
        monthly_totals, "month", "left"
    )
    return join_groups(
        month_spine,
        counts.filter(col("year") == year),
        ["municipality", "month"],
        "left",
    ).select(
        "municipality",
        make_date(lit(year), "month", lit(1)).alias("sale_month"),
        coalesce("count", lit(0)).alias("actual_sales"),
        (col("level") * seasonal_share).alias("forecast_sales"),
    )
