"""Exact medians for groups of any size.

Spark's built-in `median` holds all of a group's distinct values in one task's memory. This module instead builds a
histogram of narrow, log-scale bands. The counts identify the band containing each group's median, and only that band's
distinct values are ranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log1p,
    sequence,
    signum,
    when,
)

from deedhouse.operators.grouping import join_groups

# Histogram bands per factor of e. A band width of 0.8% bounds the number of distinct amounts or areas per band.
# Ratios have unbounded cardinality, so their bands are narrower, at 0.025%.
_BANDS_FOR_EXACT_NUMBERS = 128
_BANDS_FOR_RATIOS = 4096


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    totals: Mapping[str, Column] | None = None,
    weight: str | None = None,
    periods: int = 1,
) -> DataFrame:
    """Compute `n_values`, `minimum`, `maximum` and the exact `median` of each group's non-null values.

    Null keys form groups, and a group with only null values gets a null median. `totals` maps output names to extra
    expressions to sum per group in the same pass. `weight` names a column of frequency weights. If `periods` > 1, the
    last key is a period index, and each group is a rolling window of that many periods, ending with its own.
    """
    totals = totals or {}
    value_counts = df.groupBy(
        *keys,
        value.alias("value"),
        *[expr.alias(name) for name, expr in totals.items()],
    ).agg((F.sum(weight) if weight else count("*")).alias("copies"))
    resolution = (
        _BANDS_FOR_RATIOS
        if dict(value_counts.dtypes)["value"] == "double"
        else _BANDS_FOR_EXACT_NUMBERS
    )
    value_counts = value_counts.withColumn(
        "band", floor(signum("value") * log1p(F.abs("value")) * resolution)
    )

    bands = _count_bands(value_counts, keys, list(totals), periods)
    candidates = _get_values_in_bands(
        _find_median_bands(bands, keys, list(totals)), value_counts, keys, periods
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = candidates.withColumn(
        "last_rank", F.min("n_below").over(window) + F.sum("copies").over(window)
    )
    lower, upper = (
        F.min(when(col("last_rank") >= rank, col("value"))) for rank in _middle_ranks()
    )
    return ranked_df.groupBy(*keys, *_merge_aggregates(list(totals))).agg(
        ((lower + upper) / 2).alias("median")
    )


def _merge_aggregates(totals: Sequence[str]) -> dict[str, Column]:
    """Return the expressions that merge partial aggregates, keyed by column name."""
    return {
        "minimum": F.min("minimum"),
        "maximum": F.max("maximum"),
        **{c: F.sum(c) for c in ("n_values", *totals)},
    }


def _middle_ranks() -> tuple[Column, Column]:
    return F.expr("(n_values + 1) div 2"), F.expr("n_values div 2 + 1")


def _count_bands(
    value_counts: DataFrame, keys: Sequence[str], totals: Sequence[str], periods: int
) -> DataFrame:
    partial_aggs = {
        "minimum": col("value"),
        "maximum": col("value"),
        "n_values": when(col("value").isNotNull(), col("copies")).otherwise(0),
        **{name: col(name) * col("copies") for name in totals},
    }
    agg_exprs = [expr.alias(name) for name, expr in _merge_aggregates(totals).items()]
    bands = (
        value_counts.withColumns(partial_aggs).groupBy(*keys, "band").agg(*agg_exprs)
    )
    if periods == 1:
        return bands
    window_end = explode(sequence(keys[-1], col(keys[-1]) + (periods - 1)))
    return bands.withColumn(keys[-1], window_end).groupBy(*keys, "band").agg(*agg_exprs)


def _find_median_bands(
    bands: DataFrame, keys: Sequence[str], totals: Sequence[str]
) -> DataFrame:
    """Return the one or two bands containing each group's middle values, with the group-level aggregates."""
    running_window = Window.partitionBy(*keys).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = bands.select(
        *keys,
        "band",
        F.sum("n_values").over(running_window).alias("n_through"),
        (F.sum("n_values").over(running_window) - col("n_values")).alias("n_below"),
        *[
            expr.over(group_window).alias(name)
            for name, expr in _merge_aggregates(totals).items()
        ],
    )
    lower_rank, upper_rank = _middle_ranks()
    return cumulative_df.filter(
        (col("n_below") < upper_rank) & (col("n_through") >= lower_rank)
    )


def _get_values_in_bands(
    bands: DataFrame, value_counts: DataFrame, keys: Sequence[str], periods: int
) -> DataFrame:
    values = value_counts.select(*keys, "band", "value", "copies")
    if periods == 1:
        return join_groups(values, bands, [*keys, "band"])
    *other_keys, period_key = keys
    exploded_bands = bands.withColumn(
        "covered", explode(sequence(col(period_key) - (periods - 1), period_key))
    )
    return join_groups(
        values.withColumnRenamed(period_key, "covered"),
        exploded_bands,
        [*other_keys, "covered", "band"],
    )
