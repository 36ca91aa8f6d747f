"""Deduplication and join helpers for data with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted ascending with nulls first. Values from different rows are never mixed.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    return _one_per_key(df, keys, min_by(_non_key_struct(df, keys), struct(*order_by)))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted ascending by `order_by`."""
    return _one_per_key(df, keys, max_by(_non_key_struct(df, keys), struct(*order_by)))


def join_groups(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates using null-safe key equality.

    Also use this for a skewed join key when an aggregate or another join on that key comes directly before or after.
    A plain equi-join would reuse that shuffle, which AQE does not split; null-safe keys get a shuffle that it does.
    """
    key_aliases = {key: f"group_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        group_stats.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _one_per_key(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("chosen")).select(*keys, "chosen.*")
