"""Sample a corpus to target shares using iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated into one cell per combination of dimensions such as source, language and topic. Each cell
has a sampling rate. Each sweep iterates over the dimensions and scales the rates so that every value's expected token
count matches its target. The rates converge to the mixture closest to the original corpus that meets all targets.

The implementation uses only DataFrame expressions. Documents are pre-aggregated before any shuffle, so a large source
does not cause skew. Cells are never collected to the driver, so millions of sources are supported.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    map_from_arrays,
    md5,
    pmod,
    regexp_count,
    to_json,
    try_divide,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from deedhouse.llm.frames import broadcast_if_few, get_unused_column_name
from deedhouse.operators.grouping import join_groups
from deedhouse.sources.folders import materialize

log = logging.getLogger(__name__)

_SAMPLING_BUCKETS = 1 << 53


@dataclass(frozen=True)
class Marginal:
    """A mixture dimension and the target token share for each of its values.

    If `shares` is given, unlisted values get a share of zero, and the rest are normalized to sum to 1 over the values
    present in the data. Values are compared as strings, and None matches null. Otherwise, a value's share is
    proportional to its token count raised to `exponent`: 1 preserves the original distribution, and 0 makes it uniform.
    """

    value: Column | str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 0.7

    def __post_init__(self):
        if any(share < 0 for share in (self.shares or {}).values()):
            raise ValueError("shares cannot be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.shares is None:
            return F.pow(tokens, self.exponent)
        shares = {
            name: float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        share_map = map_from_arrays(
            lit(list(shares)).cast("array<string>"), lit(list(shares.values()))
        )
        fallback_share = when(
            value.isNull(), float(self.shares.get(None, 0))
        ).otherwise(0.0)
        return coalesce(try_element_at(share_map, value), fallback_share)


def count_words(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def mix_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    keep_share: float = 0.5,
    seed: int = 0,
    output: str = "sampling_probability",
) -> DataFrame:
    """Sample approximately `keep_share` of the `tokens` so that each marginal matches its target shares.

    Returns the sampled rows with all their columns, plus their sampling probability in `output`, which replaces any
    existing column of that name. Sampling uses a hash of `seed`, `doc_id` and `text`, so it is independent of
    partitioning, and duplicate rows are kept or dropped together. Null is treated as a regular value. Rows without
    tokens are sampled at their cell's rate. Each text must fit in a task's memory. Empty input returns no rows.
    """
    rates = fit_sampling_rates(docs, marginals, tokens, keep_share)
    cell_col = get_unused_column_name(docs, f"{output}_cell")
    prob_col = get_unused_column_name(docs, f"{output}_of_cell")
    values = [col(f"value_{i}") for i in range(len(marginals))]
    rates = broadcast_if_few(
        rates.select(_cell(values).alias(cell_col), col("probability").alias(prob_col))
    )
    uniform_hash = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )
    sampled = docs.join(
        rates, _cell(_marginal_columns(marginals)).eqNullSafe(col(cell_col))
    ).filter(uniform_hash < col(prob_col))
    return sampled.withColumn(output, col(prob_col)).drop(cell_col, prob_col)


def fit_sampling_rates(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    keep_share: float = 0.5,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
    one_task_cells: int = 100_000,
) -> DataFrame:
    """Return each cell's marginal values (`value_0`, `value_1`, ...), `tokens` and fitted sampling `probability`.

    Fitting stops when a sweep reallocates at most a `tolerance` fraction of the token budget, or with a warning after
    `max_sweeps`. If targets conflict, the last marginal takes precedence. Documents are never upsampled, so
    probabilities are capped at 1 and a value with too few tokens for its target is kept in full. `one_task_cells`
    affects the query plan but not the result.
    """
    if not marginals or not 0 < keep_share <= 1:
        raise ValueError(
            "mixing needs a marginal, and a share to keep that is above 0 and at most 1"
        )
    value_cols = [f"value_{i}" for i in range(len(marginals))]
    values = [
        value.alias(value_col)
        for value, value_col in zip(_marginal_columns(marginals), value_cols)
    ]
    token_counts = docs.select(
        *values, coalesce(tokens, lit(0)).cast("double").alias("tokens")
    )
    cells = materialize(
        token_counts.groupBy(*value_cols).agg(F.sum("tokens").alias("tokens"))
    )
    n_cells, n_tokens = cells.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0.0))
    ).first()
    budget = keep_share * n_tokens
    aggregator = _MarginalAggregator(in_one_task=n_cells <= one_task_cells)

    cells = cells.withColumn("rate", lit(float(keep_share)))
    for value_col, marginal in zip(value_cols, marginals):
        available = aggregator.with_total(cells, value_col, col("tokens"))
        cells = available.withColumn(
            f"target_{value_col}", _target_tokens(cells, value_col, marginal, budget)
        )
    token_delta = F.sum(
        col("tokens") * F.abs(_cap_rate("rate") - _cap_rate("rate_before"))
    )
    for _ in range(max_sweeps):
        cells = cells.withColumn("rate_before", col("rate"))
        for value_col in value_cols:
            expected = aggregator.with_total(
                cells, value_col, col("tokens") * _cap_rate("rate")
            )
            factor = coalesce(try_divide(f"target_{value_col}", "total"), lit(1.0))
            cells = expected.withColumn("rate", col("rate") * factor)
        cells = materialize(cells)
        if not budget or cells.agg(token_delta).first()[0] <= tolerance * budget:
            break
    else:
        log.warning(
            "the rates have not settled after %d sweeps, so the earlier marginals may be missed",
            max_sweeps,
        )
    return cells.select(*value_cols, "tokens", _cap_rate("rate").alias("probability"))


@dataclass(frozen=True)
class _MarginalAggregator:
    """Computes marginal totals over cells, avoiding a shuffle when the table fits in one task."""

    in_one_task: bool

    def with_total(self, cells: DataFrame, value_col: str, amount: Column) -> DataFrame:
        if self.in_one_task:
            return cells.coalesce(1).withColumn(
                "total", F.sum(amount).over(Window.partitionBy(value_col))
            )
        cells = materialize(cells.drop("total"))
        return join_groups(
            cells,
            cells.groupBy(value_col).agg(F.sum(amount).alias("total")),
            [value_col],
        )


def _marginal_columns(marginals: Sequence[Marginal]) -> list[Column]:
    return [
        (col(m.value) if isinstance(m.value, str) else m.value).cast("string")
        for m in marginals
    ]


def _cell(values: Sequence[Column]) -> Column:
    """Hash a combination of values of any length into a fixed-size join key."""
    return unhex(md5(to_json(array(*values))))


def _cap_rate(rate: Column | str) -> Column:
    return least(rate, lit(1.0))


def _target_tokens(
    cells: DataFrame, value_col: str, marginal: Marginal, budget: float
) -> Column:
    """Compute a value's target token count from its available `total`."""
    weight = when(
        col("total") > 0, marginal.weight(col(value_col), col("total"))
    ).otherwise(0.0)
    (total_weight,) = (
        cells.groupBy(value_col)
        .agg(F.sum("tokens").alias("total"))
        .agg(F.sum(weight))
        .first()
    )
    return least(weight * (budget / total_weight if total_weight else 0.0), "total")
