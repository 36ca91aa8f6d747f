"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with each request stores an n-turn conversation up to n times. A rolling hash
identifies every prefix of every conversation, and an anti-join removes the conversations that are proper prefixes.

The hashes are computed over turn digests in *parts* (ranges of turn numbers), which spreads very long conversations
across tasks. Text is shuffled only once, to render one row per conversation.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    max_by,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from deedhouse.sources.folders import materialize

_PART_KEYS = ["conv_id", "part"]
# The rolling hash consists of two independent 64-bit halves.
_HASH_COLUMNS = ["hash_a", "hash_b"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text, `closing`, `separator`. Defaults to ChatML.

    Markers inside a role or text are escaped with a space after their first character to prevent turn injection.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        markers = [marker for marker in (self.opening, self.closing) if len(marker) > 1]
        pattern = "|".join(
            f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})"
            for marker in markers
        )
        return regexp_replace(text, pattern, " ") if markers else text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render the maximal conversations in a log with columns `conv_id`, `turn`, `role` and `text`.

    A conversation is a sequence of roles and texts ordered by `turn`. It is dropped if it is a proper prefix of
    another. Identical conversations are deduplicated, keeping the smallest id.

    Returns one row per retained conversation: `conv_id`, `n_turns`, `n_copies`, the rendered `text`, and `loss_spans`,
    the half-open character ranges of the trained role's texts including their closing markers. Each row must fit in
    task memory. `turns_per_part` does not affect the result.

    Rows with a null `conv_id` are dropped, and duplicate rows count once. Null text is treated as empty, a null role
    becomes the template's `unknown_role`, and a null turn number sorts first. Distinct turns with the same number are
    all kept, ordered by digest. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(floor(col("turn") / turns_per_part), lit(0)).alias("part"),
        "turn",
        coalesce("role", lit(template.unknown_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest", unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    )
    prefix_hashes = materialize(
        _compute_prefix_hashes(turns.select(*_PART_KEYS, "turn", "digest").distinct())
    )
    retained_turns = (
        turns.drop("part")
        .repartition("conv_id")
        .join(_find_maximal_conversations(prefix_hashes), "conv_id")
    )
    return _render_conversations(
        retained_turns.dropDuplicates(["conv_id", "turn", "digest"]), template
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `position` and the conversation's prefix hash `before` and `after` it.

    A prefix hash is the XOR of one hash per (position, digest) pair, so it can be computed incrementally.
    """
    numbered_turns = _add_running_totals(
        turns.withColumn("position", lit(1)), ["position"], F.sum, lambda a, b: a + b
    )
    turn_hashes = {
        name: xxhash64(lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    prefix_hashes = _add_running_totals(
        numbered_turns.withColumns(turn_hashes),
        _HASH_COLUMNS,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    before = struct(
        *[
            col(name).bitwiseXOR(turn_hash).alias(name)
            for name, turn_hash in turn_hashes.items()
        ]
    )
    return prefix_hashes.select(
        *_PART_KEYS,
        "position",
        before.alias("before"),
        struct(*_HASH_COLUMNS).alias("after"),
    )


def _add_running_totals(
    turns: DataFrame,
    columns: list[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace `columns` with per-conversation running totals, combining the current part with all preceding parts."""
    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_totals = turns.groupBy(*_PART_KEYS).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    preceding_totals = part_totals.select(
        *_PART_KEYS,
        *[
            agg_func(name).over(preceding_parts).alias(f"carried_{name}")
            for name in columns
        ],
    )
    running_totals = {
        name: combine(
            agg_func(name).over(_cumulative_window(*_PART_KEYS)),
            coalesce(f"carried_{name}", lit(0)),
        )
        for name in columns
    }
    return (
        turns.join(preceding_totals, _PART_KEYS)
        .withColumns(running_totals)
        .select(*turns.columns)
    )


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("turn", "digest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _find_maximal_conversations(prefix_hashes: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for the conversations to keep. Both sides are aggregated before the join."""
    full_hashes = prefix_hashes.groupBy("conv_id").agg(
        max_by("after", "position").alias("prefix")
    )
    deduplicated = full_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefix_hashes.filter("position > 1")
        .select(col("before").alias("prefix"))
        .distinct()
    )
    return (
        materialize(deduplicated)
        .join(proper_prefixes, "prefix", "left_anti")
        .drop("prefix")
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(
        lit(template.opening), template.defused(col("role")), lit(template.separator)
    )
    body = concat(template.defused(col("text")), lit(template.closing))
    rendered = turns.withColumn("body", body).withColumn(
        "text", concat(header, "body", lit(template.separator))
    )
    with_offsets = rendered.withColumn(
        "end",
        F.sum(length("text")).over(_cumulative_window("conv_id"))
        - len(template.separator),
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    return with_offsets.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        array_join(sort_array(collect_list(struct("end", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(
            collect_list(when(col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )
