"""Exact substring deduplication of a corpus, using suffix arrays built by prefix-free parsing.

A *window* is a substring of `min_length` bytes. Suffixes that start with identical windows are adjacent in the suffix
array. Parse triggers are dense enough that every window contains one, and identical windows share their first trigger.
Suffixes can therefore be bucketed by that trigger and sorted using only a short segment of their text. Windows whose
trigger is unique in the corpus are pruned without sorting.

Hashes are used only to distribute the work. Windows are compared byte for byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructField, StructType

from deedhouse.llm.arrays import (
    release_unused_memory,
    flatten_to_bytes,
    is_new,
    merge_intervals,
    expand_group_ids,
)
from deedhouse.llm.blocks import (
    BLOCK_BYTES,
    Block,
    GlobalCounts,
    TextBlocks,
    truncate_hashes,
)
from deedhouse.llm.frames import materialize_large
from deedhouse.llm.prefix_free import HASHED_BYTES, SuffixArray, Triggers
from deedhouse.operators.grouping import join_groups

# Hash collisions make one trigger in 2^12 a false positive, whose windows are sorted unnecessarily.
_SPARE_BITS = 12
# In a bucket, a phrase takes about as much memory as this many windows.
_PHRASE_WEIGHT = 3

# A run is `n_windows` consecutive windows, beginning at byte offset `start` in a block.
_RUN_COLUMNS = ["block", "start", "n_windows"]
_RUNS_SCHEMA = ", ".join(f"{name} bigint" for name in _RUN_COLUMNS)
# A segment is the `text` of a run whose windows share their first `trigger`; `uses` is that trigger's corpus frequency.
# Rows with null text represent runs already confirmed as duplicates.
_SEGMENTS_SCHEMA = (
    f"{_RUNS_SCHEMA}, trigger bigint, uses bigint, weight bigint, text binary"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    bucket_windows: int = 400_000,
    crowded_uses: int = 4_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never span documents.
    Returns each input row's `doc_id`, `n_bytes`, maximal removed `spans` as half-open byte ranges, and `kept` bytes,
    which may end mid-character. Other columns are ignored. Null text is treated as empty, and duplicate rows match each
    other. Each text must fit in a task's memory. Empty input yields no rows.

    A task sorts about `bucket_windows` suffixes at a time. To limit skew, triggers occurring more than `crowded_uses`
    times are treated as hot keys: their windows are reparsed with each window as its own trigger, which spreads them
    across all buckets. Windows that are still hot are resolved by counting their copies instead of sorting.
    """
    if min_length < 2 * HASHED_BYTES:
        raise ValueError(f"min_length must be at least {2 * HASHED_BYTES}")
    blocks = TextBlocks(docs, col("doc_id"), block_bytes)
    is_hot_key = coalesce(col("uses") > crowded_uses, lit(False))

    def find_repeats(text_blocks: TextBlocks, triggers: Triggers) -> DataFrame:
        segments = _find_candidate_segments(text_blocks, triggers)
        runs = _find_repeated_runs(
            segments.filter(~is_hot_key), triggers, bucket_windows
        )
        if (hot_segments := segments.filter(is_hot_key)).isEmpty():
            return runs
        if not triggers.reach:
            return runs.union(_find_duplicate_segments(hot_segments))
        hot_blocks = TextBlocks(
            hot_segments, struct("block", "start"), max(block_bytes // 8, 1)
        )
        return runs.union(find_repeats(hot_blocks, Triggers(min_length, reach=0)))

    repeated_runs = find_repeats(
        blocks, Triggers(min_length, reach=(min_length - HASHED_BYTES) // 2)
    )
    result_fields = StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    schema = StructType([StructField("doc_id", blocks.carried_type), *result_fields])
    return blocks.join(
        repeated_runs,
        lambda block, block_runs: _remove_spans(block, block_runs, min_length),
        schema,
    )


class Segments:
    """A block's windows grouped by their first trigger, with the `first` and `last` window offset of each group."""

    def __init__(self, block: Block, triggers: Triggers, corpus_bytes: int):
        data = np.frombuffer(block.data, np.uint8)
        trigger_offsets, text_idx = triggers.find(data, block.offsets)
        first = np.maximum(
            np.append(-1, trigger_offsets)[:-1] + 1, block.offsets[text_idx]
        )
        last = np.minimum(
            trigger_offsets, block.offsets[text_idx + 1] - triggers.window_bytes
        )
        nonempty_idx = np.flatnonzero(first <= last)
        self.text = text_idx[nonempty_idx]
        self.first = first[nonempty_idx]
        self.last = last[nonempty_idx]
        last_trigger = self.last + triggers.window_bytes - triggers.n_bytes
        self.n_phrases = (
            np.searchsorted(trigger_offsets, last_trigger, side="right")
            - nonempty_idx
            + 1
        )
        self.keys = truncate_hashes(
            triggers.hashes(data, trigger_offsets[nonempty_idx]),
            corpus_bytes,
            _SPARE_BITS,
        )
        self.weights = np.ones(len(nonempty_idx))


def _find_candidate_segments(blocks: TextBlocks, triggers: Triggers) -> DataFrame:
    """Return the segments whose trigger occurs more than once.

    Identical segments within a block are emitted as confirmed duplicates, and only one copy remains a candidate. When
    `reach` is 0, the input texts are themselves segments and carry their original block and offset.
    """
    corpus_bytes = blocks.n_bytes

    def select_candidates(
        block: Block, segments: Segments, counts: GlobalCounts
    ) -> pa.Table:
        candidate_idx = np.flatnonzero(counts.of_keys > 1)
        first = segments.first[candidate_idx]
        last = segments.last[candidate_idx]
        text_to_group: dict[bytes, int] = {}
        texts = _substrings(block.data, first, last + triggers.window_bytes)
        group_ids = np.fromiter(
            (text_to_group.setdefault(text, len(text_to_group)) for text in texts),
            np.int64,
            len(candidate_idx),
        )
        _, unique_idx, group_sizes = np.unique(
            group_ids, return_index=True, return_counts=True
        )

        source_block = np.full(len(candidate_idx), block.number)
        start = first
        if not triggers.reach:
            text_idx = segments.text[candidate_idx]
            source_block = block.carried.field("block").to_numpy()[text_idx]
            start = (
                block.carried.field("start").to_numpy()[text_idx]
                + first
                - block.offsets[text_idx]
            )
        runs = {"block": source_block, "start": start, "n_windows": last - first + 1}
        weight = runs["n_windows"] + _PHRASE_WEIGHT * segments.n_phrases[candidate_idx]
        metadata = {
            "trigger": segments.keys[candidate_idx].view(np.int64),
            "uses": counts.of_keys[candidate_idx],
            "weight": weight,
        }
        candidates = (
            pa.table(runs | metadata)
            .take(unique_idx)
            .append_column("text", pa.array(list(text_to_group), pa.binary()))
        )
        confirmed_runs = _merge_adjacent_runs(
            pa.table(runs).filter(group_sizes[group_ids] > 1)
        )
        return pa.concat_tables([candidates, confirmed_runs], promote_options="default")

    return materialize_large(
        blocks.with_counts(
            lambda block: Segments(block, triggers, corpus_bytes),
            select_candidates,
            _SEGMENTS_SCHEMA,
        )
    )


def _substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(memoryview(starts), memoryview(ends)))


def _find_repeated_runs(
    segments: DataFrame, triggers: Triggers, bucket_windows: int
) -> DataFrame:
    """Return the already confirmed duplicate runs plus those found by building a suffix array per bucket."""

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        suffixes = SuffixArray(
            *flatten_to_bytes(bucket["text"].combine_chunks()), triggers
        )
        is_repeated = suffixes.repeated_windows()
        run_starts = np.flatnonzero(is_new(is_repeated) | is_new(suffixes.segment))
        lengths = np.diff(run_starts, append=len(is_repeated))[is_repeated[run_starts]]
        run_starts = run_starts[is_repeated[run_starts]]
        block, start = (
            bucket.select(["block", "start"]).take(suffixes.segment[run_starts]).columns
        )
        return pa.table(
            {
                "block": block,
                "start": start.to_numpy() + suffixes.skipped[run_starts],
                "n_windows": lengths,
            }
        )

    (total_weight,) = segments.agg(coalesce(F.sum("weight"), lit(0))).first()
    bucket = pmod(xxhash64("trigger"), lit(total_weight // bucket_windows + 1)).alias(
        "bucket"
    )
    buckets = (
        segments.filter("trigger IS NOT NULL")
        .select(bucket, "block", "start", "text")
        .groupBy("bucket")
    )
    repeated_runs = buckets.applyInArrow(
        lambda table: release_unused_memory(find_bucket_repeats(table)), _RUNS_SCHEMA
    )
    return (
        segments.filter("trigger IS NULL")
        .select(*_RUN_COLUMNS)
        .union(materialize_large(repeated_runs))
    )


def _find_duplicate_segments(segments: DataFrame) -> DataFrame:
    duplicate_texts = segments.groupBy("text").count().filter("count > 1")
    return join_groups(segments, duplicate_texts, ["text"], "left_semi").select(
        *_RUN_COLUMNS
    )


def _merge_adjacent_runs(runs: pa.Table) -> pa.Table:
    """Merge each run into the previous one if they are contiguous within the same block."""
    block, start, n_windows = (column.to_numpy() for column in runs.columns)
    run_starts = np.flatnonzero(
        is_new(block) | (start != np.roll(start + n_windows, 1))
    )
    return pa.table(
        {
            "block": block[run_starts],
            "start": start[run_starts],
            "n_windows": np.add.reduceat(n_windows, run_starts),
        }
    )


def _remove_spans(block: Block, runs: pa.Table, min_length: int) -> pa.Table:
    starts = runs["start"].to_numpy()
    ends = starts + runs["n_windows"].to_numpy() - 1 + min_length
    # Shift each text's offsets by its index so that spans in adjacent texts are not merged.
    text_idx = np.searchsorted(block.offsets, starts, side="right") - 1
    starts, ends = merge_intervals(starts + text_idx, ends + text_idx)
    shifted_offsets = block.offsets + np.arange(len(block.offsets))
    span_offsets = np.searchsorted(starts, shifted_offsets)
    text_idx = expand_group_ids(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - shifted_offsets[text_idx], ends - shifted_offsets[text_idx]],
        ["start", "end"],
    )

    retained_bytes = b"".join(
        _substrings(
            block.data,
            np.append(0, ends - text_idx),
            np.append(starts - text_idx, len(block.data)),
        )
    )
    retained_offsets = (
        block.offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
    )
    buffers = [
        None,
        pa.py_buffer(retained_offsets.astype(np.int32)),
        pa.py_buffer(retained_bytes),
    ]
    return pa.table(
        {
            "doc_id": block.carried,
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(block.carried), buffers),
        }
    )
