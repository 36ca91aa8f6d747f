"""Executor-side logic for `edit_distance`: subdivide buckets in NumPy arrays to avoid further shuffles."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedhouse.session import register_module_by_value

MAX_EDITS = 2
# A bucket id stores a hash in this many low bits, and the length of its anchors' `rest` strings in the high bits.
HASH_BITS = 32

_PAIRS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _BucketRows(NamedTuple):
    """Rows of buckets with equal-length anchors. `rest` holds code points, padded to that length plus `MAX_EDITS`."""

    bucket: np.ndarray
    rest: np.ndarray
    anchor: np.ndarray
    surplus: np.ndarray
    parities: np.ndarray
    position: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return _BucketRows(*(values.take(indices, axis=0) for values in self))


def candidate_pairs(
    batches: Iterable[pa.RecordBatch], anchors_per_bucket: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `scope` and `text` of same-bucket row pairs whose `rest` strings may be within `MAX_EDITS`.

    The input must be sorted by `bucket`.
    """
    for batch in _align_batches_to_buckets(batches):
        lengths = batch["bucket"].to_numpy() >> HASH_BITS
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(batch)]
        ):
            length_group = batch.slice(start, end - start)
            for index_pair in _search_buckets(
                _to_arrays(length_group, int(lengths[start])), anchors_per_bucket
            ):
                columns = [
                    length_group[name].take(indices)
                    for indices in index_pair
                    for name in ("scope", "text")
                ]
                yield pa.record_batch(
                    columns, ["scope", "text", "other_scope", "other"]
                )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield pa.concat_batches([*buffer, batch.slice(0, last_bucket_start)])
            buffer = []
        buffer.append(batch.slice(last_bucket_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _to_arrays(batch: pa.RecordBatch, length: int) -> _BucketRows:
    """Convert a record batch to NumPy arrays.

    `parities` is a bitmask of characters that occur an odd number of times in `rest`. An edit flips at most two bits.
    """
    bucket, rest, anchor = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "rest", "anchor")
    )
    rest = rest.astype(f"U{length + MAX_EDITS}").view(np.uint32).reshape(len(batch), -1)
    parities = np.bitwise_xor.reduce(np.uint32(1) << (rest & 31), axis=1)
    length_diff = pc.utf8_length(batch["rest"]).to_numpy() - length
    return _BucketRows(
        bucket.view(np.uint64),
        rest,
        anchor,
        length_diff,
        parities,
        np.arange(len(batch)),
    )


def _search_buckets(
    rows: _BucketRows, anchors_per_bucket: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of each row and preceding anchors in its bucket, splitting buckets with too many anchors."""
    order = np.argsort(rows.bucket << np.uint64(1) | ~rows.anchor)
    buckets = rows.bucket[order]
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(starts, append=len(order))
    bucket_offsets = np.repeat(starts, sizes)
    n_anchors = np.repeat(
        np.add.reduceat(rows.anchor[order], starts, dtype=np.int64), sizes
    )
    needs_split = (n_anchors > anchors_per_bucket) & (
        rows.rest.shape[1] > 2 * MAX_EDITS
    )
    n_candidates = np.where(
        needs_split, 0, np.minimum(n_anchors, np.arange(len(order)) - bucket_offsets)
    )

    parities = rows.parities[order]
    chunk_size = 1 + _PAIRS_PER_BATCH // max(n_candidates.max(), 1)
    for start in range(0, len(order), chunk_size):
        counts = n_candidates[start : start + chunk_size]
        row_indices = np.repeat(np.arange(start, start + len(counts)), counts)
        anchor_indices = np.repeat(
            bucket_offsets[start : start + chunk_size] + counts - np.cumsum(counts),
            counts,
        ) + np.arange(len(row_indices))
        parity_diff = parities[row_indices] ^ parities[anchor_indices]
        for _ in range(2 * MAX_EDITS):
            parity_diff &= parity_diff - np.uint32(1)
        parity_matches = np.flatnonzero(parity_diff == 0)
        row_indices = order[row_indices[parity_matches]]
        anchor_indices = order[anchor_indices[parity_matches]]
        if (
            is_candidate := _passes_alignment_filter(
                rows.rest[anchor_indices], rows.rest[row_indices]
            )
        ).any():
            yield rows.position[row_indices[is_candidate]], rows.position[
                anchor_indices[is_candidate]
            ]

    if needs_split.any():
        for sub_buckets in _split_by_segment(rows.take(order[needs_split])):
            yield from _search_buckets(sub_buckets, anchors_per_bucket)


def _passes_alignment_filter(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check that at most `MAX_EDITS` characters of each anchor have no match in its candidate at any allowed shift."""
    length = anchors.shape[1] - MAX_EDITS
    is_missing = np.ones((len(anchors), length), bool)
    for shift in range(-1, MAX_EDITS + 1):
        is_missing &= (
            anchors[:, :length] != np.roll(candidates, -shift, axis=1)[:, :length]
        )
    return is_missing.sum(axis=1) <= MAX_EDITS


def _split_by_segment(rows: _BucketRows) -> Iterator[_BucketRows]:
    """For each of the three anchor segments, yield rows rebucketed by the substring at each possible offset in `rest`."""
    length = rows.rest.shape[1] - MAX_EDITS
    masks_by_segment = (
        [rows.surplus >= 0],
        [rows.surplus < MAX_EDITS, rows.surplus >= 0],
        [rows.surplus == shift for shift in range(MAX_EDITS + 1)],
    )
    for (start, end), shift_masks in zip(
        pairwise(length * i // 3 for i in range(4)), masks_by_segment
    ):
        parts = [
            _rebucket_by_segment(rows.take(np.flatnonzero(mask)), start, end, shift)
            for shift, mask in enumerate(shift_masks)
        ]
        yield _BucketRows(*map(np.concatenate, zip(*parts)))


def _rebucket_by_segment(
    rows: _BucketRows, start: int, end: int, shift: int
) -> _BucketRows:
    segment = slice(start + shift, end + shift)
    bucket = rows.bucket * _HASH_MULTIPLIER
    for code_points in rows.rest[:, segment].T:
        bucket = (bucket ^ code_points) * _HASH_MULTIPLIER
    rest = np.delete(rows.rest, segment, axis=1)
    return rows._replace(
        bucket=bucket >> np.uint64(1), rest=rest, anchor=rows.anchor & (shift == 0)
    )


register_module_by_value(__name__)
