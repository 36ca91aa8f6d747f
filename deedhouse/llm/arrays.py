"""Vectorized helpers for executor-side code, which processes batches of texts as flat buffers with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so that batches of empty texts are also split.
_ROW_BYTES = 64
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows so that each batch has at most `max_bytes` of `text`, excluding its first row."""
    pending, n_bytes = [], 0
    for batch in batches:
        end_offsets = n_bytes + np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        start = 0
        for boundary in np.flatnonzero(
            np.diff(end_offsets // max_bytes, prepend=n_bytes // max_bytes)
        ):
            if (
                chunk := pa.concat_batches(
                    [*pending, batch.slice(start, boundary - start)]
                )
            ).num_rows:
                yield chunk
            pending, start = [], boundary
        if batch.num_rows:
            pending = [*pending, batch.slice(start)]
            n_bytes = end_offsets[-1]
    if pending:
        yield pa.concat_batches(pending)


def release_unused_memory[T](result: T) -> T:
    """Release unused Arrow memory to the OS, since workers outlive their tasks, and return `result` unchanged."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return result


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one flat byte array and `len(texts) + 1` boundary offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters and split the texts on ASCII whitespace.

    Returns each word's index in the vocabulary of these texts, the index of the text that contains each word, and a
    64-bit hash of each vocabulary entry.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        encoded.indices.to_numpy(),
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
        hashes,
    )


def extend_hash(prefix_hash: np.ndarray, element: np.ndarray) -> np.ndarray:
    """Update the 64-bit hash of each sequence with one more element."""
    mixed = prefix_hash * HASH_MULTIPLIER + element
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def expand_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit integers in ascending order and return them with their original indices.

    NumPy's sort is many times faster than argsort, so each index is packed into the low bits of its value. Any ordering
    errors from overwriting those bits are then corrected by a stable sort, which is fast on nearly sorted input.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    shifted = values.view(np.uint64) << np.uint64(
        64 - int(values.max(initial=1)).bit_length()
    )
    order = (
        np.sort(shifted & ~index_mask | np.arange(len(values), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        correction = np.argsort(sorted_values, kind="stable")
        return sorted_values[correction], order[correction]
    return sorted_values, order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of non-negative 64-bit integers."""
    sorted_values, order = sort_with_indices(values)
    is_first = is_new(sorted_values)
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_values[is_first], inverse


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]
