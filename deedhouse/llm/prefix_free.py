"""Build a suffix array for a bucket of text segments using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects certain substrings as *triggers*. A *phrase* runs from the start of one trigger to the end of the
next, so no phrase suffix containing a complete trigger is a prefix of another. The *dictionary* lists the distinct
phrases, and the *parse* encodes the text as a sequence of phrase ranks. Text suffixes are ordered by their dictionary
suffixes, with ties broken by the parse suffixes that follow. The bytes of a passage are therefore sorted only once,
regardless of how often it repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from deedhouse.llm.arrays import (
    HASH_MULTIPLIER,
    unique_with_inverse,
    extend_hash,
    is_new,
    expand_group_ids,
    concat_ranges,
    sort_with_indices,
)

HASHED_BYTES = 8


@dataclass(frozen=True)
class Triggers:
    """Selects triggers: strings of `reach + 8` bytes whose 8-byte rolling hash is minimal at the start or end.

    Unlike testing the hash modulo p, this guarantees a trigger in any `reach` consecutive positions (closed syncmers;
    Edgar, 2021), so `reach` can be chosen such that every window of `window_bytes` contains one. If `reach` is 0, every
    window is itself a trigger.
    """

    window_bytes: int
    reach: int

    @property
    def n_bytes(self) -> int:
        return self.reach + HASHED_BYTES if self.reach else self.window_bytes

    def find(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of each trigger that does not cross a text boundary."""
        if not self.reach:
            counts = np.maximum(np.diff(offsets) - self.window_bytes + 1, 0)
            return concat_ranges(offsets[:-1], counts), expand_group_ids(counts)
        hashes = (_uint64_view(data) * HASH_MULTIPLIER).view(np.uint32)[1::2].copy()
        rolling_min, span = hashes, 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        starts = np.flatnonzero(
            (hashes[: -self.reach] == rolling_min)
            | (hashes[self.reach :] == rolling_min)
        )
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.n_bytes <= offsets[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        words = _uint64_view(data)
        hashes = words[starts + self.n_bytes - HASHED_BYTES]
        for offset in range(0, self.n_bytes - HASHED_BYTES, HASHED_BYTES):
            hashes = extend_hash(hashes, words[starts + offset])
        return hashes


class SuffixArray:
    """Suffix array (`order`) over the positions where a full window starts.

    No window may start after its segment's first trigger. Suffix i starts at byte offset `skipped[i]` in `segment[i]`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, triggers: Triggers):
        self._width = triggers.window_bytes
        self._strings = sliding_window_view(np.pad(data, (0, self._width)), self._width)
        trigger_starts, segment_ids = triggers.find(data, offsets)
        first_triggers = np.searchsorted(segment_ids, np.arange(len(offsets)))
        starts = np.insert(trigger_starts, first_triggers[:-1], offsets[:-1])
        ends = np.insert(
            trigger_starts + triggers.n_bytes, first_triggers[1:], offsets[1:]
        )
        parse = self._ranks(starts, ends)
        first_phrases = first_triggers[:-1] + np.arange(len(offsets) - 1)
        self._parse_rank = _rank_suffixes(parse, np.diff(first_triggers) + 1)[
            first_phrases + 1
        ]
        self._tail_starts = trigger_starts[first_triggers[:-1]]
        self._tail_ends = offsets[1:]
        self._lead = self._tail_starts - offsets[:-1]

        _, unique_indices, inverse = np.unique(
            parse[first_phrases], return_index=True, return_inverse=True
        )
        n_suffixes = self._lead[unique_indices] + 1
        dictionary_ranks = self._ranks(
            concat_ranges(offsets[unique_indices], n_suffixes),
            np.repeat(ends[first_phrases[unique_indices]], n_suffixes),
        )
        first_suffix = (np.cumsum(n_suffixes) - n_suffixes)[inverse]

        n_windows = np.diff(offsets) - self._width + 1
        self.segment = expand_group_ids(n_windows)
        self.skipped = concat_ranges(0, n_windows)
        self._dictionary_rank = dictionary_ranks[concat_ranges(first_suffix, n_windows)]
        _, self.order = sort_with_indices(
            self._dictionary_rank * len(parse) + self._parse_rank[self.segment]
        )

    def repeated_windows(self) -> np.ndarray:
        """Return a mask of suffixes that share a full window with a neighbour in sorted order.

        Only neighbours with the same dictionary suffix can match.
        """
        ties = np.flatnonzero(~is_new(self._dictionary_rank[self.order]))
        previous = self.order[ties - 1]
        current = self.order[ties]
        tail_lcp = self._common_prefix_of_tails(
            self.segment[previous], self.segment[current]
        )
        is_match = (
            self._lead[self.segment[current]] - self.skipped[current] + tail_lcp
            >= self._width
        )
        is_repeated = np.zeros(len(self.order), bool)
        is_repeated[previous[is_match]] = is_repeated[current[is_match]] = True
        return is_repeated

    def _common_prefix_of_tails(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return each segment pair's longest common prefix (LCP) length in bytes, starting at their first triggers.

        Duplicate pairs are compared only once.
        """
        unique_pairs, inverse = unique_with_inverse(
            self._parse_rank[left_ids] << 32 | self._parse_rank[right_ids]
        )
        unique_indices = np.empty(len(unique_pairs), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        left, right = (
            self._rows(self._tail_starts[ids], self._tail_ends[ids])
            for ids in (left_ids[unique_indices], right_ids[unique_indices])
        )
        mismatches = left != right
        return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self._width)[
            inverse
        ]

    def _rows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Extract substrings no longer than a window as zero-padded rows."""
        rows = self._strings[starts]
        rows *= np.tri(self._width + 1, self._width, -1, np.uint8)[ends - starts]
        return rows

    def _ranks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        buffers = [None, pa.py_buffer(self._rows(starts, ends))]
        strings = pa.Array.from_buffers(pa.binary(self._width), len(starts), buffers)
        return pc.rank(strings, tiebreaker="dense").to_numpy().view(np.int64) - 1


def _uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(max(len(data) - HASHED_BYTES + 1, 0), "<u8", data, strides=(1,))


def _rank_suffixes(parse: np.ndarray, n_phrases: np.ndarray) -> np.ndarray:
    """Rank the suffixes of the parse by prefix doubling, truncating each at the end of its segment."""
    n_remaining = np.repeat(n_phrases, n_phrases) - 1 - concat_ranges(0, n_phrases)
    ranks, prefix_length = parse, 1
    while prefix_length < n_phrases.max():
        next_ranks = np.where(
            n_remaining >= prefix_length, np.roll(ranks, -prefix_length) + 1, 0
        )
        ranks = unique_with_inverse(ranks * (len(parse) + 1) + next_ranks)[1]
        prefix_length = 2 * prefix_length
    return ranks
