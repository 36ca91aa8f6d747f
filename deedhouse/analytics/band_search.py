"""Nearest-neighbor search for comparable sales, run in a single task on one area band of bounded size.

A subject is a sale to find comparables for, and a candidate is a potential comparable. Candidates are indexed in
buckets keyed by period and floor area. The search starts with the buckets closest to the subject's area and widens
only while a more distant bucket could still change the result.
"""

import numpy as np
import pyarrow as pa

from deedhouse.session import register_module_by_value

register_module_by_value(__name__)

# Exclusive upper bound on floor area, which has at most nine digits.
_AREA_UPPER_BOUND = 10**9
# Approximate number of buckets scanned per vectorized batch, which bounds task memory.
_MAX_CANDIDATES_PER_BATCH = 1_000_000
_WINDOW_GROWTH_FACTOR = 8


def find_comparables_in_band(
    subject_table: pa.Table, candidate_table: pa.Table, top: int, within_days: int
) -> pa.Table:
    """Return the `top` comparables for each subject from the candidate sales."""
    subjects = _SalesArrays(subject_table)
    candidates = _SalesArrays(candidate_table)
    index = _CandidateIndex(candidates, top, within_days)
    matches = [np.empty((0, 3), dtype=np.int64)]
    pending, radius = np.arange(subject_table.num_rows), 1
    while len(pending):
        batches = np.array_split(
            pending, 2 * radius * len(pending) // _MAX_CANDIDATES_PER_BATCH + 1
        )
        batch_matches, unresolved = zip(
            *[index.nearest(subjects, batch, radius) for batch in batches]
        )
        matches.extend(batch_matches)
        pending, radius = np.concatenate(unresolved), radius * _WINDOW_GROWTH_FACTOR

    subject_idx, candidate_idx, rank = np.concatenate(matches).T
    return pa.table(
        {
            "id": subject_table["id"].take(subject_idx),
            "sales_date": subject_table["sales_date"].take(subject_idx),
            "comp_rank": rank.astype(np.int32),
            "comp_id": candidate_table["id"].take(candidate_idx),
            "comp_date": candidate_table["sales_date"].take(candidate_idx),
            "comp_amount": candidate_table["sales_amount"].take(candidate_idx),
            "area_gap": np.abs(
                candidates.area[candidate_idx] - subjects.area[subject_idx]
            ).astype(np.int32),
        }
    )


class _SalesArrays:
    """The id, date and area columns of a sales table as integer NumPy arrays."""

    def __init__(self, table: pa.Table):
        self.id = table["id"].to_numpy()
        self.day = table["sales_date"].cast(pa.int32()).to_numpy().astype(np.int64)
        self.area = table["area"].to_numpy().astype(np.int64)


class _CandidateIndex:
    """An index of candidate sales, sorted by period, area, day (descending) and id.

    A period has the same length as the lookback window. Each candidate is indexed under its own period and the next,
    so each subject only needs to search one period.
    """

    def __init__(self, candidates: _SalesArrays, top: int, within_days: int):
        self.offers = candidates
        self.top = top
        self.within_days = within_days
        candidate_idx = np.tile(np.arange(len(candidates.id)), 2)
        period = np.concatenate(
            [candidates.day // within_days, candidates.day // within_days + 1]
        )
        self.labels, bucket = np.unique(
            period * _AREA_UPPER_BOUND + candidates.area[candidate_idx],
            return_inverse=True,
        )
        sort_keys = self._place(bucket, period, candidates.day[candidate_idx])
        order = np.lexsort((candidates.id[candidate_idx], sort_keys))
        self.places = sort_keys[order]
        self.offer_at = candidate_idx[order]

    def nearest(
        self, subjects: _SalesArrays, batch: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search `radius` buckets on either side of each subject indexed by `batch`.

        Returns (subject index, candidate index, rank) rows for subjects whose results are final, and the indices of
        subjects that need a wider search.
        """
        day = subjects.day[batch]
        area = subjects.area[batch]
        ranges, min_unscanned_gap = self._stretches(day[:, None], area[:, None], radius)
        batch_pos, candidate_idx = self._first_offers(*ranges, subjects.id[batch])

        gap = np.abs(self.offers.area[candidate_idx] - area[batch_pos])
        order = np.lexsort(
            (
                self.offers.id[candidate_idx],
                -self.offers.day[candidate_idx],
                gap,
                batch_pos,
            )
        )
        batch_pos = batch_pos[order]
        candidate_idx = candidate_idx[order]
        gap = gap[order]
        rank = np.arange(len(batch_pos)) - np.searchsorted(batch_pos, batch_pos) + 1

        is_resolved = min_unscanned_gap == _AREA_UPPER_BOUND
        is_resolved[
            batch_pos[(rank == self.top) & (gap < min_unscanned_gap[batch_pos])]
        ] = True
        matches = np.column_stack([batch[batch_pos], candidate_idx, rank])
        return matches[is_resolved[batch_pos] & (rank <= self.top)], batch[~is_resolved]

    def _stretches(
        self, day: np.ndarray, area: np.ndarray, radius: int
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the lookback index range in each nearby bucket, and the area gap to the nearest unscanned bucket."""
        period = day // self.within_days
        bucket = np.searchsorted(
            self.labels, period * _AREA_UPPER_BOUND + area
        ) + np.arange(-radius - 1, radius + 2)
        bucket_period, bucket_area = np.divmod(
            self.labels.take(bucket, mode="clip"), _AREA_UPPER_BOUND
        )
        is_valid = (
            (bucket >= 0) & (bucket < len(self.labels)) & (bucket_period == period)
        )
        edge_cols = [0, -1]
        min_unscanned_gap = np.where(
            is_valid, np.abs(bucket_area - area), _AREA_UPPER_BOUND
        )[:, edge_cols].min(axis=1)
        is_valid[:, edge_cols] = False

        start = np.searchsorted(
            self.places, self._place(bucket, period, day - 1), "left"
        )
        end = np.searchsorted(
            self.places, self._place(bucket, period, day - self.within_days), "right"
        )
        has_candidates = is_valid & (end > start)
        return (
            has_candidates.nonzero()[0],
            start[has_candidates],
            end[has_candidates],
        ), min_unscanned_gap

    def _first_offers(
        self,
        batch_pos: np.ndarray,
        cursor: np.ndarray,
        end: np.ndarray,
        subject_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take the first `top` candidates from each range in a vectorized scan, skipping the subject's own parcel."""
        batch_positions = [batch_pos[:0]]
        candidate_indices = [cursor[:0]]
        remaining = np.full(len(batch_pos), self.top)
        while len(batch_pos):
            is_other_parcel = (
                self.offers.id[self.offer_at[cursor]] != subject_ids[batch_pos]
            )
            batch_positions.append(batch_pos[is_other_parcel])
            candidate_indices.append(self.offer_at[cursor[is_other_parcel]])
            remaining = remaining - is_other_parcel
            active = (remaining > 0) & (cursor + 1 < end)
            batch_pos = batch_pos[active]
            cursor = cursor[active] + 1
            end = end[active]
            remaining = remaining[active]
        return np.concatenate(batch_positions), np.concatenate(candidate_indices)

    def _place(
        self, bucket: np.ndarray, period: np.ndarray, day: np.ndarray
    ) -> np.ndarray:
        """Return an integer sort key that orders by bucket, then by day descending."""
        days_to_period_end = (period + 1) * self.within_days - 1 - day
        return bucket * 2 * self.within_days + days_to_period_end
