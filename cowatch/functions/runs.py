"""Per-group ranking within a task, over NumPy arrays keyed by integer group ids."""

import numpy as np


def top_n_candidate_indices(
    group_ids: np.ndarray, scores: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of rows that may be in their group's top ``n`` under any tiebreaker.

    Group ids are small non-negative integers. Casting to float32 never reverses the order of two
    scores, and allows the group id and score to be packed into a single integer sort key.
    """
    if n <= 0 or not len(group_ids):
        return np.empty(0, np.int64)
    with np.errstate(over="ignore"):
        bits = (scores.astype(np.float32) + np.float32(0)).view(np.int32)
    sort_keys = (group_ids.astype(np.int64) << 32) - (
        bits ^ ((bits >> 31) & 0x7FFFFFFF)
    )
    counts = np.bincount(group_ids)
    cutoff_indices = np.cumsum(counts) - counts + np.minimum(counts, n) - 1
    return np.flatnonzero(sort_keys <= np.sort(sort_keys)[cutoff_indices][group_ids])


def top_n_indices(
    group_ids: np.ndarray, scores: np.ndarray, tiebreak: np.ndarray, n: int
) -> np.ndarray:
    """Return top-``n`` indices per group, sorted by group and rank. Lower ``tiebreak`` wins ties."""
    indices = top_n_candidate_indices(group_ids, scores, n)
    indices = indices[
        np.lexsort((tiebreak[indices], -scores[indices], group_ids[indices]))
    ]
    return indices[positions_within_groups(group_ids[indices]) < n]


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its group. ``group_ids`` must be sorted."""
    counts = np.bincount(group_ids)
    return np.arange(len(group_ids)) - np.repeat(np.cumsum(counts) - counts, counts)
