"""Compute longest previous factors from a suffix array.

See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time and Applications" (2008).
Of all suffixes that start before a given one, the one with the longest common prefix (LCP) is the
nearest in sorted order: either the previous or the next suffix array entry with a smaller position.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BATCH_SIZE = 1 << 11


def longest_previous_factors(
    data: np.ndarray, positions: np.ndarray, depth: int, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's maximum LCP length with an earlier suffix, and that suffix's index.

    Only suffixes starting at ``positions``, which must be ascending, are considered. They are
    compared on their first ``depth`` bytes and must be at least that long. A match shorter than
    ``min_length`` bytes is reported as length 0, and its index is undefined.
    """
    order, lcp = _build_suffix_array(data, positions, depth)
    prev_lcp, prev_smaller = _find_previous_smaller(
        order, np.append(0, lcp), min_length
    )
    next_lcp, next_smaller = _find_previous_smaller(
        order[::-1], np.append(0, lcp[::-1]), min_length
    )
    lengths = np.empty_like(prev_lcp)
    sources = np.empty_like(order)
    lengths[order] = np.maximum(prev_lcp, next_lcp[::-1])
    sources[order] = np.where(
        prev_lcp >= next_lcp[::-1], prev_smaller, next_smaller[::-1]
    )
    return lengths, sources


def _build_suffix_array(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix indices in sorted order and the LCP length of each adjacent pair."""
    suffixes = sliding_window_view(data, depth)[positions]
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    lcp = np.empty(len(order) - 1, np.int64)
    for start in range(0, len(lcp), _COMPARE_BATCH_SIZE):
        batch = suffixes.take(order[start : start + _COMPARE_BATCH_SIZE + 1], axis=0)
        mismatches = np.ones((len(batch) - 1, depth + 1), dtype=bool)
        np.not_equal(batch[1:], batch[:-1], out=mismatches[:, :depth])
        lcp[start : start + _COMPARE_BATCH_SIZE] = mismatches.argmax(axis=1)
    return order, lcp


def _find_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP length with its previous smaller entry, and that entry's value.

    Uses vectorized pointer jumping: an entry that points to a larger one adopts that one's pointer.
    ``lcp`` starts as the LCP with the direct predecessor and tracks the running minimum in place.
    """
    pointers = np.arange(-1, len(order) - 1)
    active = np.flatnonzero(lcp >= min_length)
    while len(active := active[order[pointers[active]] > order[active]]):
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
        active = active[lcp[active] >= min_length]
    return np.where(lcp >= min_length, lcp, 0), order[pointers]
