"""Compute exact symmetric difference sizes, at a cost that decreases as sets get more similar."""

from __future__ import annotations

import numpy as np

from ordermill.llm.core.ragged import Ragged, find_run_starts


class SymmetricDifferences:
    """Pairwise symmetric difference sizes for a collection of sets.

    Each set is encoded as *deltas* from the majority: the majority elements it lacks and the
    minority elements it contains. Two sets differ in exactly the deltas they do not share, which
    are counted with an inverted index. Text common to all variants is therefore never compared.

    ``unshared`` holds the number of elements unique to each set.
    """

    def __init__(self, sets: Ragged) -> None:
        order = np.argsort(sets.values)
        offsets = np.append(find_run_starts(sets.values[order]), len(order))
        postings = Ragged(sets.owners()[order], offsets)
        singleton_postings = postings.values[postings.starts[postings.lengths == 1]]
        self.unshared = np.bincount(singleton_postings, minlength=len(sets))

        is_majority = 2 * postings.lengths > len(sets)
        majority, minority = (
            postings.take(np.flatnonzero(mask)) for mask in (is_majority, ~is_majority)
        )
        is_missing = np.ones((len(majority), len(sets)), dtype=bool)
        is_missing[majority.owners(), majority.values] = False
        self._sets_with = Ragged.of_lengths(
            np.concatenate([np.nonzero(is_missing)[1], minority.values]),
            np.concatenate([len(sets) - majority.lengths, minority.lengths]),
        )
        self._counts = np.bincount(self._sets_with.values, minlength=len(sets))
        set_order = np.argsort(self._sets_with.values)
        self._departures = Ragged.of_lengths(
            self._sets_with.owners()[set_order], self._counts
        )

    def to(self, set_index: int) -> np.ndarray:
        """Return the size of each set's symmetric difference with the set at ``set_index``."""
        matching_sets = self._sets_with.take(self._departures[set_index]).values
        shared_counts = np.bincount(matching_sets, minlength=len(self._counts))
        return self._counts + self._counts[set_index] - 2 * shared_counts
