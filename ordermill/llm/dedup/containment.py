"""An LSH index for finding small sets that are mostly contained in a large query set.

See Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016). MinHash estimates Jaccard
similarity, and the Jaccard lower bound implied by a containment threshold depends on the set sizes.
Items are therefore partitioned by size, and each partition is queried with the band size suited to
its own bound.

A long document would push that bound close to zero, so documents are first filtered to the shingles
that occur in at least one item. This does not affect containment scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordermill.llm.core.hashing import buckets, distinct, mix64
from ordermill.llm.core.ragged import Ragged, concat_ranges
from ordermill.llm.dedup.superminhash import hash_bands

_SIGNATURE_SIZE = 128
_SEEDS = mix64(np.arange(_SIGNATURE_SIZE, dtype=np.uint64))
_BAND_ROWS = (4, 2, 1)
_MAX_MISS_PROBABILITY = 1e-9
_HASH_BATCH_SIZE = 1 << 10


def _minhash(elements: np.ndarray) -> np.ndarray:
    batches = np.split(
        elements, range(_HASH_BATCH_SIZE, len(elements), _HASH_BATCH_SIZE)
    )
    return np.min(
        [mix64(batch[:, None] ^ _SEEDS).min(axis=0) for batch in batches], axis=0
    )


def choose_band_rows(jaccard: float) -> int | None:
    """Return the largest band size with a negligible miss rate at this similarity, or None."""
    for band_rows in _BAND_ROWS:
        if (1 - jaccard**band_rows) ** (
            _SIGNATURE_SIZE // band_rows
        ) <= _MAX_MISS_PROBABILITY:
            return band_rows
    return None


class _SizePartition:
    """Items of similar size, with a sorted table of band hashes for each band size."""

    def __init__(self, items: Ragged, item_indices: np.ndarray) -> None:
        self._numbers = item_indices.astype(np.int32)
        self._smallest = int(items.lengths[item_indices].min())
        signatures = np.stack([_minhash(items[index]) for index in item_indices])
        self._tables = {}
        for band_rows in _BAND_ROWS:
            hashes = hash_bands(signatures, band_rows).astype(np.uint32)
            order = np.argsort(hashes, axis=None)
            self._tables[band_rows] = (
                hashes.ravel()[order],
                self._numbers[order // hashes.shape[1]],
            )

    def candidates(
        self, signature: np.ndarray, query_size: int, percent: int
    ) -> np.ndarray:
        min_overlap = percent * self._smallest / 100
        if query_size < min_overlap:
            return self._numbers[:0]
        band_rows = choose_band_rows(
            min_overlap / (query_size + self._smallest - min_overlap)
        )
        if band_rows is None:
            return self._numbers
        hashes, item_indices = self._tables[band_rows]
        query_hashes = hash_bands(signature[None], band_rows)[0].astype(np.uint32)
        starts = np.searchsorted(hashes, query_hashes)
        return item_indices[
            concat_ranges(
                starts, np.searchsorted(hashes, query_hashes, "right") - starts
            )
        ]


class ContainmentIndex:
    """An index over sets of 64-bit hashes, identified by row index. Empty sets never match."""

    def __init__(self, items: Ragged) -> None:
        self._items = items
        self._known = np.unique(items.values)
        self._sieve_bits = max(20, len(self._known).bit_length() + 3)
        self._sieve = np.zeros(1 << self._sieve_bits, dtype=bool)
        self._sieve[buckets(self._known, self._sieve_bits)] = True
        _, size_exponents = np.frexp(items.lengths)
        self._partitions = [
            _SizePartition(items, np.flatnonzero(size_exponents == exponent))
            for exponent in np.unique(size_exponents[items.lengths > 0])
        ]

    def search(
        self, queries: Ragged, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(row index, item indices, containment scores)`` for each query with a match.

        A query matches an item if it contains at least ``percent`` of it. Scores are exact. A query
        too large for any band size to be reliable is compared with every item in the partition.
        """
        if not self._partitions:
            return
        for row, elements in enumerate(self._reduced(queries)):
            if not len(elements):
                continue
            signature = _minhash(elements)
            candidates = [
                partition.candidates(signature, len(elements), percent)
                for partition in self._partitions
            ]
            item_indices = np.unique(np.concatenate(candidates))
            items = self._items.take(item_indices)
            overlaps = items.sums(_is_in_sorted(items.values, elements), np.int64)
            is_contained = 100 * overlaps >= percent * items.lengths
            if is_contained.any():
                yield row, item_indices[is_contained], (overlaps / items.lengths)[
                    is_contained
                ]

    def _reduced(self, queries: Ragged) -> Ragged:
        prefiltered = queries.keep(
            self._sieve.take(buckets(queries.values, self._sieve_bits))
        )
        return distinct(
            prefiltered.keep(_is_in_sorted(prefiltered.values, self._known))
        )


def _is_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
