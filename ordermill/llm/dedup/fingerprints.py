"""Order MinHash fingerprints, whose similarity decreases with the edit distance between texts.

See Marçais et al., "Locality-Sensitive Hashing for the Edit Distance" (2019). Each k-mer is
tagged with its occurrence number, which captures frequency. Each fingerprint slot selects the
smallest few tagged k-mers under its own random permutation and hashes them in text order, which
captures their relative order. Plain MinHash captures neither.

All permutations derive from one hash: the k-mers are placed on a hash ring, and each slot reads it
from a different starting point. This costs two sorts per text instead of one pass per slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import sliding_uint64, mix64
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import Columns, make_text_udf

_SLOT_DTYPE = np.dtype(">u2")
_SLOT_HEX_DIGITS = 2 * _SLOT_DTYPE.itemsize
# A hash and a text position are packed into one 64-bit sort key.
_POSITION_MASK = np.uint64(0xFFFF_FFFF)
# Process long texts in blocks so that only one full-length array is needed.
_BLOCK_KMERS = 1 << 16


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints of ``slots`` hashes, each over ``tuple_size`` k-mers of ``kmer_bytes`` bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.kmer_bytes > 8:
            raise ValueError("all settings must be positive, and kmer_bytes at most 8")

    def of_texts(self, texts: Ragged) -> list[str]:
        """Return each text's hex fingerprint. A text shorter than a k-mer counts as one k-mer."""
        start_points = np.arange(self.slots, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self.slots
        )
        tuples = np.empty((len(texts), self.slots, self.tuple_size), np.uint64)
        for text_tuples, text in zip(tuples, texts):
            text_tuples[:] = self._tuples(text, start_points)
        hashes = np.zeros(tuples.shape[:2], np.uint64)
        for i in range(self.tuple_size):
            hashes = mix64(hashes + tuples[:, :, i])
        return [row.tobytes().hex() for row in hashes.astype(_SLOT_DTYPE)]

    def of_column(self, spark: SparkSession, text: Column | str) -> Column:
        """Compute fingerprints for a text column, treating null as the empty string."""

        def compute_fingerprints(texts: Ragged) -> Columns:
            return {"value": self.of_texts(texts)}

        return make_text_udf(spark, compute_fingerprints, "value string")(text)["value"]

    def _tuples(self, text: np.ndarray, start_points: np.ndarray) -> np.ndarray:
        kmer_length = min(self.kmer_bytes, len(text))
        if not kmer_length:
            return np.zeros(self.tuple_size, np.uint64)
        windows = sliding_uint64(text)[: len(text) - kmer_length + 1]

        def hash_kmers(positions: slice | np.ndarray) -> np.ndarray:
            return mix64(
                windows[positions] << np.uint64(64 - 8 * kmer_length), kmer_length
            )

        ring = np.arange(len(windows), dtype=np.uint64)
        for start in range(0, len(ring), _BLOCK_KMERS):
            block = slice(start, start + _BLOCK_KMERS)
            ring[block] |= hash_kmers(block) & ~_POSITION_MASK
        ring.sort()
        _rehash_by_occurrence(ring)
        ring.sort()
        selected_indices = np.searchsorted(ring, start_points)[:, None] + np.arange(
            self.tuple_size
        )
        return hash_kmers(
            np.sort(ring.take(selected_indices, mode="wrap") & _POSITION_MASK)
        )


def _rehash_by_occurrence(sorted_kmers: np.ndarray) -> None:
    """Rehash each sorted k-mer in place, mixing in its number of earlier occurrences."""
    for start in reversed(range(0, len(sorted_kmers), _BLOCK_KMERS)):
        block = sorted_kmers[start : start + _BLOCK_KMERS]
        hashes = block & ~_POSITION_MASK
        indices = np.arange(start, start + len(block), dtype=np.uint64)
        run_starts = indices.copy()
        run_starts[0] = np.searchsorted(sorted_kmers[:start], hashes[0])
        run_starts[1:] *= hashes[1:] != hashes[:-1]
        occurrences = indices - np.maximum.accumulate(run_starts)
        block[:] = (
            mix64(hashes | occurrences) & ~_POSITION_MASK | block & _POSITION_MASK
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and a full-text ``fingerprint`` for every input row, regardless of its id.

    Identical texts have identical fingerprints. Null text is treated as the empty string.
    """
    return docs.select(
        "doc_id", hasher.of_column(docs.sparkSession, "text").alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching slots, or null if either fingerprint is null."""
    left, right = left.cast("binary"), right.cast("binary")
    slot_starts = F.sequence(F.lit(1), F.length(left), F.lit(_SLOT_HEX_DIGITS))

    def slot_matches(start: Column) -> Column:
        return F.substring(left, start, _SLOT_HEX_DIGITS) == F.substring(
            right, start, _SLOT_HEX_DIGITS
        )

    return (
        F.array_size(F.filter(slot_starts, slot_matches))
        * _SLOT_HEX_DIGITS
        / F.length(right)
    )
