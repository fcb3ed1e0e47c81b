"""Exact corpus word counts, with frequent words held in memory and the rest in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import hash_words
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
    to_numpy,
)

END_TOKEN = np.uint64(1)
_CHUNKS_PER_BATCH = 128


def hash_tokens(texts: Ragged) -> Ragged:
    """Hash each text's words, lowercasing A-Z, and append ``END_TOKEN``."""
    words = hash_words(texts)
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], END_TOKEN), words.lengths + 1
    )


class Shortlist:
    """An in-memory word count lookup, with a final zero-count entry for all other words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(words)
        self.counts = np.append(counts[order], 0)
        self.other = len(words)
        self._words = np.append(words[order], ~np.uint64(0))
        prefix_bits = len(self._words).bit_length() + 1
        self._shift = 64 - prefix_bits
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._first_with_prefix = np.searchsorted(self._words, prefixes).astype(
            np.int32
        )

    def entries(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's shortlist index, or ``other`` if it is not on the shortlist.

        Hashes are uniformly distributed, so their top bits start the linear probe near the match.
        """
        indices = self._first_with_prefix.take(
            (tokens >> self._shift).view(np.int64)
        ).astype(np.intp)
        misses = np.flatnonzero(self._words.take(indices) != tokens)
        pending = misses
        while len(pending := pending[self._words[indices[pending]] < tokens[pending]]):
            indices[pending] += 1
        indices[misses[self._words[indices[misses]] != tokens[misses]]] = self.other
        return indices


@dataclass(frozen=True)
class Vocabulary:
    """Word counts. ``rare`` holds the ``word`` and ``count`` of words not on the ``shortlist``."""

    n_tokens: int
    n_words: int
    shortlist: Shortlist
    rare: DataFrame

    @property
    def smoothed_total(self) -> int:
        """The total count after add-one smoothing, including one for unknown words."""
        return self.n_tokens + self.n_words + 1


def build_vocabulary(docs: DataFrame, max_shortlist: int) -> Vocabulary:
    """Count all tokens and shortlist up to ``max_shortlist`` of the most common repeated words."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens = (hash_tokens(texts).values for _, texts in iter_chunks(batches))
        while chunks := list(islice(tokens, _CHUNKS_PER_BATCH)):
            words, counts = np.unique(
                np.concatenate(chunks).view(np.int64), return_counts=True
            )
            yield {"word": words, "count": counts}

    partial_counts = map_partitions(
        docs.select("text"), count_tokens, "word long, count long"
    )
    counts = materialize_and_free_shuffle(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )

    # A log-scale histogram with eight bins per doubling is a few hundred rows for any corpus.
    histogram = counts.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count").alias("top"),
        F.count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    n_tokens, n_words, max_rare_count = 0, 0, 1
    for count_bin in sorted(histogram.collect(), reverse=True):
        n_tokens = n_tokens + count_bin.tokens
        n_words = n_words + count_bin.words
        if n_words > max_shortlist:
            max_rare_count = max(max_rare_count, count_bin.top)

    is_rare = F.col("count") <= max_rare_count
    words, shortlist_counts = to_numpy(
        counts.where(~is_rare).toArrow(), "word", "count"
    )
    shortlist = Shortlist(words.view(np.uint64), shortlist_counts)
    return Vocabulary(n_tokens, n_words, shortlist, counts.where(is_rare))
