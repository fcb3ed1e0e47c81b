"""Detect documents that contain benchmark items and must be excluded from training data."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.documents import keyed
from ordermill.llm.core.hashing import (
    PUNCTUATION_TABLE,
    distinct,
    hash_shingles,
    hash_words,
)
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
)
from ordermill.llm.dedup.containment import ContainmentIndex
from ordermill.operators.joins import build_id_lookup

# Index overhead of one item's signature, expressed in equivalent bytes of item text.
_ITEM_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class ContainmentRule:
    """Settings for matching documents that have at least ``percent`` of an item's distinct shingles.

    A shingle is ``shingle_words`` consecutive words. Matching is case-insensitive for A-Z, and words
    are split on ASCII whitespace and punctuation. An item shorter than one shingle is matched as an
    exact phrase. Items with fewer than ``phrase_words`` words would cause false positives in clean
    text, so they match only when they make up the entire document.

    The benchmark is measured and split into blocks of about ``block_bytes``. Each block is indexed
    (using about five times that much memory), broadcast and searched in one pass.
    """

    shingle_words: int = 5
    percent: int = 80
    block_bytes: int = 1 << 24
    phrase_words: int = 3

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")

    def widths(self, n_words: np.ndarray) -> np.ndarray:
        """Return the shingle width, in words, to use for items with the given word counts."""
        is_phrase = (self.phrase_words <= n_words) & (n_words < self.shingle_words)
        return np.where(is_phrase, n_words, self.shingle_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``leaks``, an array of ``(item_id, containment)``.

    ``items`` must have ``item_id`` and ``text`` columns. Duplicate item rows count once, and a null
    item id is reported as null. Null and blank texts never match, on either side. Rows with null or
    duplicate document ids are searched like any other. If ``items`` is empty, all arrays are empty.
    """
    keyed_docs = keyed(docs)
    leak = F.struct("item_id", "containment")
    leaks = (
        _find_matches(keyed_docs, items, rule)
        .groupBy("key")
        .agg(F.collect_list(leak).alias("leaks"))
    )
    return (
        keyed_docs.select("key", "row.doc_id")
        .join(leaks, "key", "left")
        .select("doc_id", F.sort_array(F.coalesce("leaks", F.array())).alias("leaks"))
    )


def remove_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` matches, preserving all columns."""
    keyed_docs = keyed(docs)
    return keyed_docs.join(
        build_id_lookup(_find_matches(keyed_docs, items, rule), "key"), "key", "anti"
    ).select("row.*")


def _find_matches(
    keyed_docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / rule.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    texts = keyed_docs.select("key", "row.text")
    block_matches = (
        _search_item_block(texts, items.where(block_id == i), rule)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def _search_item_block(
    texts: DataFrame, block: DataFrame, rule: ContainmentRule
) -> DataFrame:
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(
        list(_build_indexes(block, rule))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, content in iter_chunks(batches):
            words = hash_words(content, PUNCTUATION_TABLE)
            for width, index, item_ids in broadcast_indexes.value:
                if hits := list(
                    index.search(hash_shingles(words, width), rule.percent)
                ):
                    rows, item_indices, scores = zip(*hits)
                    yield {
                        "key": batch["key"].take(
                            np.repeat(rows, list(map(len, item_indices)))
                        ),
                        "item_id": item_ids.take(np.concatenate(item_indices)),
                        "containment": np.concatenate(scores),
                    }

    matches = map_partitions(
        texts, search_partition, "key long, item_id long, containment double"
    )
    matches = materialize_and_free_shuffle(matches, "leaks")
    broadcast_indexes.destroy()
    return matches


def _build_indexes(
    block: DataFrame, rule: ContainmentRule
) -> Iterator[tuple[int, ContainmentIndex, pa.Array]]:
    """Yield ``(width, index, item_ids)`` for each shingle width used by the block's items."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, content in iter_chunks(batches):
            words = hash_words(content, PUNCTUATION_TABLE)
            widths = rule.widths(words.lengths)
            for width, rows in _group_indices_by_value(widths):
                yield {
                    "item_id": batch["item_id"].take(rows),
                    "width": widths[rows],
                    "set": distinct(hash_shingles(words.take(rows), width)).to_arrow(),
                }

    items = map_partitions(
        block, shingle_partition, "item_id long, width long, set binary"
    ).toArrow()
    for width, rows in _group_indices_by_value(items["width"].to_numpy()):
        item_ids, shingle_sets = (
            items[name].take(rows).combine_chunks() for name in ("item_id", "set")
        )
        yield width, ContainmentIndex(
            Ragged.from_arrow(shingle_sets, np.uint64)
        ), item_ids


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (value, np.flatnonzero(values == value)) for value in np.unique(values).tolist()
    )
