"""Tests for ragged arrays, hashing and rebatching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm.core.documents import keyed
from ordermill.llm.core.hashing import distinct, hash_shingles, hash_words
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import rebatch_by_key
from tests.llm.corpora import (
    make_edge_case_rows,
    reference_shingles,
    plain_words,
    to_ragged,
    table,
)

text_lists = st.lists(st.none() | st.text("aAbÉé\x00  \n\t", max_size=40), max_size=8)


@given(text_lists, st.integers(0, 3))
def test_sliced_arrow_column_round_trips(texts, offset):
    column = pa.array(texts, pa.string())[offset:]
    restored = Ragged.from_arrow(column).to_arrow().to_pylist()
    assert restored == [(text or "").encode() for text in texts[offset:]]


@given(text_lists)
def test_word_hashes_match_only_for_equal_words(texts):
    hashes = hash_words(to_ragged(texts))
    assert hashes.lengths.tolist() == [len(plain_words(text)) for text in texts]
    words = [word for text in texts for word in plain_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_chunk_order():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    hashes = hash_words(to_ragged([first + second + third, first + third + second]))
    assert hashes.values[0] != hashes.values[1]


@given(text_lists, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashed = [
        set(row) for row in distinct(hash_shingles(hash_words(to_ragged(texts)), width))
    ]
    reference = [reference_shingles(plain_words(text), width) for text in texts]
    for hash_set, ref_set in zip(hashed, reference):
        assert [len(hash_set & row) for row in hashed] == [
            len(ref_set & row) for row in reference
        ]


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 7))
def test_rebatch_keeps_each_key_in_one_batch(keys, size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"k": np.array(keys[i : i + size])}) for i in range(0, 40, size)
    ]
    rebatched = [batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k")]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_keys_are_unique_and_ordered_by_doc_id(spark):
    rows = (
        keyed(table(spark, make_edge_case_rows()))
        .orderBy("key")
        .select("key", "row.doc_id")
        .collect()
    )
    assert len({row.key for row in rows}) == len(make_edge_case_rows())
    assert [row.doc_id for row in rows] == [
        -(2**62),
        5,
        5,
        5,
        7,
        8,
        9,
        10,
        11,
        2**62,
        None,
        None,
    ]
