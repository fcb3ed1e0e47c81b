"""Tests for packing documents into token sequences."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.tokens.packing import PackingConfig, pack_sequences
from tests.llm.corpora import make_edge_case_rows, generate_text, table


def _make_docs_with_lengths(spark, lengths):
    """Create documents 0, 1, ... in one partition with the given token counts, including EOS."""
    rows = [(doc_id, " the" * (length - 1)) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def _collect_pieces(sequences_df):
    rows = sequences_df.orderBy("sequence_id").collect()
    return [[(piece.doc_id, piece.length) for piece in row.pieces] for row in rows]


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(128, 4, 3), PackingConfig(100, 1, 0)]
)
def test_packs_each_token_once_within_padding_limit(
    spark, tokenizer, plain_ids, packing
):
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(n, 1 + n * 7 % 150)) for n in range(200)
    ]
    sequences = pack_sequences(table(spark, rows, 5), tokenizer, 1, packing).collect()

    packed_tokens = Counter()
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4").tolist()
        offsets = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [piece.offset for piece in row.pieces] == offsets[:-1]
        assert offsets[-1] == row.n_tokens == len(token_ids) <= packing.capacity
        for doc_id, start, length, doc_tokens, offset in row.pieces:
            packed_tokens.update(
                (doc_id, doc_tokens, start + n, token_ids[offset + n])
                for n in range(length)
            )
    tokenized_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), n, token)
        for doc_id, token_ids in tokenized_docs
        for n, token in enumerate(token_ids)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert (
        sum(packing.capacity - row.n_tokens > packing.max_padding for row in sequences)
        <= 1
    )


def test_selects_best_fit_bin_and_closes_fullest_bin(spark, tokenizer):
    packed_df = pack_sequences(
        _make_docs_with_lengths(spark, [5, 7, 2, 6, 4, 5]),
        tokenizer,
        1,
        PackingConfig(10, 2, 1),
    )
    assert _collect_pieces(packed_df) == [
        [(1, 7), (2, 2)],
        [(3, 6), (4, 4)],
        [(0, 5), (5, 5)],
    ]


def test_splits_document_when_padding_would_exceed_limit(spark, tokenizer):
    packed_df = pack_sequences(
        _make_docs_with_lengths(spark, [7, 6, 6]), tokenizer, 1, PackingConfig(10, 2, 1)
    )
    assert _collect_pieces(packed_df) == [[(0, 7), (2, 3)], [(1, 6), (2, 3)]]


def test_merges_partial_sequences_across_partitions(spark, tokenizer):
    docs = _make_docs_with_lengths(spark, [5] * 4).repartition(4)
    assert pack_sequences(docs, tokenizer, 1, PackingConfig(10, 2, 0)).count() == 2


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_sequences(table(spark, []), tokenizer, 1).collect() == []


def test_rejects_invalid_packing_config():
    with pytest.raises(ValueError):
        PackingConfig(capacity=16, max_padding=16)


def test_packed_pieces_cover_sample_corpus(spark, shop, plain_ids):
    texts_by_id = dict(
        queries.read_corpus_table(spark, shop).select("doc_id", "text").collect()
    )
    pieces = queries.packed_pieces(spark, shop).orderBy("doc_id", "start").collect()
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        token_ids = np.array([*plain_ids(texts_by_id.pop(doc_id)), 1], "<u4")
        position = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start : position])
        assert position == len(token_ids)
    assert not texts_by_id
    total_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * total_capacity
