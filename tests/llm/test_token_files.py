"""Tests for tokenization and token file round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ordermill.llm import queries
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.tokens import stream_vbyte
from ordermill.llm.tokens.token_files import read_token_files, write_token_files
from ordermill.llm.tokens.tokenizer import Tokenizer
from tests.llm.corpora import make_edge_case_rows, generate_text, to_ragged, table

FRAGMENTS = [
    *"aZ1é×яΩ日🙂 \n\t\r\x1c\x85  .'|<",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    encoded = [
        token_ids.tolist() for token_ids in tokenizer.encode(to_ragged(texts), 2)
    ]
    assert encoded == [[*plain_ids(text), 2] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  MIXED case,\nwith 2 lines"
    expected = (
        tokenizers.Tokenizer.from_file(str(path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Tokenizer.from_file(spark, path).encode(to_ragged([text]), 0)[
        0
    ].tolist() == [*expected, 0]


def test_stream_vbyte_encoding_matches_spec():
    values = Ragged.of_lengths(np.uint32([1, 256, 2**16, 2**24, 7]), [5])
    control, data = stream_vbyte.encode(values)
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=11), max_size=6))
def test_stream_vbyte_round_trip(rows):
    values = Ragged.of_rows([np.uint32(row) for row in rows], np.uint32)
    control, data = stream_vbyte.encode(values)
    decoded = stream_vbyte.decode(control.values, data.values, values.lengths)
    assert [row.tolist() for row in decoded] == rows


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tokenizer, plain_ids, tmp_path
):
    rows = make_edge_case_rows() + [(100 + n, generate_text(n, 40)) for n in range(60)]
    output_dir = tmp_path / "with space"
    write_token_files(
        table(spark, rows), str(output_dir), tokenizer, 70_000, shard_tokens=500
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter(
        (doc_id, *plain_ids(text), 70_000) for doc_id, text in rows
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids[:-2]) + [None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert len(list(output_dir.glob("*.svb"))) > 8


def test_frequent_token_ids_use_one_data_byte(spark, tokenizer, plain_ids, tmp_path):
    [large_token_id] = plain_ids(" gazed")
    write_token_files(
        table(spark, [(1, " gazed" * 4_000)]), str(tmp_path), tokenizer, 2
    )
    assert np.fromfile(tmp_path / "ranks.u32", "<u4")[:2].tolist() == [
        large_token_id,
        2,
    ]
    [shard] = tmp_path.glob("*.svb")
    assert 5_000 < shard.stat().st_size < 5_100


def test_empty_input_writes_empty_corpus(spark, tokenizer, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), tokenizer, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_existing_incomplete_and_corrupt_output(spark, tokenizer, tmp_path):
    docs = table(spark, [(1, "some text")])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs, str(tmp_path), tokenizer, 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer, 2)
    [shard] = tmp_path.glob("*.svb")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="wrong size"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_index_on_sample_corpus(spark, shop, plain_ids):
    expected, start = [], 0
    for doc in queries.read_corpus_table(spark, shop).orderBy("doc_id").collect():
        token_ids = np.array([*plain_ids(doc.text), 2], "<u4")
        expected.append((doc.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert queries.token_file_index(spark, shop).orderBy("doc_id").collect() == expected
