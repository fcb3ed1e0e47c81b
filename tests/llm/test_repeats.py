"""Tests for exact substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.dedup.anchors import iter_anchor_runs
from ordermill.llm.dedup.repeats import RepeatConfig, find_repeats, remove_repeats
from ordermill.llm.dedup.suffix_array import longest_previous_factors
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_edge_case_rows,
    generate_text,
    to_ragged,
    table,
)


def brute_force_repeats(texts, window_size, keep_first):
    """Return the duplicate byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + window_size] for n in range(len(data) - window_size + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    results = []
    for data, doc_windows in zip(encoded_texts, windows):
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(doc_windows):
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((tuple((run[0], run[-1] + 1) for run in runs), remaining_bytes))
    return results


def make_overlapping_texts():
    """Build texts in rough thirds: exact duplicates, a shared passage, and periodic or near-duplicate."""
    rng = random.Random(7)
    texts = [generate_text(1, 30)] * 30 + [
        f"{generate_text(n, 8)}{generate_text(2, 14)}{generate_text(-n, 8)}"
        for n in range(30)
    ]
    texts += [
        "ab" * 900,
        "x" * 40,
        "y" * 41,
        "é" * 50,
        generate_text(3, 9) * 3,
        generate_text(1, 30)[:39],
    ]
    texts += ["".join(rng.choices("a\0", [12, 1], k=150)) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6), st.integers(1, 6))
def test_longest_previous_factors(text, max_length, min_length):
    suffixes = [
        text[offset : offset + max_length]
        for offset in range(len(text) - max_length + 1)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    lengths, sources = longest_previous_factors(
        data, np.arange(len(suffixes)), max_length, min_length
    )
    for offset, suffix in enumerate(suffixes):
        lcp_lengths = [
            len(os.path.commonprefix([suffix, previous]))
            for previous in suffixes[:offset]
        ]
        assert lengths[offset] == max(
            (length for length in lcp_lengths if length >= min_length), default=0
        )
        assert not lengths[offset] or lcp_lengths[sources[offset]] == lengths[offset]


@given(
    st.lists(st.text("ab", max_size=70), max_size=5),
    st.integers(1, 24),
    st.floats(0, 0.99),
)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window_size, slack_ratio
):
    encoded_texts = to_ragged(texts)
    anchor_by_window = {}
    covered_positions = []
    for runs in iter_anchor_runs(
        encoded_texts, window_size, int(slack_ratio * window_size)
    ):
        for row, position, count, anchor, may_repeat in zip(*runs):
            starts = range(
                position - encoded_texts.offsets[row],
                position - encoded_texts.offsets[row] + count,
            )
            windows = [texts[row][offset : offset + window_size] for offset in starts]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert may_repeat or len(set(windows)) == count
            covered_positions += [(row, offset) for offset in starts]
    window_counts = [len(text) - window_size + 1 for text in texts]
    assert covered_positions == [
        (row, offset)
        for row, count in enumerate(window_counts)
        for offset in range(count)
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("anchor_windows", [1 << 18, 20])
def test_matches_brute_force_regardless_of_anchor_partitioning(
    spark, keep_first, anchor_windows
):
    texts = make_overlapping_texts()
    docs = table(spark, list(enumerate(texts)))
    actual = (
        find_repeats(docs, RepeatConfig(40, keep_first, anchor_windows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(tuple(row.spans), row.kept) for row in actual] == brute_force_repeats(
        texts, 40, keep_first
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (12, generate_text(9, 40_000) + generate_text(4, 60_000)),
    ]
    expected = brute_force_repeats([text for _, text in rows], 200, keep_first=True)
    actual = find_repeats(table(spark, rows)).collect()
    assert Counter((*row[:2], tuple(row.spans), row.kept) for row in actual) == Counter(
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, expected)
    )


def test_removal_preserves_columns_first_occurrences_and_utf8_boundaries(spark):
    passage = generate_text(1, 60)
    rows = [
        (1, f"{passage}é one"),
        (2, f"two {passage}è"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = table(spark, rows)
    deduplicated_df = remove_repeats(docs).orderBy("doc_id")
    assert deduplicated_df.columns == docs.columns
    expected = [rows[0], (2, "two è"), (4, None), (5, "")]
    assert deduplicated_df.collect() == [(*row, *CLASHING_NAMES) for row in expected]


def test_handles_empty_input(spark):
    assert find_repeats(table(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, shop):
    docs = queries.read_corpus_table(spark, shop).orderBy("doc_id").collect()
    expected = []
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force_repeats([doc.text for doc in docs], 200, False)
    ):
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc.doc_id, n_bytes, n_bytes - len(remaining_bytes), len(spans), digest)
        )
    assert (
        queries.repeated_passages(spark, shop).orderBy("doc_id").collect() == expected
    )
