"""Tests for benchmark decontamination, checked against a brute-force reference."""

from __future__ import annotations

import random
import string
from collections import Counter

import pytest

from ordermill.llm import queries
from ordermill.llm.dedup.containment import choose_band_rows
from ordermill.llm.dedup.decontamination import (
    ContainmentRule,
    find_leaks,
    remove_leaks,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    reference_shingles,
    plain_words,
    generate_text,
    table,
    words,
)

_PUNCTUATION_TO_SPACES = str.maketrans(
    string.punctuation, " " * len(string.punctuation)
)


def brute_force_contamination(rows, items, percent=80):
    def get_shingles(text, width=5):
        return reference_shingles(
            plain_words((text or "").translate(_PUNCTUATION_TO_SPACES)), width
        )

    item_shingles = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := get_shingles(text))
    ]
    results = Counter()
    for doc_id, text in rows:
        doc_shingles = (
            get_shingles(text) | get_shingles(text, 4) | get_shingles(text, 3)
        )
        leaks = frozenset(
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if 100 * len(shingles & doc_shingles) >= percent * len(shingles)
        )
        results[doc_id, leaks] += 1
    return results


def search(spark, rows, items, rule=ContainmentRule()):
    benchmark_df = table(spark, items).withColumnRenamed("doc_id", "item_id")
    results = find_leaks(table(spark, rows), benchmark_df, rule).collect()
    return Counter((row.doc_id, frozenset(map(tuple, row.leaks))) for row in results)


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(percent=50, block_bytes=12_000)]
)
def test_detects_full_partial_and_reformatted_items_of_varying_length(spark, rule):
    rng = random.Random(5)
    items = [
        (n, " ".join(words(n, rng.choice([6, 14, 24, 60, 300])))) for n in range(40)
    ]
    rows = [(0, " ".join(text for _, text in items))]
    for doc_id in range(1, 150):
        item_words = rng.choice(items)[1].split()
        item_words = item_words[: round(len(item_words) * rng.uniform(0.4, 1.2))]
        passage = rng.choice([" ", ", ", "\n"]).join(item_words).title()
        rows.append(
            (
                doc_id,
                f"{generate_text(900 + doc_id, rng.choice([0, 50, 5_000]))} ({passage})",
            )
        )
    expected = brute_force_contamination(rows, items, rule.percent)
    assert 40 < sum(bool(leaks) for _, leaks in expected) < 140
    assert search(spark, rows, items, rule) == expected


def test_items_shorter_than_a_shingle_match_as_whole_phrases(spark):
    items = [
        (2, "red fox"),
        (3, "the red fox"),
        (4, "Who saw the fox?"),
        (9, generate_text(9, 9)),
    ]
    rows = [
        (1, f"{generate_text(1, 4_000)} The red fox, {generate_text(9, 9)}"),
        (2, f"who saw the fox {generate_text(2, 50)}"),
        (3, "who saw the grey fox, or a red fox"),
        (4, "Red fox!"),
    ]

    def get_leaked_item_ids(rule):
        results = search(spark, rows, items, rule)
        return {
            doc_id: sorted(item_id for item_id, _ in leaks) for doc_id, leaks in results
        }

    assert get_leaked_item_ids(ContainmentRule()) == {1: [3, 9], 2: [4], 3: [], 4: [2]}
    assert get_leaked_item_ids(ContainmentRule(phrase_words=1)) == {
        1: [2, 3, 9],
        2: [4],
        3: [2],
        4: [2],
    }


def test_lower_jaccard_bound_uses_fewer_rows_per_band():
    assert [choose_band_rows(jaccard) for jaccard in (1.0, 0.6, 0.2, 0.1)] == [
        4,
        2,
        1,
        None,
    ]


def test_handles_edge_case_rows_and_items(spark):
    suffix = " ".join(words(4, 60_000)[-9:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, generate_text(1, 20)),
        (2, None),
        (3, "?"),
        (4, "1234"),
    ]
    expected = brute_force_contamination(make_edge_case_rows(), items)
    assert sorted(doc_id for doc_id, leaks in expected.elements() if leaks) == [
        5,
        5,
        8,
        10,
    ]
    assert search(spark, make_edge_case_rows(), items) == expected


def test_handles_empty_input(spark):
    assert search(spark, [], [(1, generate_text(1, 20))]) == Counter()
    assert search(spark, [(1, generate_text(1, 20))], []) == Counter([(1, frozenset())])


def test_sample_corpus_matches_brute_force(spark, shop):
    docs_df = queries.read_corpus_table(spark, shop)
    benchmark_df = queries.read_corpus_table(spark, shop, "benchmark")
    expected = brute_force_contamination(
        docs_df.select("doc_id", "text").collect(), benchmark_df.collect()
    )
    expected = {
        doc_id: sorted(item_id for item_id, _ in leaks) for doc_id, leaks in expected
    }
    report = queries.benchmark_leaks(spark, shop).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected
    clean_ids = {row.doc_id for row in report if not row.contaminated}
    assert len(clean_ids) < len(report)
    clean_rows = set(remove_leaks(docs_df, benchmark_df).collect())
    assert clean_rows == {doc for doc in docs_df.collect() if doc.doc_id in clean_ids}
