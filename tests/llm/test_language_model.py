"""Tests for exact unigram scores and for the maximum-entropy model on held-out texts."""

from __future__ import annotations

import heapq
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.scoring.language_model import score_likelihood, train_language_model
from ordermill.llm.scoring.maxent import CLASS_SIZE, build_frequency_classes
from ordermill.llm.scoring.vocabulary import hash_tokens
from tests.llm.corpora import make_edge_case_rows, plain_words, to_ragged, table


def reference_tokens(text):
    return [*plain_words(text), None]


def build_unigram_scorer(texts):
    counts = Counter(token for text in texts for token in reference_tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in reference_tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score, rel=1e-10),
        )

    return score, counts.total()


def generate_long_range_text(seed, gap):
    """Generate ten phrases whose first and last words share a number, with ``gap`` words between."""
    rng = random.Random(seed)
    phrases = (
        [
            f"a{(n := rng.randrange(8))}",
            *(f"m{rng.randrange(400)}" for _ in range(gap)),
            f"z{n}",
        ]
        for _ in range(10)
    )
    return " ".join(word for phrase in phrases for word in phrase)


@pytest.mark.parametrize("max_shortlist", [0, 50, 1 << 19])
def test_edge_case_counts_are_exact_for_any_broadcast_size(spark, max_shortlist):
    train_rows = make_edge_case_rows()
    rows = [*train_rows, (20, "KAMI kami Naïve unseen NAÏVE")]
    model = train_language_model(table(spark, train_rows), max_shortlist=max_shortlist)
    assert model.vocabulary.shortlist.other <= max_shortlist
    score, total_tokens = build_unigram_scorer(text for _, text in train_rows)
    assert model.vocabulary.n_tokens == total_tokens

    scored_rows = score_likelihood(table(spark, rows), model).collect()
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    unmatched = [row[:4] for row in scored_rows]
    for doc_id, text in rows:
        unmatched.remove((doc_id, *score(text)))
    assert not unmatched


@pytest.mark.parametrize("gap", [0, 1])
def test_model_learns_bigrams_and_skip_grams(spark, gap):
    model = train_language_model(
        table(spark, [(n, generate_long_range_text(n, gap)) for n in range(3_000)])
    )
    unseen = generate_long_range_text(10**6, gap)
    swapped = unseen.translate(str.maketrans("az", "za"))
    mismatched = " ".join(
        f"z{(int(w[1]) + 1) % 8}" if w[0] == "z" else w for w in unseen.split()
    )
    docs_df = table(spark, list(enumerate([unseen, mismatched, swapped])))
    unseen_row, mismatched_row, swapped_row = (
        score_likelihood(docs_df, model).orderBy("doc_id").collect()
    )
    assert unseen_row.score > unseen_row.base_score + 10
    assert unseen_row.score > max(mismatched_row.score, swapped_row.score) + 5


def test_predicts_individual_words_in_large_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(f"a{n} z{n}" for n in rng.choices(range(2_000), k=100)))
        for doc_id in range(900)
    ]
    model = train_language_model(table(spark, rows))
    for target in (3, 700, 1_999):
        tokens = hash_tokens(to_ragged(f"a{target} z{n}" for n in range(2_000)))
        entries = model.vocabulary.shortlist.entries(tokens.values)
        gains = model.softmax.log10_gains(model.parameters, tokens, entries)[
            tokens.starts + 1
        ]
        assert gains[target] > np.delete(gains, target).max()


@given(
    st.lists(st.integers(1, 3) | st.integers(1, 10**6), min_size=1), st.integers(1, 30)
)
def test_frequency_class_softmax_cost_matches_huffman_code(counts, repeats):
    members, masses = build_frequency_classes(np.array(counts * repeats))
    assert sorted(members.ravel()) == list(range(len(masses) - 1))
    assert masses[-1] == sum(counts) * repeats

    heap = sorted(masses[: -len(members)])
    huffman_cost = 0
    while len(heap) > 1:
        heapq.heappush(
            heap, merged_mass := sum(heapq.heappop(heap) for _ in range(CLASS_SIZE))
        )
        huffman_cost += merged_mass
    assert masses[-len(members) :].sum() == huffman_cost


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_long_range_text(n % 300, 1) for n in range(600)]
    model = train_language_model(table(spark, list(enumerate(texts))))
    shortlist = model.vocabulary.shortlist
    next_words = [*{word for text in texts for word in text.split()}, "unknown", ""]
    assert len(next_words) > 256
    for context in ("a1 m7", "never seen"):
        tokens = hash_tokens(to_ragged(f"{context} {word}" for word in next_words))
        entries = shortlist.entries(tokens.values)
        unigram_probs = (
            shortlist.counts[entries] + 1
        ) / model.vocabulary.smoothed_total
        probs = unigram_probs * 10 ** model.softmax.log10_gains(
            model.parameters, tokens, entries
        )
        assert probs[tokens.starts + 2].sum() == pytest.approx(1, abs=1e-5)


def test_handles_empty_input(spark):
    untrained = train_language_model(table(spark, []))
    assert score_likelihood(table(spark, []), untrained).collect() == []
    assert score_likelihood(table(spark, [(1, "a b")]), untrained).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_sample_corpus_likelihoods(spark, shop):
    texts = dict(
        queries.read_corpus_table(spark, shop).select("doc_id", "text").collect()
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    score, total_tokens = build_unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    scored_rows = queries.document_likelihoods(spark, shop).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            total_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == score(texts[row.doc_id])
    beats_baseline = [row.score > row.base_score for row in scored_rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
