"""Tests for the label model, and for the quality scorer against held-out labels."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.scoring.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    apply_labelling_functions,
)
from ordermill.llm.scoring.quality import (
    LabelModel,
    score_quality,
    train_quality_classifier,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    to_ragged,
    table,
    words,
)


def junk(seed):
    """Generate one of three kinds of synthetic corrupted text, selected by ``seed``."""
    return [
        "### ".join(words(seed, 60)),
        "!! ".join(words(seed, 9) * 8).upper(),
        f"{words(seed, 1)[0]} " * 70,
    ][seed % 3]


@pytest.fixture(scope="module")
def classifier(session):
    rows = [(n, junk(n) if n % 5 == 0 else generate_text(n, 60)) for n in range(600)]
    return train_quality_classifier(table(session, rows + make_edge_case_rows()))


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.8, 0.55])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.6, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.8, GOOD, BAD)
    is_correct = rng.random((100_000, 5)) < np.where(
        true_labels == GOOD, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.3,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] == GOOD
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean()


def test_labelling_functions_overlap_on_corrupted_text_and_abstain_on_blank_text():
    clean_votes, blank_votes, *corrupted_votes = apply_labelling_functions(
        to_ragged([generate_text(1, 200), " ", junk(0), junk(1), junk(2)])
    )
    assert BAD not in clean_votes and set(blank_votes) == {ABSTAIN}
    assert all((votes == BAD).sum() >= 3 for votes in corrupted_votes)


def test_scores_unseen_documents_on_full_text(spark, classifier):
    bad_texts = [*map(junk, range(900, 930)), generate_text(1, 2_000) + junk(0) * 600]
    good_texts = [generate_text(n, 10 * (n - 899)) for n in range(900, 930)]
    scored_df = score_quality(
        table(spark, list(enumerate(bad_texts + good_texts))), classifier
    ).orderBy("doc_id")
    assert [row.kept for row in scored_df.collect()] == [False] * len(bad_texts) + [
        True
    ] * len(good_texts)


def test_handles_edge_case_rows(spark, classifier):
    scored_rows = score_quality(
        table(spark, make_edge_case_rows()), classifier
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {(None, 0, False), (2**62, 0, False), (7, 0, False)} <= set(scored_rows)


def test_handles_empty_scoring_and_training_input(spark, classifier):
    assert score_quality(table(spark, []), classifier).collect() == []
    untrained_classifier = train_quality_classifier(table(spark, []))
    assert score_quality(
        table(spark, [(1, "text")]), untrained_classifier
    ).collect() == [(1, 0.5, True)]


def test_quality_filter_accuracy_on_sample_corpus(spark, shop):
    labels_df = queries.read_corpus_table(spark, shop, "labels")
    scored_rows = (
        queries.document_quality(spark, shop).join(labels_df, "doc_id").collect()
    )
    assert mean(row.kept for row in scored_rows if row.quality == 1) > 0.99
    assert mean(row.kept for row in scored_rows if row.quality == 0) < 0.06
