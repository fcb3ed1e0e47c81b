"""Tests for language identification on held-out texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.scoring.language_id import (
    identify_languages,
    remove_rejected,
    train_language_classifier,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

LANGUAGES = list(SYLLABLES)


def make_labelled_df(spark, wrong_share=0.0):
    rng = random.Random(0)
    rows = [(None, "ka"), ("123", "xx"), (generate_text(0, 30), None)]
    for i in range(3_000):
        language = LANGUAGES[i % 3]
        label_offset = rng.randint(1, 2) if rng.random() < wrong_share else 0
        label = LANGUAGES[i % 3 - label_offset]
        rows.append((generate_text(i, rng.randint(3, 60), language), label))
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def classifier(session):
    return train_language_classifier(make_labelled_df(session))


def predict(spark, classifier, texts):
    docs_df = table(spark, list(enumerate(texts)))
    return identify_languages(docs_df, classifier).orderBy("doc_id").collect()


def test_classifies_and_accepts_short_unseen_texts(spark, classifier):
    predictions = predict(
        spark,
        classifier,
        [generate_text(9_000 + n, 4, LANGUAGES[n % 3]) for n in range(90)],
    )
    assert [row.lang_pred for row in predictions] == LANGUAGES * 30
    assert not any(row.rejected for row in predictions)


def test_rejects_unknown_scripts(spark, classifier):
    predictions = predict(
        spark,
        classifier,
        ["Съешь ещё этих мягких булок " * 9, "日本語のテキストです" * 9],
    )
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in predictions)


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, classifier):
    text = generate_text(1, 3_000, "br") * 90 + generate_text(2, 20_000, "zé") * 45
    [baseline] = predict(spark, classifier, ["kami"])
    first, second, *_ = predict(spark, classifier, ["kami", text, *["gnaorm"] * 9])
    assert second.lang_pred == "zé"
    assert first.score == pytest.approx(baseline.score)


def test_scores_are_calibrated_under_label_noise(spark):
    noisy_model = train_language_classifier(make_labelled_df(spark, wrong_share=0.25))
    predictions = predict(
        spark,
        noisy_model,
        [generate_text(9_000 + n, 30, LANGUAGES[n % 3]) for n in range(90)],
    )
    assert mean(row.score for row in predictions) == pytest.approx(0.75, abs=0.06)


def test_model_is_independent_of_partitioning(spark, classifier):
    retrained = train_language_classifier(make_labelled_df(spark).repartition(5))
    assert np.array_equal(retrained.embeddings, classifier.embeddings)


def test_handles_edge_case_rows(spark, classifier):
    docs_df = table(spark, make_edge_case_rows())
    predictions = identify_languages(docs_df, classifier).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = Counter(tuple(row) for row in predictions if row.lang_pred == "und")
    assert undetermined == Counter(
        (n, "und", 0, True) for n in (None, -(2**62), 2**62, 7, 8)
    )
    accepted_df = remove_rejected(docs_df, classifier)
    assert accepted_df.columns == docs_df.columns
    assert accepted_df.count() == sum(not row.rejected for row in predictions)


def test_handles_empty_input(spark, classifier):
    assert predict(spark, classifier, []) == []
    untrained = train_language_classifier(make_labelled_df(spark).limit(0))
    assert predict(spark, untrained, ["word", "1"]) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, shop):
    labels = dict(
        queries.read_corpus_table(spark, shop).select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.99
    )
    assert mean(row.rejected for row in predictions) < 0.005
