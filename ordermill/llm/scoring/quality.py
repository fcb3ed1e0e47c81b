"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates each
function's accuracy from their agreement (Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm", 1979), which turns a document's votes into the
probability that it is good. These soft labels train a linear scorer on hashed features, which also
covers texts on which the functions abstain (Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import (
    buckets,
    make_translation_table,
    mix64,
    hash_shingles,
    hash_words,
)
from ordermill.llm.core.numerics import sigmoid
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import Columns, make_text_udf
from ordermill.llm.scoring.labellers import (
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    to_character_classes,
    apply_labelling_functions,
)
from ordermill.llm.scoring.samples import TrainingSample, draw_sample, mean_weights

_BUCKET_BITS = 18
_SAMPLES_PER_FAMILY = 64
_BATCH_ROWS = 128
_LEARNING_RATE = 2.0
_CASE_PRESERVING_TABLE = make_translation_table(" ", lower_case=False)

# Accuracy prior: each labelling function starts with seven correct votes out of ten. Accuracy
# must be better than chance, or the good and bad labels could be swapped.
_IMAGINED_VOTES, _ASSUMED_ACCURACY = 10, 0.7
_ACCURACY_RANGE = 0.5, 0.999
_MAX_EM_STEPS, _EM_TOLERANCE = 1_000, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labelling function's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM, given the distinct vote patterns and their counts."""

        def estimate_accuracy(weights: np.ndarray, true_label: int) -> np.ndarray:
            correct = (
                weights @ (patterns == true_label) + _IMAGINED_VOTES * _ASSUMED_ACCURACY
            )
            total = weights @ (patterns != 0) + _IMAGINED_VOTES
            return np.clip(correct / total, *_ACCURACY_RANGE)

        prior_accuracy = np.full(patterns.shape[1], _ASSUMED_ACCURACY)
        p_good = cls(0.5, prior_accuracy, prior_accuracy).posterior(patterns)
        for _ in range(_MAX_EM_STEPS):
            model = cls(
                (counts @ p_good + 1) / (counts.sum() + 2),
                estimate_accuracy(counts * p_good, GOOD),
                estimate_accuracy(counts * (1 - p_good), BAD),
            )
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < _EM_TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + (votes == GOOD) @ good_log_ratio + (votes == BAD) @ bad_log_ratio
        )


@dataclass(frozen=True)
class QualityClassifier:
    """The label model and the linear scorer trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray


def train_quality_classifier(
    docs: DataFrame, max_rows: int = 20_000, steps: int = 600
) -> QualityClassifier:
    """Train a quality classifier using only the ``text`` column.

    The label model is fitted to the votes on all documents, aggregated by pattern; there are at
    most ``3 ** len(LABELLING_FUNCTIONS)`` patterns. The scorer is fitted to at most ``max_rows``
    distinct texts.
    """
    spark = docs.sparkSession
    vote_udf = make_text_udf(
        spark,
        lambda texts: {"cast": list(apply_labelling_functions(texts))},
        "cast array<tinyint>",
    )
    pattern_counts = docs.groupBy(vote_udf("text")["cast"]).count().collect()
    patterns = np.array([votes for votes, _ in sorted(pattern_counts)]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count in sorted(pattern_counts)])
    model = LabelModel.fit(patterns, counts)

    label_udf = make_text_udf(
        spark,
        lambda texts: {"p": model.posterior(apply_labelling_functions(texts))},
        "p double",
    )
    labelled = docs.select("text", label_udf("text")["p"].alias("label"))
    rate = F.lit(max_rows / max(int(counts.sum()), 1))
    sample = draw_sample(
        labelled, _extract_features, rate, max_rows, _SAMPLES_PER_FAMILY
    )
    return QualityClassifier(model, _fit_scorer(sample, steps))


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of good prose) and ``kept`` for each input row.

    Scores use the full text and nothing else, so ids may be null or duplicated. A null or blank
    text scores 0. A classifier trained on no data gives all other texts 0.5.
    """
    weights_bc = docs.sparkSession.sparkContext.broadcast(classifier.weights)

    def score_texts(texts: Ragged) -> Columns:
        families = _extract_features(texts)
        scores = sigmoid(mean_weights(weights_bc.value, families)) * (
            families[0].lengths > 0
        )
        return {"score": scores, "kept": scores >= min_score}

    score_udf = make_text_udf(
        docs.sparkSession, score_texts, "score double, kept boolean"
    )
    return docs.select("doc_id", score_udf("text").alias("scored")).select(
        "doc_id", "scored.*"
    )


def _extract_features(texts: Ragged) -> list[Ragged]:
    """Extract hashed words, word shapes, shape bigrams, and word and trigram repetition flags."""
    words = hash_words(texts)
    shapes = hash_words(_to_word_shapes(texts), _CASE_PRESERVING_TABLE)
    families = [
        words,
        shapes,
        hash_shingles(shapes, 2),
        _flag_repetitions(words),
        _flag_repetitions(hash_shingles(words, 3)),
    ]
    return [
        family.with_values(buckets(mix64(family.values, seed), _BUCKET_BITS))
        for seed, family in enumerate(families)
    ]


def _to_word_shapes(texts: Ragged) -> Ragged:
    """Map to character classes and truncate runs to two: ``Hello!!!`` becomes ``Aaa..``."""
    classes = to_character_classes(texts)
    is_repeat = _equals_previous(classes)
    return classes.keep(~(is_repeat & np.roll(is_repeat, 1)))


def _flag_repetitions(rows: Ragged) -> Ragged:
    sorted_rows = Ragged.of_rows([np.sort(row) for row in rows], np.uint64)
    return rows.with_values(_equals_previous(sorted_rows).astype(np.uint64))


def _equals_previous(rows: Ragged) -> np.ndarray:
    equal = np.append(rows.values == np.roll(rows.values, 1), False)
    equal[rows.offsets] = False
    return equal[:-1]


def _fit_scorer(sample: TrainingSample, steps: int) -> np.ndarray:
    """Fit logistic regression to the soft labels with AdaGrad."""
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << _BUCKET_BITS)
    sum_sq_gradients = np.full(1 << _BUCKET_BITS, 1e-3)
    for _ in range(steps if len(sample.labels) else 0):
        rows = rng.integers(len(sample.labels), size=_BATCH_ROWS)
        features = sample.features[rows].reshape(_BATCH_ROWS, -1)
        errors = sample.labels[rows] - sigmoid(weights.take(features).mean(axis=1))
        feature_gradients = np.repeat(errors / features.shape[1], features.shape[1])
        gradient = np.bincount(features.ravel(), feature_gradients, len(weights))
        sum_sq_gradients += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(sum_sq_gradients)
    return weights.astype(np.float32)
