"""Language identification with averaged subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): a text is
represented by the mean embedding of its hashed byte n-grams, and a linear softmax predicts the
language. Part of the sample is held out for temperature scaling, so a score can be read as the
probability that the prediction is correct. Texts that score too low are rejected. Unseen n-grams
have zero embeddings, so text in an unknown script scores low, as does an even mix of languages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import (
    SPACE,
    buckets,
    sliding_uint64,
    make_translation_table,
    translate,
)
from ordermill.llm.core.numerics import log_softmax
from ordermill.llm.core.ragged import Ragged, concat_ranges
from ordermill.llm.core.tasks import Columns, make_text_udf
from ordermill.llm.scoring.samples import draw_sample, mean_weights

UNDETERMINED = "und"

_NGRAM_LENGTHS = (2, 3, 5)
_BUCKET_BITS = 18
_BLOCK_BYTES = 1 << 21
_SAMPLES_PER_FAMILY = 128
_BATCH_ROWS = 16
_LEARNING_RATE = 0.5
_CALIBRATION_FRACTION = 0.2
_LETTERS_ONLY_TABLE = make_translation_table(
    string.whitespace + string.punctuation + string.digits
)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model. ``embeddings`` has a row per bucket and ``output`` a column per language."""

    languages: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray


def train_language_classifier(
    docs: DataFrame, max_rows: int = 16_000, embedding_dim: int = 16, steps: int = 2_500
) -> LanguageClassifier:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The model is fitted to a stratified sample of at most ``max_rows`` distinct texts, with an equal
    quota per language. If there are more than ``max_rows`` languages, the rarest are dropped.
    """
    labelled = docs.select("text", F.col("lang").alias("label")).dropna(subset="label")
    counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_rows)
    )
    rates = F.map_from_arrays(
        F.lit([label for label, _ in counts]).cast("array<string>"),
        F.lit([max_rows / len(counts) / count for _, count in counts]).cast(
            "array<double>"
        ),
    )
    labelled = labelled.where(_has_letter())
    sample = draw_sample(
        labelled, _hash_subwords, rates[F.col("label")], max_rows, _SAMPLES_PER_FAMILY
    )
    languages, first_rows, targets = np.unique(
        sample.labels, return_index=True, return_inverse=True
    )
    if not len(languages):
        return LanguageClassifier(
            languages, np.zeros((0, embedding_dim)), np.zeros((embedding_dim, 0))
        )

    held_out = np.random.default_rng(0).random(len(targets)) < _CALIBRATION_FRACTION
    held_out[first_rows] = False
    embeddings, output_weights = _fit_sgd(
        sample.features[~held_out], targets[~held_out], embedding_dim, steps
    )
    if held_out.any():
        means = [
            embeddings[row.ravel()].mean(axis=0) for row in sample.features[held_out]
        ]
        output_weights /= _fit_temperature(
            np.array(means) @ output_weights, targets[held_out]
        )
    return LanguageClassifier(languages, embeddings, output_weights)


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row.

    Predictions use the full text and nothing else, so ids may be null or duplicated. ``lang_pred``
    is the most probable trained language, with ties broken by name. Rows scoring below
    ``min_score`` are rejected. A text that is null or has no letters is labelled ``und``, scores 0
    and is rejected. A classifier trained on no data labels every text ``und``, but rejects only
    those that are null or have no letters.
    """
    prediction = _predict_language(docs.sparkSession, classifier, min_score)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def remove_rejected(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.6
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns."""
    return docs.where(
        ~_predict_language(docs.sparkSession, classifier, min_score)["rejected"]
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _predict_language(
    spark: SparkSession, classifier: LanguageClassifier, min_score: float
) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        (~_has_letter()).alias("rejected"),
    )
    languages = classifier.languages
    if not len(languages):
        return undetermined
    # The output layer's rank is at most the number of languages, so project onto its column space.
    basis, output_weights = np.linalg.qr(classifier.output)
    embeddings_bc = spark.sparkContext.broadcast(basis.T @ classifier.embeddings.T)

    def predict(texts: Ragged) -> Columns:
        probs = np.exp(
            log_softmax(_mean_embeddings(texts, embeddings_bc.value) @ output_weights)
        )
        best = probs.argmax(axis=1)
        score = probs.max(axis=1)
        return {
            "lang_pred": languages[best],
            "score": score,
            "rejected": score < min_score,
        }

    predict_udf = make_text_udf(
        spark, predict, "lang_pred string, score double, rejected boolean"
    )
    return F.when(_has_letter(), predict_udf("text")).otherwise(undetermined)


def _mean_embeddings(texts: Ragged, embeddings: np.ndarray) -> np.ndarray:
    """Return the mean subword embedding of each text.

    Input is processed in blocks because n-grams take many times the memory of the text itself.
    """
    sums = np.zeros((len(embeddings), len(texts)))
    counts = np.zeros(len(texts))
    for start in range(0, len(texts.values), _BLOCK_BYTES):
        block = texts.values[start : start + _BLOCK_BYTES]
        subwords = _hash_subwords(
            Ragged(block, (texts.offsets - start).clip(0, len(block)))
        )
        counts += subwords[0].lengths
        sums += subwords[0].lengths * [
            mean_weights(weights, subwords) for weights in embeddings
        ]
    return (sums / np.maximum(counts, 1)).T


def _hash_subwords(texts: Ragged) -> list[Ragged]:
    """Join each text's words with single spaces and return hash buckets for each n-gram length."""
    letters = translate(texts, _LETTERS_ONLY_TABLE)
    prefixed = np.insert(letters.values, letters.starts, SPACE)
    prefixed = Ragged.of_lengths(prefixed, letters.lengths + 1)
    in_word = prefixed.values != SPACE
    words = prefixed.keep(in_word | np.append(in_word[1:], False))

    pad_width = max(_NGRAM_LENGTHS) - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), SPACE)
    windows = sliding_uint64(padded)[
        concat_ranges(words.starts + pad_width * np.arange(len(words)), words.lengths)
    ]
    ngrams = (windows & (1 << 8 * length) - 1 for length in _NGRAM_LENGTHS)
    return [words.with_values(buckets(ngram, _BUCKET_BITS)) for ngram in ngrams]


def _fit_sgd(
    features: np.ndarray, targets: np.ndarray, embedding_dim: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model with SGD. Some steps sample few n-grams so it also handles short texts."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, embedding_dim), np.float32)
    output_weights = rng.standard_normal((embedding_dim, targets.max() + 1), np.float32)
    for step in range(steps):
        rows = rng.integers(len(targets), size=_BATCH_ROWS)
        ngram_indices = rng.integers(_SAMPLES_PER_FAMILY, size=4 << step % 4)
        ngrams = features[rows][:, :, ngram_indices].reshape(_BATCH_ROWS, -1)
        means = embeddings.take(ngrams, axis=0).mean(axis=1)

        errors = -np.exp(log_softmax(means @ output_weights))
        errors[np.arange(_BATCH_ROWS), targets[rows]] += 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        updates = np.repeat(
            errors @ output_weights.T / ngrams.shape[1], ngrams.shape[1], axis=0
        )
        flat_indices = ngrams.reshape(-1, 1) * embedding_dim + np.arange(embedding_dim)
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        output_weights += means.T @ errors / _BATCH_ROWS
    return embeddings, output_weights


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the maximum-likelihood temperature by grid search.

    As in Platt scaling, targets are smoothed with one pseudo-error so that a perfectly classified
    sample does not make the model overconfident.
    """
    smoothing = 1 / (len(targets) + 2)
    soft_targets = np.full(logits.shape, smoothing / logits.shape[1])
    soft_targets[np.arange(len(targets)), targets] += 1 - smoothing
    return max(
        np.geomspace(0.03, 30, 121),
        key=lambda t: (soft_targets * log_softmax(logits / t)).sum(),
    )
