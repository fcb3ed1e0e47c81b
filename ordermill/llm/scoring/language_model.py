"""Train a maximum-entropy language model on a full corpus and score documents with it.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). The corpus is split into
one shard per round. In each round, every task runs gradient steps over its own documents from the
same initial parameters, and the updates are averaged in a shuffle. Every training token is used
once. Feature hashing fixes the model's size, so it can be broadcast regardless of corpus size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.documents import keyed
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    get_shuffle_partitions,
    materialize_and_free_shuffle,
)
from ordermill.llm.scoring.maxent import FactoredSoftmax
from ordermill.llm.scoring.vocabulary import Vocabulary, build_vocabulary, hash_tokens

# Each task shuffles a full model, so it needs about this many tokens to justify the cost.
_TOKENS_PER_TASK = 1 << 22
_MODEL_BLOCKS = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its rare-word table is stored in the session's checkpoint directory."""

    vocabulary: Vocabulary
    softmax: FactoredSoftmax
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    bucket_bits: int = 17,
    n_rounds: int = 3,
    max_shortlist: int = 1 << 19,
) -> LanguageModel:
    """Train on every ``text``. A null or blank text contributes only the end token.

    The weights take ``68 * 2 ** bucket_bits`` bytes and are averaged ``n_rounds`` times. They
    depend slightly on the input partitioning. At most ``max_shortlist`` words are broadcast.
    """
    vocabulary = build_vocabulary(docs, max_shortlist)
    smoothed_counts = vocabulary.shortlist.counts + 1
    smoothed_counts[-1] += vocabulary.smoothed_total - smoothed_counts.sum()
    softmax = FactoredSoftmax(smoothed_counts / vocabulary.smoothed_total, bucket_bits)
    model = LanguageModel(vocabulary, softmax, softmax.untrained())

    n_tasks = math.ceil((vocabulary.n_tokens + 1) / n_rounds / _TOKENS_PER_TASK)
    n_tasks = min(n_tasks, get_shuffle_partitions(docs.sparkSession))
    for round_index in range(n_rounds):
        shard = docs.where(F.pmod(F.xxhash64("doc_id"), n_rounds) == round_index)
        update = _compute_mean_update(shard.select("text").coalesce(n_tasks), model)
        model = LanguageModel(vocabulary, softmax, model.parameters + update)
    return model


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    blank text has only the end token. Known tokens are those seen in training; all others map to a
    single unknown word. ``score`` is the text's log10 probability under the model, and
    ``base_score`` is the same under a unigram model with add-one smoothing. A model trained on no
    data scores 0. Rows with null or duplicate ids are scored like any other.
    """
    vocabulary = model.vocabulary
    model_bc = docs.sparkSession.sparkContext.broadcast(_get_in_memory_state(model))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shortlist, softmax, parameters = model_bc.value
        log_counts = np.log10(shortlist.counts + 1)
        for batch, texts in iter_chunks(batches):
            tokens = hash_tokens(texts)
            word_ids = shortlist.entries(tokens.values)
            unlisted = tokens.keep(word_ids == shortlist.other)
            yield {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_listed": tokens.lengths - unlisted.lengths,
                "listed": tokens.sums(log_counts.take(word_ids)),
                "gain": tokens.sums(softmax.log10_gains(parameters, tokens, word_ids)),
                "unlisted": [row.view(np.int64) for row in unlisted],
            }

    schema = (
        "key long, doc_id long, n_tokens long, n_listed long, listed double, gain double,"
        " unlisted array<long>"
    )
    keyed_docs = keyed(docs).select("key", "row.doc_id", "row.text")
    scored = materialize_and_free_shuffle(
        map_partitions(keyed_docs, score_partition, schema), "likelihoods"
    )
    # Cast to decimal so the sum does not depend on row order.
    log_count = F.log10(F.col("count") + 1).cast("decimal(16, 13)")
    rare_totals = (
        scored.select("key", F.explode("unlisted").alias("word"))
        .join(vocabulary.rare.select("word", log_count.alias("rare")), "word")
        .groupBy("key")
        .agg(F.count("*").alias("n_rare"), F.sum("rare").cast("double").alias("rare"))
    )
    normaliser = F.col("n_tokens") * math.log10(vocabulary.smoothed_total)
    base_score = F.col("listed") + F.zeroifnull("rare") - normaliser
    return scored.join(rare_totals, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _get_in_memory_state(model: LanguageModel) -> tuple:
    return model.vocabulary.shortlist, model.softmax, model.parameters


def _compute_mean_update(shard: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the mean of the per-task parameter updates, weighted by each task's token count."""
    model_bc = shard.sparkSession.sparkContext.broadcast(_get_in_memory_state(model))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shortlist, softmax, initial = model_bc.value
        parameters, n_tokens = initial.copy(), 0
        for _, texts in iter_chunks(batches):
            tokens = hash_tokens(texts)
            softmax.learn(parameters, tokens, shortlist.entries(tokens.values))
            n_tokens += len(tokens.values)
        if n_tokens:
            blocks = [
                part.tobytes()
                for part in np.array_split(parameters - initial, _MODEL_BLOCKS)
            ]
            yield {
                "block": range(len(blocks)),
                "tokens": [n_tokens] * len(blocks),
                "change": blocks,
            }

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(float)
        token_counts = defaultdict(int)
        for batch in batches:
            for block, n_tokens, update in zip(*batch.to_pydict().values()):
                sums[block] += n_tokens * np.frombuffer(update, np.float32).astype(
                    np.float64
                )
                token_counts[block] += n_tokens
        means = [
            np.float32(sums[block] / token_counts[block]).tobytes() for block in sums
        ]
        yield {"block": list(sums), "change": means}

    updates = map_partitions(
        shard, train_partition, "block int, tokens long, change binary"
    )
    means = map_partitions(
        updates.repartition("block"), average_updates, "block int, change binary"
    )
    buffer = b"".join(update for _, update in sorted(means.collect()))
    model_bc.destroy()
    return (
        np.frombuffer(buffer, np.float32) if buffer else np.zeros_like(model.parameters)
    )
