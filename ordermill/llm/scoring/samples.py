"""Training samples of bounded size for models that average the features of a text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import mix64
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import Columns, iter_chunks, map_partitions

# Maps texts to feature families, each with one row of bucket indices per text.
Featuriser = Callable[[Ragged], list[Ragged]]

_SAMPLING_BUCKETS = 1 << 52


class TrainingSample(NamedTuple):
    """Labels, and features of shape (rows, families, samples). The rows are in random order."""

    labels: np.ndarray
    features: np.ndarray


def draw_sample(
    labelled: DataFrame,
    featurise: Featuriser,
    rate: Column,
    max_rows: int,
    samples_per_family: int,
) -> TrainingSample:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) rows with probability ``rate`` each.

    Each text is represented by ``samples_per_family`` features per family, drawn at random from the
    full text so that their mean estimates the text's mean. The sample size is therefore independent
    of text length, and the result is independent of partitioning. Texts without features are
    dropped.
    """

    def sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_chunks(batches):
            families = featurise(texts)
            rows = np.flatnonzero(
                np.all([family.lengths for family in families], axis=0)
            )
            seeds = batch["lot"].to_numpy()[rows, None].view(np.uint64)
            random_ints = (
                mix64(mix64(seeds) + np.arange(samples_per_family, dtype=np.uint64))
                >> 1
            ).view(np.int64)
            sampled = [
                family.values[
                    family.starts[rows, None] + random_ints % family.lengths[rows, None]
                ]
                for family in families
            ]
            yield {
                "lot": batch["lot"].take(rows),
                "label": batch["label"].take(rows),
                "features": [
                    row.tobytes() for row in np.stack(sampled, axis=1).astype(np.int32)
                ],
            }

    sampling_key = (
        F.pmod(F.xxhash64("text"), _SAMPLING_BUCKETS) / _SAMPLING_BUCKETS / rate
    )
    candidates = labelled.select(sampling_key.alias("lot"), "label", "text").where(
        F.col("lot") < 1
    )
    schema = f"lot double, label {dict(candidates.dtypes)['label']}, features binary"
    table = (
        map_partitions(candidates, sample_features, schema)
        .distinct()
        .orderBy("lot", "label")
        .limit(max_rows)
    )
    table = table.toArrow()
    features = Ragged.from_arrow(table["features"].combine_chunks(), np.int32).values
    shape = len(table), -1 if len(table) else 0, samples_per_family
    return TrainingSample(table["label"].to_numpy(), features.reshape(shape))


def mean_weights(weights: np.ndarray, families: list[Ragged]) -> np.ndarray:
    """Average each text's feature weights within, then across, families. Empty families give 0."""
    means = [
        f.sums(weights.take(f.values)) / np.maximum(f.lengths, 1) for f in families
    ]
    return np.mean(means, axis=0)
