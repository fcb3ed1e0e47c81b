"""Unique key assignment and range partitioning for documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.tasks import materialize_and_free_shuffle
from ordermill.workspace import release


def keyed(docs: DataFrame) -> DataFrame:
    """Return a unique long ``key`` in ``doc_id`` order and a ``row`` struct of all input columns.

    If the IDs are unique and non-null, they are used as keys and nothing is materialized. Otherwise
    rows are sorted by ID (nulls last, ties broken by text hash) and assigned surrogate keys.
    """
    df = docs.select(
        F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row")
    )
    if df.groupBy("key").count().where("key IS NULL OR count > 1").isEmpty():
        return df
    # Row IDs avoid skew by letting the sort spread heavily duplicated rows across tasks. Materialize
    # them first, since a retried task could assign different IDs and drop or duplicate rows.
    indexed_df = materialize_and_free_shuffle(
        df.withColumn("copy", F.monotonically_increasing_id()), "numbered"
    )
    sorted_df = indexed_df.orderBy(
        F.asc_nulls_last("key"), F.xxhash64("row.text"), "copy"
    )
    df = materialize_and_free_shuffle(
        sorted_df.select(F.monotonically_increasing_id().alias("key"), "row"), "keyed"
    )
    release(indexed_df)
    return df


def compute_range_bounds(df: DataFrame, num_partitions: int) -> np.ndarray:
    """Return up to ``num_partitions - 1`` sorted keys that split ``df`` into similar-sized ranges.

    Each bound is an existing key and is the inclusive start of its range.
    """
    if num_partitions < 2:
        return np.empty(0, np.int64)
    quantiles = F.lit(np.arange(1, num_partitions) / num_partitions)
    bounds = df.agg(
        F.percentile_approx("key", quantiles, max(10_000, 10 * num_partitions))
    ).first()[0]
    return np.unique(np.array(bounds or [], np.int64))
