"""Join helpers for null-safe matching, skew handling and join strategy selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hash table of this many ids takes about 200 MB.
MAX_BROADCAST_IDS = 5_000_000

# Thresholds on planner size estimates. Rows from Parquet take about ten times as much in memory.
_CHEAP_SORT_BYTES = 16 * 2**20
_MAX_HASHED_BYTES_PER_TASK = 32 * 2**20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join on ``keys``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_totals(
    df: DataFrame, totals: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just aggregated by ``join_key``.

    Spark splits a skewed join only if both sides read directly from a shuffle. The aggregate is
    already partitioned by the key, so without the rebalance hint a hot key would stay in one task.
    """
    return df.join(totals.hint("rebalance"), join_key, how)


def join_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a smaller table with about one row per key.

    When it cannot broadcast, Spark uses a sort-merge join, and one task holds all rows of a hot
    key. With a shuffle hash join, a task holds only its partition of ``lookup`` and streams ``df``.
    A hash table cannot spill, so a lookup that is too large or of unknown size uses sort-merge.
    """
    if not (df.isStreaming or lookup.isStreaming) and _should_use_hash_join(df, lookup):
        lookup = lookup.hint("shuffle_hash")
    return df.join(lookup, join_key, "left")


def _should_use_hash_join(df: DataFrame, lookup: DataFrame) -> bool:
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    lookup_bytes = _estimate_size_bytes(lookup)
    max_bytes = conf.numShufflePartitions() * _MAX_HASHED_BYTES_PER_TASK
    if not conf.autoBroadcastJoinThreshold() < lookup_bytes <= max_bytes:
        return False
    return _estimate_size_bytes(df) > max(lookup_bytes, _CHEAP_SORT_BYTES)


def _estimate_size_bytes(df: DataFrame) -> int:
    # A DataFrame caches its optimized plan, so take the statistics from a copy. No data is read.
    return int(
        df.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def build_id_lookup(
    df: DataFrame, id_col: str, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the distinct ids in ``id_col``, for filtering a much larger table with a join.

    This triggers a count of ``df``. With at most ``max_broadcast`` rows, the ids are broadcast to
    avoid shuffling the large table; otherwise no join hint is added.
    """
    ids = df.select(id_col).distinct()
    return F.broadcast(ids) if df.count() <= max_broadcast else ids
