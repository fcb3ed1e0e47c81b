"""Ranking with ties. Distinct values are ranked and joined back to avoid skew from large ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import join_null_safe
from ordermill.operators.quantiles import compute_cumulative_counts


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` if ``limit`` is not positive."""
    if limit <= 0:
        raise ValueError(f"limit must be positive, got {limit}")


def rank_distinct_values(
    df: DataFrame, value_col: str, rank_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's distinct values as 1 plus the number of rows with a greater value."""
    greater_count = F.col("group_rows") - F.col("at_or_below")
    return compute_cumulative_counts(df, keys, value_col).select(
        *keys, value_col, (greater_count + 1).alias(rank_col)
    )


def top_with_ties(
    df: DataFrame, value_col: str, limit: int, rank_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of each group whose rank by descending ``value_col`` is at most ``limit``.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    validate_limit(limit)
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= pushdown_threshold:
        ranks = _rank_top_values(df, value_col, limit, rank_col, keys)
    else:
        ranks = rank_distinct_values(df, value_col, rank_col, keys)
    return join_null_safe(df, ranks.where(F.col(rank_col) <= limit), [*keys, value_col])


def _rank_top_values(
    df: DataFrame, value_col: str, limit: int, rank_col: str, keys: Sequence[str]
) -> DataFrame:
    """Rank the values of each group's top ``limit`` rows. Spark prunes the rest pre-shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(value_col))
    )
    return (
        df.select(*keys, value_col, row_number.alias("place"))
        .where(F.col("place") <= limit)
        .groupBy(*keys, value_col)
        .agg(F.min("place").cast("bigint").alias(rank_col))
    )
