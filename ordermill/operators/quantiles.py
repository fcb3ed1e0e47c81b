"""Exact percentiles for groups of any size.

Spark's built-in exact ``percentile`` buffers each group's values in one task's memory. This module
counts each distinct value first, then computes cumulative counts with a split window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.split_window import SplitWindow, group_sum, running_sum
from ordermill.workspace import materialize


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct value.

    ``copies`` counts the rows with that value, ``at_or_below`` those with at most that value, and
    ``group_rows`` all rows in the group.
    """
    counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies")), "counts"
    )
    return (
        SplitWindow.over(counts, keys, [value_col])
        .with_columns(at_or_below=running_sum("copies"), group_rows=group_sum("copies"))
        .to_frame()
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at position ceil(percent * n / 100).

    Use as an aggregate over the output of ``compute_cumulative_counts``.
    """
    reaches_rank = F.col("at_or_below") * 100 >= F.col("group_rows") * percent
    return F.min(F.when(reaches_rank, F.col(value_col)))


def midpoint_median(value_col: str) -> Column:
    """Return the median, averaging the two middle values when the row count is even.

    Use as an aggregate over the output of ``compute_cumulative_counts``.
    """
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_rows"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
