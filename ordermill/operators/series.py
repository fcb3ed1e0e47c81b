"""Gap filling for daily and monthly time series.

The input has at most one row per group and period, so window size is bounded by the period count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_number
from ordermill.functions.money import null_to_zero

# Gaps are filled in chunks of this many periods to bound the array size for very long gaps.
_FILL_CHUNK_SIZE = 2048


def fill_missing_days(
    totals: DataFrame, day_col: str, keys: Sequence[str] = (), until: date | None = None
) -> DataFrame:
    """Add a zero-filled row for each missing day between a group's first and last day.

    If ``until`` is set, every series is truncated or extended to end on that day.
    """
    next_day = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    if until is not None:
        totals = totals.where(F.col(day_col) <= F.lit(until))
        next_day = F.coalesce(next_day, F.date_add(F.lit(until), 1))
    return _fill_missing_periods(
        totals, day_col, keys, F.datediff(next_day, day_col), F.date_add
    )


def fill_missing_months(
    totals: DataFrame, month_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each missing month between a group's first and last month."""
    next_month = F.lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    return _fill_missing_periods(
        totals,
        month_col,
        keys,
        month_number(next_month) - month_number(month_col),
        F.add_months,
    )


def _fill_missing_periods(
    totals: DataFrame,
    period_col: str,
    keys: Sequence[str],
    periods_to_next: Column,
    add_periods: Callable[[str, Column], Column],
) -> DataFrame:
    offset = F.col("_step")
    chunk_start = F.col("_first")
    max_offset = F.col("_steps") - 1
    measure_cols = [name for name in totals.columns if name not in (period_col, *keys)]
    return (
        totals.withColumn("_steps", F.coalesce(periods_to_next, F.lit(1)))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), max_offset, F.lit(_FILL_CHUNK_SIZE))),
        )
        .withColumn(
            "_step",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _FILL_CHUNK_SIZE - 1, max_offset)
                )
            ),
        )
        .withColumns(
            {
                period_col: add_periods(period_col, offset),
                **{
                    name: null_to_zero(F.when(offset == 0, F.col(name)))
                    for name in measure_cols
                },
            }
        )
        .select(totals.columns)
    )
