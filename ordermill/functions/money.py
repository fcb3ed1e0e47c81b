"""Exact arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ordermill.functions import ColumnOrName, as_column
from ordermill.schemas import MONEY, MONEY_TOTAL, PERCENT


def nan_to_null(df: DataFrame, col_name: str = "total_amount") -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col_name), F.col(col_name))
    return F.col(col_name)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, using a tinyint literal to avoid widening the value's type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def clamp_non_negative(amount: ColumnOrName) -> Column:
    """Replace null and negative amounts with 0."""
    return F.greatest(amount, F.lit(0).cast("tinyint"))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate decimal amounts into an exact sum, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Return ``dividend / divisor`` rounded half away from zero, or null if the divisor is 0.

    Decimal division already rounds, and double rounding can be off by one in the last digit.
    Adding half the divisor and dropping the remainder rounds only once.
    """
    rounding_offset = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    numerator = dividend * (2 * 10**scale) + rounding_offset
    denominator = divisor * 2
    return (
        F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
        / 10**scale
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount, ``total / count``, rounded to cents."""
    return rounded_quotient(as_column(total), as_column(count), 2).cast(MONEY)


def growth_pct(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``current``, rounded to one decimal place."""
    change = (as_column(current) - as_column(base)) * 100
    return rounded_quotient(change, as_column(base), 1).cast(PERCENT)
