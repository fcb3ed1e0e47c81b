"""Safely cast columns to the lake's storage types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from ordermill.functions.dates import to_utc_instant, to_utc_wall_clock
from ordermill.schemas import DATE, TIMESTAMP, TIMESTAMP_NTZ


def cast_column(df: DataFrame, col_name: str, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, or return typed nulls if it is missing from ``df``.

    Conversions between wall-clock times and instants use UTC, not the session time zone. Amounts
    are rounded to the target scale. A value that does not fit fails the job regardless of ANSI mode.
    """
    if col_name not in df.columns:
        return F.lit(None).cast(target_type)
    value = F.col(col_name)
    source_type = df.schema[col_name].dataType
    if source_type == target_type:
        return value
    if target_type == TIMESTAMP and source_type in (TIMESTAMP_NTZ, DATE):
        return to_utc_instant(value)
    if source_type == TIMESTAMP and target_type in (TIMESTAMP_NTZ, DATE):
        return to_utc_wall_clock(value).cast(target_type)

    result = value.try_cast(target_type)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        result = F.when(result == value, result)
    error_prefix = f"{col_name} does not fit {target_type.simpleString()}: "
    error_message = F.concat(F.lit(error_prefix), value.cast("string"))
    return F.when(value.isNotNull(), F.coalesce(result, F.raise_error(error_message)))


def cast_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    """Return a ``cast_column`` expression over ``df`` for each field in ``schema``."""
    return [
        cast_column(df, field.name, field.dataType).alias(field.name)
        for field in schema
    ]
