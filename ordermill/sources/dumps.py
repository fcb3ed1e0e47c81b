"""Strict parsing of CSV order dumps.

Spark's CSV reader accepts malformed quoting and does not report why a line was rejected, so lines
are validated with regular expressions. Parsing runs entirely in the JVM, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import EXTRACT, EXTRACT_COLUMNS, TIMESTAMP_NTZ, require_columns

CSV_HEADER = ",".join(EXTRACT_COLUMNS)

# A quoted or unquoted field. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXTRACT_COLUMNS) - 1}}}"

# Accepted formats for IDs, timestamps and amounts.
_ID_PATTERN = r"[0-9]{1,18}"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_AMOUNT_PATTERN = r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"


def read_dump_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read the dump files at ``uri`` as one row per line, with ``file_name`` and ``line_text``."""
    return spark.read.text(uri).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``reject_reason`` and the seven typed order columns.

    Empty lines and headers are dropped. For rejected lines, the order columns are null and
    ``reject_reason`` is the first failed check: 'shape', 'id', 'date' or 'amount'. Empty fields
    become null, and whitespace is not trimmed.
    """
    text = F.col("line_text")
    matches = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    raw_fields = F.when(text.contains('"'), matches).otherwise(F.split(text, ","))
    split_lines = (
        require_columns(lines, ["line_text"])
        .where(~text.isin("", CSV_HEADER))
        .withColumn("_fields", F.when(_fully_matches(text, _LINE_PATTERN), raw_fields))
        .withColumns(
            {
                name: _unquote(F.get("_fields", i))
                for i, name in enumerate(EXTRACT.names)
            }
        )
    )
    order_id = F.col("order_id")
    ordered_at = F.col("ordered_at")
    is_valid_date = (
        _fully_matches(ordered_at, _TIMESTAMP_PATTERN)
        & ordered_at.try_cast(TIMESTAMP_NTZ).isNotNull()
    )
    reject_reason = (
        F.when(F.col("_fields").isNull(), "shape")
        .when(order_id.isNull() | ~_fully_matches(order_id, _ID_PATTERN), "id")
        .when(~_fully_matches(F.col("customer_id"), _ID_PATTERN), "id")
        .when(ordered_at.isNotNull() & ~is_valid_date, "date")
        .when(~_fully_matches(F.col("total_amount"), _AMOUNT_PATTERN), "amount")
    )
    is_valid = F.col("reject_reason").isNull()
    return split_lines.withColumn("reject_reason", reject_reason).select(
        *lines.columns,
        "reject_reason",
        *(
            F.when(is_valid, F.col(column.name).try_cast(column.dataType)).alias(
                column.name
            )
            for column in EXTRACT
        ),
    )


def _fully_matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
