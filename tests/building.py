"""Helpers for building small test tables. Dates and amounts are passed as strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import CUSTOMERS, EXTRACT, ORDERS, TABLES

_PARSERS = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
    DoubleType: float,
}

# All customers and orders in the tests are fictional.
_DEFAULT_VALUES = {
    "customer_id": 1,
    "full_name": "Ada Quill",
    "country": "PL",
    "ordered_at": "2026-07-10 12:00:00",
    "status": "completed",
    "total_amount": "10",
    "op": "update",
    "changed_at": "2026-08-01 10:00:00",
    "received_at": "2026-08-01 10:00:05",
    "processed_at": "2026-07-11 02:00:00",
    "extracted_on": "2026-07-15",
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, converting each value to its column's type."""

    def convert_value(value, field: StructField):
        parse = _PARSERS.get(type(field.dataType))
        return parse(str(value)) if parse and value is not None else value

    records = [
        {
            field.name: convert_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from rows that specify every column."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_df(spark: SparkSession, schema: StructType, *row_overrides: dict) -> DataFrame:
    """Build one row per dict, overriding the defaults. The first column auto-increments from 1."""
    rows = [
        _DEFAULT_VALUES | {schema.names[0]: row_id} | overrides
        for row_id, overrides in enumerate(row_overrides, start=1)
    ]
    return table(spark, schema, [[row[name] for name in schema.names] for row in rows])


def orders(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return make_df(spark, ORDERS, *row_overrides)


def generate_orders(spark: SparkSession, num_rows: int, **overrides) -> DataFrame:
    """Generate default orders. Overrides are literals or expressions over the 1-based ``id``."""
    values = _DEFAULT_VALUES | {"order_id": F.col("id")} | overrides
    columns = [
        F.lit(values[field.name]).cast(field.dataType).alias(field.name)
        for field in ORDERS
    ]
    return spark.range(1, num_rows + 1, numPartitions=8).select(columns)


def customers(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return make_df(spark, CUSTOMERS, *row_overrides)


def extract(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return make_df(spark, EXTRACT, *row_overrides)


def changes(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return make_df(spark, TABLES["order_changes"], *row_overrides)


def list_data_files(directory: str | Path) -> set[str]:
    """List the Parquet files under a directory recursively. File names change on every write."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
