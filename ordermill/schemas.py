"""Schema definitions for the shop tables and validation of required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
FLAG = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(26, 1)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    inherited = [field for base in bases for field in base.fields]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def extended(base: StructType, other: StructType) -> StructType:
    """Merge two schemas by name, appending the fields of ``other`` missing from ``base``."""
    return StructType(
        [*base, *(field for field in other if field.name not in base.names)]
    )


_ORDER_VALUES = schema(
    customer_id=ID, ordered_at=TIMESTAMP_NTZ, status=TEXT, total_amount=MONEY
)
_CUSTOMER_VALUES = schema(full_name=TEXT, country=TEXT)

ORDERS = schema(schema(order_id=ID), _ORDER_VALUES)
CUSTOMERS = schema(schema(customer_id=ID), _CUSTOMER_VALUES)

# Orders joined with customer columns: the output of extraction and required input of validation.
EXTRACT = schema(
    order_id=ID,
    customer_id=ID,
    full_name=TEXT,
    country=TEXT,
    ordered_at=TIMESTAMP_NTZ,
    status=TEXT,
    total_amount=MONEY,
)

# Validated and enriched orders, as published by the export.
CURATED = schema(
    EXTRACT,
    validation_status=TEXT,
    order_size_label=TEXT,
    year=IntegerType(),
    month=IntegerType(),
    is_high_value=FLAG,
    processed_at=TIMESTAMP,
)

TABLES = {
    "shop_orders": ORDERS,
    "shop_customers": CUSTOMERS,
    "order_extracts": schema(
        EXTRACT[:-1], total_amount=DoubleType(), extracted_on=DATE
    ),
    "lake_orders": schema(EXTRACT, processed_at=TIMESTAMP_NTZ),
    "order_changes": schema(
        schema(
            change_id=ID,
            order_id=ID,
            op=TEXT,
            changed_at=TIMESTAMP_NTZ,
            received_at=TIMESTAMP_NTZ,
        ),
        _ORDER_VALUES,
    ),
    "customer_changes": schema(
        schema(change_id=ID, customer_id=ID, op=TEXT, changed_at=TIMESTAMP_NTZ),
        _CUSTOMER_VALUES,
    ),
    "account_links": schema(
        customer_id=ID, linked_customer_id=ID, linked_at=TIMESTAMP_NTZ
    ),
    "account_rejections": schema(
        customer_id=ID, other_customer_id=ID, rejected_at=TIMESTAMP_NTZ
    ),
    "order_dump_lines": schema(line_id=ID, file_name=TEXT, line_text=TEXT),
    "export_runs": schema(
        run_id=ID,
        started_at=TIMESTAMP_NTZ,
        days_back=IntegerType(),
        env=TEXT,
        dry_run=FLAG,
        countries=ArrayType(TEXT),
    ),
}

ORDER_VALUE_COLUMNS = tuple(_ORDER_VALUES.names)
EXTRACT_COLUMNS = tuple(EXTRACT.names)


def require_columns(
    df: DataFrame, columns: Iterable[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` with a sorted list of missing columns.

    Names are case-sensitive and extra columns are allowed. Does not trigger a Spark job.
    """
    missing = sorted(name for name in columns if name not in df.columns)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
