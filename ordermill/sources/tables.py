"""Readers for shop tables stored as Parquet under a single directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.extraction import fetch_orders
from ordermill.schemas import TABLES, require_columns

# The default as-of date for named queries.
DEFAULT_RUN_DATE = date(2026, 7, 29)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(_get_table_path(folder, name))


def read_shop(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the orders and customers tables."""
    return read_table(spark, folder, "shop_orders"), read_table(
        spark, folder, "shop_customers"
    )


def _get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ParquetSource:
    """Export source that reads the orders and customers Parquet tables from a directory."""

    folder: str

    def orders(
        self, spark: SparkSession, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read orders, optionally from ``since`` (inclusive) to ``until`` (exclusive)."""
        return fetch_orders(spark, self._checked(spark, "shop_orders"), since, until)

    def customers(self, spark: SparkSession) -> DataFrame:
        """Read the customers table."""
        return self._checked(spark, "shop_customers")

    def _checked(self, spark: SparkSession, name: str) -> DataFrame:
        # An explicit schema reads missing columns as null, so validate a Parquet footer first.
        require_columns(
            spark.read.parquet(_get_table_path(self.folder, name)), TABLES[name].names
        )
        return read_table(spark, self.folder, name)
