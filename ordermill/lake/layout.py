"""The lake's Hive-style partition layout: ``<prefix>/<entity>/year=YYYY/month=MM/day=DD``."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.functions.dates import as_timestamp
from ordermill.schemas import require_columns

DEFAULT_PREFIX = "raw"
PARTITION_COLUMNS = ("year", "month", "day")
PARTITION_GLOB = "year=[0-9]*/month=[0-9]*/day=[0-9]*"

# Internal DataFrame column holding each row's partition date. It is never written to the lake.
PARTITION_DATE = "_partition_date"

# Data columns whose names collide with a partition column are stored under these aliases.
STORED_NAMES = {name: f"row_{name}" for name in PARTITION_COLUMNS}

_PARTITION_FOLDER_PATTERN = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)$")


def dataset_name(prefix: str, entity: str) -> str:
    """Return ``<prefix>/<entity>``, stripping leading and trailing slashes from each part."""
    return "/".join(part.strip("/") for part in (prefix, entity))


def partition_folder(day: date) -> str:
    """Return the partition folder for a date, relative to the dataset root."""
    return f"year={day.year:04d}/month={day:%m}/day={day:%d}"


def parse_partition_date(uri: str) -> date:
    """Parse the date from a partition folder URI."""
    return date(*map(int, _PARTITION_FOLDER_PATTERN.search(uri).groups()))


def partition_values(day: ColumnOrName) -> dict[str, Column]:
    """Return a zero-padded string expression for each partition column."""
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    }


def partition_path(prefix: str, entity: str, day: ColumnOrName) -> Column:
    """Build the partition path relative to the lake root, or null if ``day`` is null."""
    parts = [
        F.concat(F.lit(f"/{name}="), value)
        for name, value in partition_values(day).items()
    ]
    return F.concat(F.lit(dataset_name(prefix, entity)), *parts)


def partition_paths(
    rows: DataFrame,
    entity: str,
    date_column: str = "ordered_at",
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Add a ``partition_path`` column with the path of each row's daily partition."""
    timestamp = as_timestamp(require_columns(rows, [date_column]), date_column)
    return rows.withColumn("partition_path", partition_path(prefix, entity, timestamp))


def rebalance_by_partition(rows: DataFrame, day: ColumnOrName) -> DataFrame:
    """Derive ``PARTITION_DATE`` from ``day``, drop rows where it is null and rebalance for writing.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    dated_df = rows.withColumn(PARTITION_DATE, F.to_date(day))
    return dated_df.where(F.col(PARTITION_DATE).isNotNull()).hint(
        "rebalance", PARTITION_DATE
    )


def to_stored(rows: DataFrame) -> DataFrame:
    """Replace ``PARTITION_DATE`` with the partition columns, aliasing colliding data columns."""
    renamed_df = rows.withColumnsRenamed(STORED_NAMES)
    return renamed_df.withColumns(partition_values(PARTITION_DATE)).drop(PARTITION_DATE)


def from_stored(stored_df: DataFrame) -> DataFrame:
    """Invert ``to_stored``, restoring ``PARTITION_DATE`` and the original column names."""
    partition_date = F.make_date(
        *(F.col(name).cast("int") for name in PARTITION_COLUMNS)
    )
    return select_data_columns(stored_df.withColumn(PARTITION_DATE, partition_date))


def select_data_columns(stored_df: DataFrame) -> DataFrame:
    """Drop partition columns, which some writers also store in files, and restore aliased names."""
    original_names = {alias: name for name, alias in STORED_NAMES.items()}
    return stored_df.drop(*PARTITION_COLUMNS).withColumnsRenamed(original_names)
