"""Schema migration for an orders lake whose partitions have inconsistent columns and types."""

from __future__ import annotations

import logging
from collections import defaultdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.lake.conversion import cast_to_schema
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.operators.curation import enrich_orders, label_order_size
from ordermill.workspace import materialize, release

log = logging.getLogger(__name__)

# The export schema without validation_status, since a migration does not validate individual rows.
TARGET_SCHEMA = StructType(
    [field for field in schemas.CURATED if field.name != "validation_status"]
)


class SchemaDifference(NamedTuple):
    """A column that has the wrong type in a partition, or is missing if ``found`` is ``None``."""

    partition: date
    column: str
    found: str | None
    wanted: str


class TotalsMismatchError(RuntimeError):
    """Raised when the row counts or revenue of migrated partitions do not match the originals."""


def migrate_lake(lake: LakeDataset, dry_run: bool = False) -> list[SchemaDifference]:
    """Migrate all partitions to ``TARGET_SCHEMA`` plus any extra columns and return the differences.

    Extra columns take their type from the latest partition that has them and are null where
    missing. The size band, year, month and high-value flag are recomputed. Partitions that already
    conform are skipped. The rest are staged, and their row counts and revenue are reconciled before
    anything is overwritten, so a value that cannot be cast leaves the lake unchanged.
    """
    lake.require_writable()
    stored_schemas = {
        partition: lake.schema([partition]) for partition in lake.partitions()
    }
    target = reduce(schemas.extended, reversed(stored_schemas.values()), TARGET_SCHEMA)

    differences, schema_groups = [], defaultdict(list)
    for partition, schema in stored_schemas.items():
        if schema_diff := _diff_schema(partition, schema, target):
            log.info(
                "%s differs in %s",
                lake.path_of(partition),
                [entry[1:] for entry in schema_diff],
            )
            differences += schema_diff
            schema_groups[schema].append(partition)
    if schema_groups and not dry_run:
        _migrate_partitions(
            lake, [lake.read(*group) for group in schema_groups.items()], target
        )
    return differences


def _diff_schema(
    partition: date, stored: StructType, target: StructType
) -> list[SchemaDifference]:
    actual, expected = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (stored, target)
    )
    return [
        SchemaDifference(partition, column, actual.get(column), dtype)
        for column, dtype in expected.items()
        if actual.get(column) != dtype
    ]


def _migrate_partitions(
    lake: LakeDataset, source_dfs: list[DataFrame], target: StructType
) -> None:
    cast_dfs = (
        df.select(*cast_to_schema(df, target), PARTITION_DATE) for df in source_dfs
    )
    enriched_df = enrich_orders(
        label_order_size(reduce(DataFrame.union, cast_dfs)), F.col("processed_at")
    )
    staged_df = materialize(enriched_df, "migration")
    expected = {totals for df in source_dfs for totals in _collect_partition_totals(df)}
    _validate_totals(staged_df, expected)
    _validate_totals(lake.read(target, lake.write(staged_df, PARTITION_DATE)), expected)
    release(staged_df)


def _collect_partition_totals(df: DataFrame) -> list[Row]:
    amount = F.col("total_amount") if "total_amount" in df.columns else F.lit(None)
    revenue = F.sum(amount.cast(schemas.MONEY))
    return df.groupBy(PARTITION_DATE).agg(F.count("*"), revenue).collect()


def _validate_totals(df: DataFrame, expected: set[Row]) -> None:
    if mismatches := expected.symmetric_difference(_collect_partition_totals(df)):
        raise TotalsMismatchError(
            f"rows or revenue differ in {sorted({str(row[0]) for row in mismatches})}"
        )
