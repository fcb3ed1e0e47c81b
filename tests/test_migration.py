"""Tests for migrating a lake with mixed partition schemas to a single schema."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import ordermill as om
from ordermill.lake.migration import TARGET_SCHEMA, migrate_lake
from ordermill.schemas import TABLES
from tests.building import list_data_files, make_df
from tests.comparing import collect_sorted_rows

MARCH, JULY = date(2026, 3, 1), date(2026, 7, 1)


def write_lake_partitions(spark, lake, **march_overrides):
    om.write_monthly_snapshots(
        make_df(spark, TABLES["lake_orders"], {"order_id": 2}), lake
    )
    columns = {
        "total_amount": F.lit(500.1 + 0.2),
        "processed_at": F.expr("TIMESTAMP '2026-07-11 02:00:00Z'"),
        "year": F.lit(2026),
        "channel": F.lit("web"),
    }
    march_df = make_df(spark, TABLES["lake_orders"], {"ordered_at": MARCH})
    march_df.withColumns(columns | march_overrides).write.parquet(lake.folder_of(MARCH))


def test_migration_preserves_values_and_extra_columns_and_is_idempotent(spark, lake):
    write_lake_partitions(spark, lake)
    with pytest.raises(TypeError, match="total_amount"):
        lake.schema()
    planned_changes = migrate_lake(lake, dry_run=True)
    assert {
        (MARCH, "total_amount", "double", "decimal(12,2)"),
        (JULY, "processed_at", "timestamp_ntz", "timestamp"),
        (JULY, "channel", None, "string"),
    } <= set(planned_changes)
    assert migrate_lake(lake) == planned_changes

    assert lake.schema([MARCH]) == lake.schema([JULY])
    assert lake.schema().names == [*TARGET_SCHEMA.names, "channel"]
    stored_df = lake.read(lake.schema()).where(
        "processed_at = TIMESTAMP '2026-07-11 02:00:00Z'"
    )
    columns = ("month", "total_amount", "order_size_label", "is_high_value", "channel")
    assert collect_sorted_rows(stored_df, *columns) == [
        (3, Decimal("500.30"), "L", True, "web"),
        (7, 10, "S", False, None),
    ]
    migrated_files = list_data_files(lake.root)
    assert migrate_lake(lake) == [] and list_data_files(lake.root) == migrated_files


@pytest.mark.parametrize(
    ("column", "value"), [("total_amount", 1e10), ("customer_id", 1.5)]
)
def test_lossy_cast_fails_and_leaves_lake_unchanged(
    spark, lake, configure, column, value
):
    configure("spark.sql.ansi.enabled", False)
    write_lake_partitions(spark, lake, **{column: F.lit(value)})
    files_before = list_data_files(lake.root)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match=f"{column} does not fit"
    ):
        migrate_lake(lake)
    assert list_data_files(lake.root) == files_before
