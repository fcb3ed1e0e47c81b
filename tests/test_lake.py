"""Tests for data lake reads and writes."""

from __future__ import annotations

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import ordermill as om
from ordermill.lake.releases import ReleasedDataset
from ordermill.plans.publishing import publish_release, publish_vip_list
from ordermill.reports.lake import lake_revenue
from ordermill.schemas import ORDERS
from tests.building import customers, list_data_files, extract, orders, table
from tests.comparing import collect_sorted_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def on(*days):
    return [{"ordered_at": day} for day in days]


def test_partition_paths_are_zero_padded_and_strip_outer_slashes(spark):
    dataset = om.LakeDataset(
        spark, "s3a://bucket/", entity="/orders/", prefix="/raw/eu/"
    )
    expected = "raw/eu/orders/year=2025/month=01/day=05"
    assert dataset.path_of(date(2025, 1, 5)) == expected
    assert dataset.uri == "s3a://bucket/raw/eu/orders"

    df = orders(spark, *on("2025-01-05", None))
    paths_df = om.partition_paths(df, "/orders/", prefix="/raw/eu/")
    assert collect_sorted_rows(paths_df, "order_id", "partition_path") == [
        (1, expected),
        (2, None),
    ]


def test_write_parquet_overwrites_unless_input_is_empty(spark, tmp_path):
    uri = str(tmp_path / "list")
    assert om.write_parquet(orders(spark, {}, {}), uri) is True
    assert om.write_parquet(customers(spark, {}), uri) is True
    assert om.write_parquet(customers(spark), uri) is False
    assert om.write_parquet(None, uri) is False
    assert collect_sorted_rows(spark.read.parquet(uri)) == [(1, "Ada Quill", "PL")]


def test_vip_list_is_published_only_if_non_empty(spark, tmp_path):
    uri = str(tmp_path / "vips")
    large_order = {"total_amount": 600}
    assert publish_vip_list(
        orders(spark, large_order, large_order, large_order), customers(spark, {}), uri
    )
    assert not publish_vip_list(orders(spark, large_order), customers(spark, {}), uri)
    assert collect_sorted_rows(spark.read.parquet(uri)) == [
        (1, "Ada Quill", "PL", 3, 1800)
    ]


def test_write_errors_propagate(spark):
    with pytest.raises(SPARK_EXCEPTIONS):
        om.write_parquet(orders(spark, {}), "nosuchstore://bucket/list")


def test_failure_in_last_partition_preserves_existing_data(spark, lake, tmp_path):
    uri = str(tmp_path / "list")
    date_col = F.lit(date(2026, 7, 1)).alias("at")
    om.write_parquet(spark.range(1).select("id", date_col), uri)
    om.write_monthly_snapshots(spark.range(1).select("id", date_col), lake, "at")
    failing_col = F.when(F.col("id") == 99, F.raise_error("late failure")).otherwise(
        F.col("id")
    )
    failing_df = spark.range(100, numPartitions=10).select(
        failing_col.alias("id"), date_col
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="late failure"):
        om.write_parquet(failing_df, uri)
    with pytest.raises(SPARK_EXCEPTIONS, match="late failure"):
        om.write_monthly_snapshots(failing_df, lake, "at")
    assert collect_sorted_rows(spark.read.parquet(uri), "id") == [(0,)]
    assert collect_sorted_rows(lake.read(lake.schema()), "id") == [(0,)]


def test_monthly_snapshots_overwrite_only_affected_partitions(spark, lake):
    initial_df = orders(
        spark, *on("2026-07-01", "2026-05-15", "2026-06-30 23:59", "2026-06-01", None)
    )
    assert om.write_monthly_snapshots(initial_df, lake) == [
        f"raw/orders/year=2026/month={month}/day=01" for month in ("05", "06", "07")
    ]
    files_before = list_data_files(lake.root)

    om.write_monthly_snapshots(
        orders(spark, {"order_id": 9, "ordered_at": "2026-06-02"}), lake
    )
    assert collect_sorted_rows(lake.read(ORDERS), "order_id") == [(1,), (2,), (9,)]
    assert {
        name for name in files_before if "month=06" not in name
    } == files_before & list_data_files(lake.root)
    assert [row.row_count for row in om.snapshot_manifest(lake, ORDERS).collect()] == [
        1,
        1,
        1,
    ]


def test_empty_or_undated_input_leaves_lake_unchanged(spark, lake):
    assert lake.read(ORDERS).collect() == []
    om.write_monthly_snapshots(orders(spark, {}), lake)
    files_before = list_data_files(lake.root)
    for input_df in (None, orders(spark), customers(spark), orders(spark, *on(None))):
        assert om.write_monthly_snapshots(input_df, lake) == []
    assert list_data_files(lake.root) == files_before


def test_date_column_is_required(spark, lake):
    with pytest.raises(ValueError, match="shipped_at"):
        om.write_monthly_snapshots(orders(spark, {}), lake, "shipped_at")


def test_date_strings_are_stored_as_timestamps(spark, lake):
    om.write_monthly_snapshots(
        table(spark, "at string", [["2026-03-29 02:30:00"]]), lake, "at"
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="unreadable date"):
        om.write_monthly_snapshots(
            table(spark, "at string", [["2026-03-01"], ["May"]]), lake, "at"
        )
    assert collect_sorted_rows(lake.read(lake.schema()), "at") == [
        (datetime(2026, 3, 29, 2, 30),)
    ]


def test_columns_named_like_partition_keys_are_preserved(spark, lake):
    df = table(spark, "year int, month string, day date", [(None, "May", "2026-07-29")])
    assert om.write_daily_partitions(df, lake, "day") == [
        "raw/orders/year=2026/month=07/day=29"
    ]
    assert collect_sorted_rows(
        lake.read(df.schema), *df.columns
    ) == collect_sorted_rows(df)


def test_large_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(200_000, numPartitions=8).withColumn("at", F.lit(date(2026, 7, 1)))
    om.write_monthly_snapshots(df, lake, "at")
    assert len(list_data_files(lake.root)) > 1


def test_report_prunes_partitions_outside_date_range(spark, lake):
    extract_df = extract(
        spark, *on("2026-01-09", "2026-01-10", "2026-02-20 23:59:59", "2026-03-01")
    )
    om.write_monthly_snapshots(om.curate_orders(extract_df), lake)
    report_df = lake_revenue(lake, date(2026, 1, 10), date(2026, 2, 20))
    assert not any("month=03" in name for name in report_df.inputFiles())
    assert collect_sorted_rows(report_df, "month", "orders") == [
        ("2026-01", 1),
        ("2026-02", 1),
    ]


class TestReleases:
    @pytest.fixture
    def dataset(self, spark, tmp_path):
        return ReleasedDataset(spark, str(tmp_path / "orders"))

    @staticmethod
    def stage(dataset, hour, status, *days, complete_from=None):
        df = orders(
            dataset.spark, *({"ordered_at": day, "status": status} for day in days)
        )
        return dataset.stage(df, datetime(2026, 7, 29, hour, tzinfo=UTC), complete_from)

    @staticmethod
    def seen(df):
        return dict(collect_sorted_rows(df.select(F.month("ordered_at"), "status")))

    def test_release_commit_is_atomic(self, dataset):
        first_release = self.stage(dataset, 1, "old", "2026-05-05", "2026-06-05")
        assert self.seen(dataset.read(ORDERS)) == {}
        dataset.commit(first_release)

        second_release = self.stage(dataset, 2, "new", "2026-06-05", "2026-07-05")
        pre_commit_df = dataset.read(ORDERS)
        dataset.commit(second_release)
        dataset.commit(second_release)
        assert self.seen(pre_commit_df) == {5: "old", 6: "old"}
        assert self.seen(dataset.read(ORDERS)) == {5: "old", 6: "new", 7: "new"}

    def test_stale_commit_does_not_overwrite_newer_release(self, dataset):
        days = ("2026-06-05", "2026-07-05")
        stale_release = self.stage(dataset, 1, "old", *days, "2026-08-05")
        dataset.commit(
            self.stage(dataset, 2, "new", *days, complete_from=date(2026, 6, 1))
        )
        dataset.commit(stale_release)
        assert self.seen(dataset.read(ORDERS)) == {6: "new", 7: "new"}
        assert [Path(uri).name for uri in dataset.unused_folders()] == [
            stale_release.release_id
        ]

    def test_refreshed_month_without_orders_becomes_empty(self, spark, dataset):
        customers_df = customers(spark, {})
        history_df = orders(spark, *on("2026-05-05", "2026-06-05", "2026-07-05"))
        publish_release(history_df, customers_df, dataset)
        publish_release(
            orders(spark, *on("2026-07-05")), customers_df, dataset, date(2026, 6, 20)
        )
        assert set(self.seen(dataset.read(ORDERS))) == {5, 7}
