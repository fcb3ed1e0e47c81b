"""Tests that lake maintenance jobs rewrite only the expected files and are idempotent."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import ordermill as om
from ordermill.lake.dataset import StreamOwnedDatasetError
from ordermill.plans import maintenance
from ordermill.plans.order_copy import OrderReplica
from ordermill.plans.publishing import export_history
from ordermill.schemas import CURATED, ORDERS, TABLES
from ordermill.streaming.export import ContinuousExport
from tests.building import (
    changes,
    customers,
    list_data_files,
    extract,
    orders,
    table,
    make_df,
)
from tests.comparing import collect_sorted_rows
from tests.measuring import count_spark_jobs

APRIL, MAY, JUNE, JULY = (date(2026, month, 1) for month in (4, 5, 6, 7))


@pytest.fixture(params=["made by this run", "the caller's"])
def any_lake(spark, lake, request):
    return lake if request.param == "the caller's" else om.LakeDataset.scratch(spark)


def list_partition_files(lake, month):
    data_files = list_data_files(lake.folder_of(month).removeprefix("file:"))
    assert data_files
    return data_files


def get_modification_times(lake):
    return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob("*")}


def test_compaction_deduplicates_orders_and_preserves_columns(spark, any_lake):
    original_df = om.curate_orders(
        extract(spark, {"ordered_at": "2026-06-05"}, {"ordered_at": JULY})
    )
    redated_df = om.curate_orders(extract(spark, {"ordered_at": "2026-07-09"}))
    om.write_daily_partitions(original_df.union(redated_df).union(redated_df), any_lake)

    report_df = maintenance.compact_lake(any_lake)
    assert collect_sorted_rows(report_df, "rows_before", "rows_after") == [
        (1, 0),
        (3, 2),
    ]
    compacted_rows = collect_sorted_rows(any_lake.read(CURATED), *CURATED.names)
    assert compacted_rows == collect_sorted_rows(
        redated_df.union(original_df.where("order_id = 2"))
    )

    maintenance.compact_lake(any_lake)
    assert collect_sorted_rows(any_lake.read(CURATED), *CURATED.names) == compacted_rows


def test_emptied_partition_is_superseded_until_rewritten(spark, any_lake):
    om.write_monthly_snapshots(orders(spark, {}), any_lake)
    any_lake.rewrite([JUNE, JULY], orders(spark), "ordered_at")
    assert any_lake.partitions() == any_lake.read(ORDERS).collect() == []
    assert any_lake.read(ORDERS, [JULY]).collect() == []
    assert any_lake.superseded() == [any_lake.folder_of(JULY)]

    om.write_monthly_snapshots(orders(spark, {"order_id": 2}), any_lake)
    assert (
        collect_sorted_rows(any_lake.read(ORDERS), "order_id"),
        any_lake.superseded(),
    ) == ([(2,)], [])


def test_compaction_yields_one_file_per_month_without_per_day_jobs(spark, any_lake):
    daily_orders = [{"ordered_at": MAY + timedelta(days=day)} for day in range(90)]
    df = om.curate_orders(extract(spark, *daily_orders)).withColumn(
        "channel", F.lit("web")
    )
    om.write_daily_partitions(df, any_lake)
    assert len(any_lake.read(ORDERS).inputFiles()) == 90

    assert 0 < count_spark_jobs(spark, lambda: maintenance.compact_lake(any_lake)) < 20
    assert any_lake.partitions() == [MAY, JUNE, JULY]
    stored_df = any_lake.read(any_lake.schema())
    assert len(stored_df.inputFiles()) == 3 and len(any_lake.superseded()) == 87
    assert collect_sorted_rows(stored_df, *df.columns) == collect_sorted_rows(df)


def test_erasure_rewrites_only_partitions_with_remaining_customer_pii(spark, lake):
    orders_df = orders(
        spark, {"ordered_at": JUNE}, {"customer_id": 2}, {"customer_id": 1}
    )
    export_history(
        orders_df, customers(spark, {}, {"full_name": "Bo Gone", "country": "DE"}), lake
    )
    june_files = list_partition_files(lake, JUNE)
    erasure_ids_df = table(spark, "customer_id bigint", [[2], [2]])

    assert maintenance.erase_customers(lake, erasure_ids_df) == [JULY]
    assert list_partition_files(lake, JUNE) == june_files
    all_files_df = spark.read.parquet(
        *(f"{lake.root}/{name}" for name in list_data_files(lake.root))
    )
    assert collect_sorted_rows(
        all_files_df, "order_id", "full_name", "country", "order_size_label"
    ) == [
        (1, "Ada Quill", "PL", "S"),
        (2, None, None, "S"),
        (3, "Ada Quill", "PL", "S"),
    ]
    assert maintenance.erase_customers(lake, erasure_ids_df) == []


def test_upsert_inserts_moves_and_deletes(spark, any_lake):
    monthly_orders = [{"ordered_at": month} for month in (APRIL, MAY, JUNE)]
    om.write_monthly_snapshots(
        make_df(spark, TABLES["lake_orders"], *monthly_orders), any_lake
    )
    april_files = list_partition_files(any_lake, APRIL)
    extract_rows = [
        {"order_id": 2},
        {"order_id": 3, "status": "refunded"},
        {"order_id": 4},
    ]

    for _ in range(2):
        maintenance.upsert_extracts(
            any_lake, make_df(spark, TABLES["order_extracts"], *extract_rows)
        )
        stored_df = any_lake.read(any_lake.schema())
        assert collect_sorted_rows(stored_df, "order_id", "origin") == [
            (1, None),
            (2, "extract"),
            (4, "extract"),
        ]
        assert list_partition_files(any_lake, APRIL) == april_files


def test_refresh_matches_full_export_and_skips_unchanged_months(spark, any_lake):
    customers_df = customers(spark, {})
    history_df = orders(spark, *({"ordered_at": month} for month in (APRIL, MAY, JUNE)))
    export_history(history_df, customers_df, any_lake)
    april_files = list_partition_files(any_lake, APRIL)
    changes_df = changes(
        spark,
        {"order_id": 1, "ordered_at": APRIL},
        {"order_id": 2, "ordered_at": JULY},
        {"order_id": 3, "ordered_at": JUNE, "total_amount": 700},
    )

    report_df = maintenance.refresh_changed_months(any_lake, changes_df, customers_df)
    actions = [
        action for _, action in collect_sorted_rows(report_df, "month", "action")
    ]
    assert actions == ["kept", "removed", "rewritten", "created"]
    assert list_partition_files(any_lake, APRIL) == april_files
    stored_rows = collect_sorted_rows(
        any_lake.read(CURATED), "order_id", "month", "order_size_label"
    )
    assert stored_rows == [(1, 4, "S"), (2, 7, "S"), (3, 6, "L")]

    rerun_report_df = maintenance.refresh_changed_months(
        any_lake, changes_df, customers_df
    )
    assert collect_sorted_rows(rerun_report_df, "action") == [("kept",)] * 3


def test_merge_returns_counts_and_ignores_stale_changes(spark, lake):
    replica = OrderReplica(lake)
    replica.load(
        orders(spark, {"ordered_at": APRIL}, {"ordered_at": None}, {"ordered_at": MAY})
    )
    april_files = list_partition_files(lake, APRIL)
    changes_df = changes(
        spark,
        {"order_id": 2, "status": None},
        {"order_id": 3, "op": "delete"},
        {"order_id": 4, "ordered_at": None},
        {"order_id": 5, "op": "delete"},
    )
    assert replica.merge(changes_df) == (1, 1, 1)
    merged_files = list_data_files(lake.root)

    stale_changes_df = changes(
        spark, {"change_id": 9, "order_id": 2, "changed_at": "2026-07-30"}
    )
    assert replica.merge(changes_df) == replica.merge(stale_changes_df) == (0, 0, 0)
    assert (
        list_data_files(lake.root) == merged_files
        and list_partition_files(lake, APRIL) == april_files
    )
    assert collect_sorted_rows(
        replica.read(), "order_id", "status", "last_change_id"
    ) == [
        (1, "completed", None),
        (2, None, 1),
        (4, "completed", 3),
    ]


def test_repeated_upsert_is_noop_but_still_removes_new_duplicates(spark, lake):
    def make_lake_orders(*overrides):
        return make_df(spark, TABLES["lake_orders"], *overrides)

    duplicate = {"order_id": 1, "ordered_at": APRIL}
    om.write_monthly_snapshots(
        make_lake_orders(duplicate, duplicate, {"ordered_at": MAY}), lake
    )
    extracts_df = make_df(
        spark, TABLES["order_extracts"], {"order_id": 8}, {"status": "pending"}
    )
    assert maintenance.upsert_extracts(lake, extracts_df) == [APRIL, JULY]
    mtimes_before = get_modification_times(lake)
    assert maintenance.upsert_extracts(lake, extracts_df) == []
    assert get_modification_times(lake) == mtimes_before

    redated_order = {"order_id": 3, "ordered_at": JUNE, "processed_at": "2026-07-20"}
    om.write_monthly_snapshots(make_lake_orders(redated_order), lake)
    maintenance.upsert_extracts(lake, extracts_df)
    assert collect_sorted_rows(
        lake.read(ORDERS), "order_id", F.month("ordered_at")
    ) == [(1, 4), (3, 6), (8, 7)]


def test_refresh_preserves_columns_missing_from_change_feed(spark, any_lake):
    customers_df = customers(spark, {})
    export_history(
        orders(spark, {}, {}, {}).withColumn("channel", F.lit("web")),
        customers_df,
        any_lake,
    )
    amount_change = {"order_id": 1, "total_amount": 700}
    date_change = {"order_id": 2, "ordered_at": MAY}
    changes_df = changes(spark, amount_change, date_change, {"order_id": 4})
    maintenance.refresh_changed_months(any_lake, changes_df, customers_df)
    actual = any_lake.read(any_lake.schema())
    actual = collect_sorted_rows(actual, "order_id", "month", "total_amount", "channel")
    assert actual == [
        (1, 7, 700, "web"),
        (2, 5, 10, "web"),
        (3, 7, 10, "web"),
        (4, 7, 10, None),
    ]


@pytest.mark.parametrize("pieces", [[range(1, 8)], [[2, 4, 7], [1, 3, 6], [5, 1, 3]]])
def test_multi_batch_merge_matches_single_batch_merge(spark, lake, pieces):
    events = [(1, "update"), (1, "delete"), (2, "insert"), (2, "delete")]
    events += [(3, "insert"), (3, "delete"), (3, "insert")]
    changes_df = changes(
        spark, *({"order_id": order_id, "op": op} for order_id, op in events)
    )
    replica = OrderReplica(lake)
    replica.load(orders(spark, {}))
    counts = [
        replica.merge(changes_df.where(F.col("change_id").isin(*batch)))
        for batch in pieces
    ]
    assert collect_sorted_rows(replica.read(), "order_id", "last_change_id") == [(3, 7)]
    assert counts == [(1, 0, 1)] + [(0, 0, 0)] * (len(pieces) - 1)


@pytest.mark.parametrize("zone", ["Pacific/Auckland", "America/Los_Angeles"])
def test_maintenance_jobs_can_be_chained(spark, lake, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    existing_rows = [
        {"ordered_at": APRIL, "processed_at": "2026-07-16 00:00:00"},
        {"ordered_at": MAY, "processed_at": "2026-07-15 23:59:59"},
    ]
    om.write_monthly_snapshots(
        make_df(spark, TABLES["lake_orders"], *existing_rows), lake
    )
    request = om.ExportRequest(run_date=date(2026, 7, 29))
    om.export_orders(
        orders(spark, {"order_id": 3}), customers(spark, {}), lake, request
    )

    extracts_df = make_df(spark, TABLES["order_extracts"], {}, {"ordered_at": JUNE})
    assert maintenance.upsert_extracts(lake, extracts_df) == [JUNE]
    erasure_ids_df = table(spark, "customer_id bigint", [[1]])
    assert maintenance.erase_customers(lake, erasure_ids_df) == [APRIL, MAY, JUNE, JULY]
    maintenance.compact_lake(lake)

    stored_df = lake.read(lake.schema())
    assert collect_sorted_rows(stored_df, "order_id", F.month("ordered_at")) == [
        (1, 4),
        (2, 6),
        (3, 7),
    ]
    assert (
        stored_df.where("processed_at = TIMESTAMP '2026-07-16 00:00:00Z'").count() == 1
    )
    all_files_df = spark.read.schema("full_name string").parquet(lake.uri)
    assert collect_sorted_rows(all_files_df, "full_name") == [(None,)] * 4


def test_batch_jobs_reject_stream_owned_lake_without_modifying_it(
    spark, lake, tmp_path
):
    customers_df = customers(spark, {})
    orders(spark, {}).write.parquet(f"{tmp_path}/inbox")
    stream_job = ContinuousExport(f"{tmp_path}/job", customers_df, lake)
    stream_job.start(
        spark.readStream.schema(ORDERS).parquet(f"{tmp_path}/inbox")
    ).awaitTermination()
    mtimes_before = get_modification_times(lake)
    for batch_job, *args in [
        (maintenance.erase_customers, lake, customers_df),
        (maintenance.compact_lake, lake),
        (
            maintenance.upsert_extracts,
            lake,
            make_df(spark, TABLES["order_extracts"], {}),
        ),
        (
            maintenance.refresh_changed_months,
            lake,
            changes(spark, {"order_id": 1}),
            customers_df,
        ),
        (export_history, orders(spark, {}), customers_df, lake),
    ]:
        with pytest.raises(StreamOwnedDatasetError):
            batch_job(*args)
    assert (
        get_modification_times(lake) == mtimes_before
        and stream_job.result().count() == 1
    )
