"""Tests for streaming jobs under out-of-order delivery, failures and restarts."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from ordermill import LakeDataset, read_shop
from ordermill.schemas import TABLES
from ordermill.streaming import queries
from ordermill.streaming.live_reports import LiveMonthlyRevenue, LiveTopCustomers
from ordermill.streaming.monitors import HourlyIntake, OverdueOrders, QualityAlerts
from ordermill.streaming.order_state import OrderUpsert
from ordermill.streaming.ranges import RangeSet
from ordermill.streaming.sessions import OrderSessions
from ordermill.streaming.tables import BatchTable
from tests.building import changes, customers, orders, table
from tests.comparing import collect_sorted_rows

# Job factory for each query, taking a Spark session, a folder, the orders and the customers.
JOBS = {
    queries.stream_order_sessions: lambda spark, folder, *_: OrderSessions(
        spark, folder
    ),
    queries.stream_order_upsert: lambda spark, folder, *_: OrderUpsert(spark, folder),
    queries.stream_hourly_intake: lambda spark, folder, *_: HourlyIntake(spark, folder),
    queries.stream_overdue_orders: lambda spark, folder, *_: OverdueOrders(
        spark, folder
    ),
    queries.stream_quality_alerts: lambda _, folder, *shop_dfs: QualityAlerts(
        folder, shop_dfs[1]
    ),
    queries.stream_monthly_revenue: lambda _, folder, *shop_dfs: LiveMonthlyRevenue(
        folder, shop_dfs[0]
    ),
    queries.stream_top_customers: lambda _, folder, *shop_dfs: LiveTopCustomers(
        folder, *shop_dfs
    ),
}

LATE_INSERTS_SQL = """
    SELECT DISTINCT * FROM order_changes
    WHERE op = 'insert' AND received_at > changed_at + INTERVAL 1 HOUR
"""


def create_out_of_order_stream(spark, tables_dir, table_name, input_dir):
    """Stream a table as two micro-batches that ignore event time and split duplicates across batches."""
    arrow_table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    input_dir.mkdir()
    for batch_id in (0, 1):
        pq.write_table(
            arrow_table.take(list(range(batch_id, len(arrow_table), 2))),
            input_dir / f"{batch_id}.parquet",
        )
    return (
        spark.readStream.schema(TABLES[table_name])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


def test_late_order_merges_two_sessions(spark, tmp_path):
    job = OrderSessions(spark, str(tmp_path))
    initial_orders = [
        {"ordered_at": "2026-07-01 10:00"},
        {"ordered_at": "2026-07-01 11:00"},
    ]
    job.apply(orders(spark, *initial_orders), 0)
    assert collect_sorted_rows(job.result(), "orders") == [(1,), (1,)]
    job.apply(orders(spark, {"ordered_at": "2026-07-01 10:30"}), 1)
    assert collect_sorted_rows(job.result(), "orders", "amount_sum") == [(3, 30)]


def test_overdue_orders_track_event_time_and_late_settlements(spark, tmp_path):
    job = OverdueOrders(spark, str(tmp_path))
    steps = [
        (
            {
                "order_id": 1,
                "op": "insert",
                "status": "pending",
                "changed_at": "2026-08-01",
            },
            [],
        ),
        (
            {"order_id": 2, "status": "pending", "changed_at": "2026-08-03 00:00:01"},
            [(1,)],
        ),
        ({"order_id": 1, "status": "completed", "changed_at": "2026-08-03"}, []),
    ]
    for batch_id, (change, expected_overdue) in enumerate(steps):
        job.apply(changes(spark, change), batch_id)
        assert collect_sorted_rows(job.result(), "order_id") == expected_overdue


def test_overdue_log_retains_only_events_needed_for_out_of_order_insert(
    spark, tmp_path
):
    job = OverdueOrders(spark, str(tmp_path))
    insert = {"order_id": 1, "op": "insert", "status": "pending"}
    settlements = [
        {"order_id": 1, "changed_at": f"2026-08-{day}"} for day in (11, *range(15, 30))
    ]
    job.apply(changes(spark, insert | {"changed_at": "2026-08-12"}, *settlements), 0)
    assert [row.settled_at.day for row in job.result().collect()] == [15]
    assert sorted(row.changed_at.day for row in job.events.read().collect()) == [
        11,
        12,
        15,
    ]
    job.apply(changes(spark, insert | {"changed_at": "2026-08-10"}), 1)
    assert job.result().collect() == []


def test_top_customers_are_reranked_after_refund(spark, tmp_path):
    amounts = {1: 900_000, 2: 600, 3: 600, 4: 550}
    history = [
        {"customer_id": customer_id, "total_amount": amount}
        for customer_id, amount in amounts.items()
    ]
    customers_df = customers(spark, *[{}] * 4)
    job = LiveTopCustomers(
        str(tmp_path), orders(spark, *history * 3), customers_df, limit=1
    )
    job.prepare(changes(spark))
    for batch_id, (status, expected_ids) in enumerate(
        [("refunded", [2, 3]), ("completed", [1])]
    ):
        change = {"change_id": batch_id, "order_id": 1, "status": status}
        job.apply(changes(spark, change), batch_id)
        assert [row.customer_id for row in job.result().collect()] == expected_ids


@pytest.mark.parametrize("count", [0, 3, 500, 70_000])
def test_range_set_covers_all_values_with_bounded_range_count(spark, count):
    values_df = spark.range(count).selectExpr("xxhash64(id) AS id")
    ranges = RangeSet.around(values_df, "id")
    assert len(ranges.lows) == min(count, 128)
    assert all(ranges.overlap(value, value) for (value,) in values_df.collect())
    assert not any(ranges.overlap(high + 1, high + 1) for high in ranges.highs)


class TestBatchTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: table(spark, "key long, value int", pairs)

    @pytest.fixture
    def keyed(self, spark, tmp_path, rows):
        return BatchTable(spark, str(tmp_path), rows().schema, ["key"], "key", fan_in=2)

    def test_compaction_keeps_latest_value_per_key(self, keyed, rows, tmp_path):
        for batch_id in range(7):
            keyed.add(batch_id, rows((0, batch_id), (batch_id + 1, batch_id)))
        assert collect_sorted_rows(keyed.read()) == [
            (0, 6),
            *((n + 1, n) for n in range(7)),
        ]
        assert collect_sorted_rows(keyed.look_up(6, rows((0, 0), (7, 0)))) == [(0, 5)]
        folders = sorted(path.name for path in tmp_path.iterdir())
        assert folders == [
            f"batches_{batch_range}"
            for batch_range in ("0_3", "4_4", "4_5", "5_5", "6_6")
        ]

    def test_reports_superseded_folders_from_previous_run(self, keyed, rows, tmp_path):
        (tmp_path / "batches_-1_0").mkdir()
        for batch_id in range(4):
            keyed.replace(batch_id, rows((0, batch_id)))
        assert keyed.superseded() == [f"{tmp_path}/batches_-1_0"]

    def test_batch_append_is_idempotent(self, keyed, rows):
        append_only_table = replace(keyed, keys=())
        for batch_id in (0, 0, 1, 1, 2):
            append_only_table.add(batch_id, rows((0, batch_id)))
        assert collect_sorted_rows(append_only_table.read()) == [(0, 0), (0, 1), (0, 2)]

    def test_read_ignores_uncommitted_batch(self, keyed, rows, tmp_path):
        rows((1, 1)).write.parquet(str(tmp_path / "batches_0_0"))
        assert keyed.read().collect() == []
