"""Named query entry points for the streaming jobs.

Each query replays a full table from the ``tables`` folder through its job, restarting the job
between chunks, and returns the job's final stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import epoch_seconds
from ordermill.lake.dataset import LakeDataset
from ordermill.sources.tables import read_shop, read_table
from ordermill.streaming.export import ContinuousExport
from ordermill.streaming.job import StreamJob
from ordermill.streaming.live_reports import LiveMonthlyRevenue, LiveTopCustomers
from ordermill.streaming.monitors import HourlyIntake, OverdueOrders, QualityAlerts
from ordermill.streaming.order_state import OrderUpsert
from ordermill.streaming.replay import replay
from ordermill.streaming.sessions import OrderSessions
from ordermill.workspace import create_scratch_folder


def _folder(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")


def _replay_orders(job: StreamJob, tables: str) -> DataFrame:
    return replay(job, read_table(job.spark, tables, "shop_orders"), F.col("order_id"))


def _replay_changes(job: StreamJob, tables: str) -> DataFrame:
    received_seconds = epoch_seconds("received_at")
    return replay(job, read_table(job.spark, tables, "order_changes"), received_seconds)


def stream_order_export(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming export, writing each valid completed order to the lake exactly once."""
    customers = read_table(spark, tables, "shop_customers")
    job = ContinuousExport(_folder(spark), customers, LakeDataset.scratch(spark))
    return _replay_orders(job, tables)


def stream_order_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Group incoming orders into sessions that end after more than 30 minutes of inactivity."""
    return _replay_orders(OrderSessions(spark, _folder(spark)), tables)


def stream_order_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each order's latest state, handling late, out-of-order and duplicate changes."""
    return _replay_changes(OrderUpsert(spark, _folder(spark)), tables)


def stream_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update the monthly revenue report from the change feed."""
    job = LiveMonthlyRevenue(_folder(spark), read_table(spark, tables, "shop_orders"))
    return _replay_changes(job, tables)


def stream_top_customers(
    spark: SparkSession, tables: str, limit: int = 25
) -> DataFrame:
    """Incrementally update the top VIP customers from the change feed."""
    job = LiveTopCustomers(_folder(spark), *read_shop(spark, tables), limit)
    return _replay_changes(job, tables)


def stream_hourly_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Count new orders per hour, dropping duplicates and tracking late arrivals separately."""
    return _replay_changes(HourlyIntake(spark, _folder(spark)), tables)


def stream_quality_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert when more than 25% of order changes in a 24-hour sliding window are invalid."""
    job = QualityAlerts(_folder(spark), read_table(spark, tables, "shop_customers"))
    return _replay_changes(job, tables)


def stream_overdue_orders(spark: SparkSession, tables: str) -> DataFrame:
    """List the new orders that were not settled within 48 hours."""
    return _replay_changes(OverdueOrders(spark, _folder(spark)), tables)
