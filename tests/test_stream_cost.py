"""Tests that the number of rows read by a small micro-batch does not grow with history size."""

from __future__ import annotations

import pytest

from ordermill.schemas import TABLES
from ordermill.streaming.live_reports import LiveMonthlyRevenue, LiveTopCustomers
from ordermill.streaming.monitors import OverdueOrders
from ordermill.streaming.sessions import OrderSessions
from tests.measuring import count_rows_read


def history(spark, num_orders):
    """Generate orders one minute apart, five per customer, that also serve as CDC insert events."""
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 MINUTE"
    return spark.range(num_orders).selectExpr(
        "id AS change_id",
        "id AS order_id",
        "'insert' AS op",
        *(
            f"{timestamp_expr} AS {name}"
            for name in ("changed_at", "received_at", "ordered_at")
        ),
        "id div 5 AS customer_id",
        "if(id % 5 = 0, 'pending', 'completed') AS status",
        "CAST(501 + 1e6 / (1 + id div 5) AS decimal(12,2)) AS total_amount",
    )


def top_customers(folder, orders):
    customers_df = orders.selectExpr(
        "customer_id", "'Ada Quill' AS full_name", "'PL' AS country"
    )
    return LiveTopCustomers(folder, orders, customers_df.distinct())


JOBS = {
    "revenue": LiveMonthlyRevenue,
    "ranking": top_customers,
    "overdue": lambda folder, orders: OverdueOrders(orders.sparkSession, folder),
    "sessions": lambda folder, orders: OrderSessions(orders.sparkSession, folder),
}


@pytest.mark.parametrize("name", JOBS)
def test_rows_read_per_batch_do_not_scale_with_history(spark, tmp_path, name):
    def measure_batch_rows_read(history_size):
        changes_df = history(spark, history_size + 3).select(
            TABLES["order_changes"].names
        )
        history_df = changes_df.where(f"order_id < {history_size}")
        job = JOBS[name](f"{tmp_path}/{history_size}", history_df)
        job.apply(job.prepare(history_df), 0)
        batch_df = changes_df.where(
            f"order_id >= {history_size} OR order_id IN (701, 9002)"
        )
        return count_rows_read(spark, lambda: job.apply(batch_df, 1))

    rows_read_small = measure_batch_rows_read(20_000)
    rows_read_large = measure_batch_rows_read(200_000)
    print(f"{name}: {rows_read_small} and {rows_read_large} rows read")
    assert 0 < rows_read_large < 1.3 * rows_read_small and rows_read_large < 20_000
