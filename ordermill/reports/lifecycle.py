"""Customer lifecycle reports: cohorts, activity, order timelines and VIP status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import format_month, month_number, month_start
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.functions.rules import is_vip
from ordermill.operators.extraction import filter_purchases
from ordermill.operators.series import fill_missing_days
from ordermill.operators.split_window import SplitWindow, lead, max_before, running_sum
from ordermill.schemas import MONEY_TOTAL


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts grouped by first purchase month."""
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    return (
        filter_purchases(orders)
        .groupBy("customer_id", month_start("ordered_at").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_customers"), money_sum("spent").alias("revenue")
        )
        .withColumns(
            {
                "cohort_size": F.first("active_customers").over(cohort_window),
                "revenue_so_far": F.sum("revenue").over(cohort_window).cast("double"),
            }
        )
        .select(
            format_month("cohort").alias("cohort_month"),
            (month_number("month") - month_number("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
            (F.col("revenue_so_far") / F.col("cohort_size")).alias(
                "value_per_customer"
            ),
        )
    )


def rolling_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute exact distinct buyer counts per day and for each trailing window in ``window_days``.

    A buyer enters an n-day window with their first order or an order after a gap of more than n
    days, and exits n days after the last order before the next such gap. Running sums of entries
    and exits give the counts without exploding each purchase into every window that contains it.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_before = F.col("pause_before")
    gap_after = F.col("pause_after")
    daily_counts = (
        filter_purchases(orders)
        .select("customer_id", F.to_date("ordered_at").alias("order_date"))
        .distinct()
        .withColumns(
            {
                "pause_before": F.datediff(
                    "order_date", F.lag("order_date").over(customer_window)
                ),
                "pause_after": F.datediff(
                    F.lead("order_date").over(customer_window), "order_date"
                ),
            }
        )
        .groupBy("order_date")
        .agg(
            F.count_if(gap_before.isNull()).alias("new_buyers"),
            F.count("*").alias("buyers_1d"),
            *(
                F.count_if(gap_before.isNull() | (gap_before > n)).alias(
                    f"entering_{n}"
                )
                for n in window_days
            ),
            *(
                F.count_if(gap_after.isNull() | (gap_after > n)).alias(f"pausing_{n}")
                for n in window_days
            ),
        )
    )

    def cumsum(col_name: str, lag_days: int) -> Column:
        frame = Window.orderBy("order_date").rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return null_to_zero(F.sum(col_name).over(frame))

    active_counts = {
        f"buyers_{n}d": cumsum(f"entering_{n}", 0) - cumsum(f"pausing_{n}", n)
        for n in window_days
    }
    series = fill_missing_days(daily_counts, "order_date").withColumns(active_counts)
    return series.select("order_date", "new_buyers", "buyers_1d", *active_counts)


def customer_order_timeline(orders: DataFrame) -> DataFrame:
    """Number each customer's purchases and add the gap in days, cumulative spend and 30-day totals.

    A sliding window frame would re-aggregate 30 days of rows for every order of a hot key. Instead,
    each order emits an event that adds it to a running total and another that subtracts it 30 days
    later. Both sort before order rows with the same timestamp, so those rows see the updated total.
    """
    ordered_at = F.col("ordered_at")
    amount = null_to_zero("total_amount")

    def make_event(timestamp: Column, sign: int) -> Column:
        return F.struct(
            timestamp.alias("at"), F.lit(sign).cast("tinyint").alias("sign")
        )

    events = F.array(
        make_event(ordered_at, 1),
        make_event(ordered_at + F.lit(timedelta(days=30)), -1),
        make_event(ordered_at, 0),
    )
    event_rows = filter_purchases(orders).select(
        "customer_id", "order_id", amount.alias("amount"), F.inline(events)
    )
    is_order = F.col("sign") == 0
    timeline = SplitWindow.over(
        event_rows, ["customer_id"], ["at", is_order, "order_id"]
    ).with_columns(
        order_number=running_sum(is_order.cast("int")),
        previous_at=max_before(F.when(is_order, F.col("at"))),
        spent_so_far=running_sum(F.when(is_order, F.col("amount"))),
        orders_30d=running_sum("sign"),
        spent_30d=running_sum(F.col("amount") * F.col("sign")),
    )
    return (
        timeline.where(is_order)
        .to_frame()
        .select(
            "order_id",
            "customer_id",
            F.col("at").alias("ordered_at"),
            "order_number",
            F.datediff(F.to_date("at"), F.to_date("previous_at")).alias(
                "days_since_previous"
            ),
            F.col("spent_so_far").cast(MONEY_TOTAL),
            "orders_30d",
            F.col("spent_30d").cast(MONEY_TOTAL),
        )
    )


def vip_periods(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's VIP periods, evaluating status after each timestamp's orders."""
    timestamp_totals = (
        filter_purchases(orders)
        .groupBy("customer_id", "ordered_at")
        .agg(
            F.count("*").alias("orders"),
            F.count("total_amount").alias("priced"),
            money_sum("total_amount").alias("spent"),
        )
    )
    metric_cols = ("orders", "priced", "spent")
    is_vip_now = is_vip(*(F.col(f"{name}_so_far") for name in metric_cols))
    was_vip = is_vip(*(F.col(f"{name}_so_far") - F.col(name) for name in metric_cols))
    periods = (
        SplitWindow.over(
            timestamp_totals,
            ["customer_id"],
            ["ordered_at"],
            spread_like=filter_purchases(orders),
        )
        .with_columns(**{f"{name}_so_far": running_sum(name) for name in metric_cols})
        .where(is_vip_now != was_vip)
        .with_columns(vip_to=lead("ordered_at"))
        .where(is_vip_now)
        .to_frame()
    )
    return periods.join(customers.select("customer_id"), "customer_id").select(
        "customer_id",
        F.col("ordered_at").alias("vip_from"),
        "vip_to",
        F.col("orders_so_far").alias("orders_at_start"),
    )
