"""Reconciliation checks between the lake and the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import format_month, month_start
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.functions.rules import has_name, is_completed
from ordermill.operators.extraction import (
    filter_dated_orders,
    select_publishable_orders,
    with_customers,
)
from ordermill.schemas import EXTRACT_COLUMNS, MONEY_TOTAL


def reconcile_lake_with_source(
    lake_orders: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find 'missing', 'stale', 'repeated' or 'different' orders in the months the lake covers."""
    payload = F.struct(*(name for name in EXTRACT_COLUMNS if name != "order_id"))
    actual = lake_orders.groupBy("order_id").agg(
        F.count("*").alias("lake_rows"),
        F.sum("total_amount").alias("lake_amount"),
        F.any_value(payload).alias("stored"),
    )
    # Safe to broadcast: only one row per month.
    lake_months = F.broadcast(
        lake_orders.select(month_start("ordered_at").alias("month")).distinct()
    )
    source_orders = orders.join(
        lake_months, month_start("ordered_at") == F.col("month"), "left_semi"
    )
    expected = select_publishable_orders(source_orders, customers).select(
        "order_id", payload.alias("expected")
    )
    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "stale")
        .when(F.col("lake_rows") > 1, "repeated")
        .when(F.col("stored") != F.col("expected"), "different")
    )
    amount_diff = null_to_zero("lake_amount") - null_to_zero("expected.total_amount")
    return (
        actual.join(expected, "order_id", "full")
        .where(finding.isNotNull())
        .select(
            "order_id",
            finding.alias("finding"),
            null_to_zero("lake_rows").alias("lake_rows"),
            amount_diff.cast(MONEY_TOTAL).alias("amount_gap"),
        )
    )


def find_missing_day_ranges(
    lake_orders: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Find date ranges to backfill: days with publishable orders but no rows in the lake.

    Days without publishable orders are not counted and do not split a range.
    """
    day = F.to_date("ordered_at").alias("day")
    expected_days = select_publishable_orders(orders, customers).groupBy(day)
    expected_days = expected_days.agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    lake_days = lake_orders.select(day, F.lit(True).alias("present")).distinct()
    return (
        expected_days.join(lake_days, "day", "left")
        .withColumn("run", F.count("present").over(Window.orderBy("day")))
        .where(F.col("present").isNull())
        .groupBy("run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("missing_days"),
            F.sum("orders").alias("orders"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("run")
    )


def compute_unpublished_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Break down the difference between lake revenue and the monthly revenue report by cause.

    The report includes completed orders without validation, while the export drops invalid ones.
    For each month, ``reported - without_name - negative == published``.
    """
    amount = F.col("total_amount")
    has_customer_name = has_name()
    is_published = has_customer_name & (amount >= 0)
    return (
        with_customers(filter_dated_orders(orders).where(is_completed()), customers)
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(
            money_sum(amount).alias("reported"),
            money_sum(F.when(~has_customer_name, amount)).alias("without_name"),
            money_sum(F.when(has_customer_name & (amount < 0), amount)).alias(
                "negative"
            ),
            money_sum(F.when(is_published, amount)).alias("published"),
            (F.count("*") - F.count_if(is_published)).alias("unpublished_orders"),
        )
        .withColumn("month", format_month("month"))
    )
