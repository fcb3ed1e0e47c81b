"""Data quality checks for issues in the orders table that row-level validation cannot detect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.money import clamp_non_negative, money_sum, null_to_zero
from ordermill.operators.extraction import filter_dated_orders
from ordermill.operators.series import fill_missing_days
from ordermill.operators.split_window import (
    SplitWindow,
    group_sum,
    last_before,
    previous,
    running_sum,
)
from ordermill.schemas import MONEY
from ordermill.workspace import materialize


def _filter_paid_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull() & (F.col("total_amount") > 0))


def audit_customer_references(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Find orphaned or null customer ids in orders, and customers with no orders."""
    order_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("total_amount").alias("amount_sum"),
        F.max("ordered_at").alias("last_ordered_at"),
    )
    finding = (
        F.when(F.col("customer_id").isNull(), "no_customer_id")
        .when(F.col("orders").isNull(), "no_orders")
        .when(F.col("known").isNull(), "unknown_customer")
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("known"))
    return (
        order_totals.join(known_customers, "customer_id", "full")
        .where(finding.isNotNull())
        .select(
            "customer_id",
            finding.alias("finding"),
            null_to_zero("orders").alias("orders"),
            null_to_zero("amount_sum").alias("amount_sum"),
            "last_ordered_at",
        )
    )


def find_unknown_statuses(orders: DataFrame) -> DataFrame:
    """Summarize the orders for each status that fails validation and suggest a correction.

    ``likely_status`` is the known status within edit distance 1 after trimming and lowercasing.
    """
    status = F.col("status")
    normalized = F.lower(F.trim(status))
    fuzzy_matches = (
        F.when(F.levenshtein(normalized, F.lit(name)) <= 1, name)
        for name in rules.KNOWN_STATUSES
    )
    return (
        orders.where(status.isNull() | ~status.isin(*rules.KNOWN_STATUSES))
        .groupBy(status)
        .agg(
            F.coalesce(*fuzzy_matches).alias("likely_status"),
            F.count("*").alias("orders"),
            money_sum(clamp_non_negative("total_amount")).alias("amount_sum"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
    )


def find_double_submitted_orders(
    orders: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders placed at most ``max_gap`` after another with the same customer and amount.

    Duplicates can form a chain. Each references both the previous order and the chain's first order.
    """
    columns = ("order_id", "customer_id", "ordered_at", "total_amount")
    candidates = filter_dated_orders(_filter_paid_orders(orders)).select(*columns)
    is_duplicate = F.coalesce(
        F.col("ordered_at") <= F.col("previous_at") + F.lit(max_gap), F.lit(False)
    )
    return (
        SplitWindow.over(
            candidates, ["customer_id", "total_amount"], ["ordered_at", "order_id"]
        )
        .with_columns(
            previous_at=previous("ordered_at"), previous_order_id=previous("order_id")
        )
        .with_columns(
            original_order_id=last_before(F.when(~is_duplicate, F.col("order_id")))
        )
        .where(is_duplicate)
        .to_frame()
        .drop("previous_at")
    )


def detect_order_amount_outliers(
    orders: DataFrame, min_orders: int = 8, mad_threshold: int = 10
) -> DataFrame:
    """Find orders over ``mad_threshold`` median absolute deviations above the customer's median."""
    paid_orders = _filter_paid_orders(orders).select(
        "order_id", "customer_id", "total_amount"
    )
    deviation = F.col("total_amount") - F.col("median_amount")
    orders_with_median = _with_median(
        paid_orders, F.col("total_amount"), "median_amount", min_orders
    )
    orders_with_median = materialize(orders_with_median, "customer-medians")
    orders_with_mad = _with_median(
        orders_with_median, F.abs(deviation), "median_deviation", min_orders
    )
    mad = F.col("median_deviation")
    return orders_with_mad.where((mad > 0) & (deviation > mad * mad_threshold))


def _with_median(
    orders: DataFrame, value: Column, output_col: str, min_orders: int
) -> DataFrame:
    """Add each customer's lower median of ``value``, dropping customers below ``min_orders``."""
    is_median_row = (F.col("place") * 2 - F.col("count")).between(0, 1)
    return (
        SplitWindow.over(orders, ["customer_id"], [value, "order_id"])
        .with_columns(place=running_sum(F.lit(1)), count=group_sum(F.lit(1)))
        .where(F.col("count") >= min_orders)
        .with_columns(middle=group_sum(F.when(is_median_row, value)))
        .to_frame()
        .select(*orders.columns, F.col("middle").cast(MONEY).alias(output_col))
    )


def detect_order_volume_anomalies(
    orders: DataFrame, run_date: date, weeks: int = 8
) -> DataFrame:
    """Classify each full day's order count against that weekday's median over the prior weeks."""
    daily_counts = filter_dated_orders(orders).groupBy(
        F.to_date("ordered_at").alias("order_date")
    )
    daily_counts = daily_counts.agg(F.count("*").alias("orders"))
    date_window = Window.orderBy("order_date")
    lagged_counts = [
        F.lag("orders", 7 * week).over(date_window) for week in range(1, weeks + 1)
    ]
    history = F.col("history")
    count = F.col("orders")
    baseline = F.col("usual_orders")
    volume_label = (
        F.when(baseline < 3, "too_few")
        .when(count > baseline * 2, "spike")
        .when(count * 2 < baseline, "drop")
        .otherwise("normal")
    )
    return (
        fill_missing_days(
            daily_counts, "order_date", until=run_date - timedelta(days=1)
        )
        .withColumn("history", F.sort_array(F.array(*lagged_counts)))
        .where(history[0].isNotNull())
        .withColumn(
            "usual_orders", (history[(weeks - 1) // 2] + history[weeks // 2]) / 2
        )
        .select("order_date", "orders", "usual_orders", volume_label.alias("verdict"))
    )


def draw_stratified_audit_sample(
    orders: DataFrame, size: int = 200, seed: int = 7
) -> DataFrame:
    """Sample ``size`` orders per size band and status, with weights that sum to the stratum size.

    Selects the orders with the smallest seeded hash of their id, so the sample is uniform and
    independent of row order and retries. Only hashes below a threshold reach the final sort. On
    average 2 * size + 100 orders pass it, and the probability of too few passing is below 1e-40.
    """
    stratum_cols = ["order_size_label", "status_group"]
    is_known_status = F.col("status").isin(*rules.KNOWN_STATUSES)
    labelled = orders.select(
        "order_id",
        rules.size_label("total_amount").alias("order_size_label"),
        F.when(is_known_status, F.col("status"))
        .otherwise("other")
        .alias("status_group"),
        "total_amount",
    )
    # Safe to broadcast: at most 20 rows (4 size bands x 5 status groups).
    stratum_sizes = F.broadcast(
        labelled.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_orders"))
    )
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    population = F.col("stratum_orders")
    hash_rank = F.row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(order_hash, "order_id")
    )
    weight = population / F.least(population, F.lit(size))
    return (
        labelled.join(stratum_sizes, stratum_cols)
        .where((order_hash / 2.0**64 + 0.5) * population <= 2 * size + 100)
        .withColumn("place", hash_rank)
        .where(F.col("place") <= size)
        .select(*labelled.columns, "stratum_orders", weight.alias("weight"))
    )
