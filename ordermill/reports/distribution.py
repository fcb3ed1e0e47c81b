"""Exact distribution statistics for order amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import format_month, month_start
from ordermill.operators.extraction import (
    filter_dated_orders,
    filter_sales,
    with_country,
)
from ordermill.operators.quantiles import compute_cumulative_counts, percentile
from ordermill.operators.split_window import SplitWindow, group_sum, running_sum
from ordermill.workspace import materialize


def order_value_percentiles(
    orders: DataFrame,
    customers: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of sale amounts per country and year."""
    sales = with_country(filter_sales(orders), customers).withColumn(
        "year", F.year("ordered_at")
    )
    return (
        compute_cumulative_counts(sales, ["country", "year"], "total_amount")
        .groupBy("country", "year")
        .agg(
            F.sum("copies").alias("orders"),
            *(
                percentile("total_amount", percent).alias(f"p{percent}")
                for percent in percents
            ),
        )
    )


def order_value_drift(orders: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between order amounts in successive months."""
    priced_orders = filter_dated_orders(orders).where(F.col("total_amount").isNotNull())
    counts = priced_orders.groupBy(
        month_start("ordered_at").alias("month"), "total_amount"
    ).count()
    counts = materialize(counts, "amount-counts")

    # The month pairs are safe to broadcast: only one pair per month.
    previous_month = F.lag("month").over(Window.orderBy("month"))
    month_pairs = (
        counts.select("month")
        .distinct()
        .withColumn("previous_month", previous_month)
        .dropna()
    )
    source_month = F.explode(F.array("month", "previous_month"))
    is_current_month = F.col("side") == F.col("month")
    paired_counts = (
        counts.withColumnRenamed("month", "side")
        .join(F.broadcast(month_pairs.withColumn("side", source_month)), "side")
        .groupBy("month", "previous_month", "total_amount")
        .agg(
            F.sum(F.when(is_current_month, F.col("count"))).alias("later"),
            F.sum(F.when(~is_current_month, F.col("count"))).alias("earlier"),
        )
    )
    cumulative_counts = SplitWindow.over(
        paired_counts, ["month", "previous_month"], ["total_amount"]
    ).with_columns(
        later_so_far=running_sum("later"),
        earlier_so_far=running_sum("earlier"),
        orders=group_sum("later"),
        previous_orders=group_sum("earlier"),
    )
    current_cdf = F.col("later_so_far") / F.col("orders")
    previous_cdf = F.col("earlier_so_far") / F.col("previous_orders")
    return (
        cumulative_counts.to_frame()
        .groupBy("month", "previous_month", "orders", "previous_orders")
        .agg(F.max(F.abs(current_cdf - previous_cdf)).alias("max_gap"))
        .withColumns({name: format_month(name) for name in ("month", "previous_month")})
    )
