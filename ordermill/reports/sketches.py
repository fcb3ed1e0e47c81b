"""Approximate reports using bounded-size sketches built in a single pass over the orders."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import format_month, month_number, month_start
from ordermill.operators.extraction import (
    filter_dated_orders,
    filter_purchases,
    filter_sales,
)
from ordermill.schemas import MONEY

# A sketch is exact up to 2**14 buyers (128 KiB). Beyond that its standard error is 0.8%.
BUYER_SKETCH_BITS = 14

# Number of salt buckets used to pre-aggregate a month's per-task sketches before the final merge.
_MERGE_SALT_BUCKETS = 128


def _order_month() -> Column:
    return month_start("ordered_at").alias("month")


def _group_by_month_and_salt(orders: DataFrame) -> GroupedData:
    salt = F.pmod(F.spark_partition_id(), _MERGE_SALT_BUCKETS)
    return orders.withColumn("lane", salt).groupBy(_order_month(), "lane")


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the purchase count and a theta sketch of buyer IDs for each month.

    Materialize this table once; it is sufficient to compute any union or intersection of months.
    """
    partial_sketch = F.theta_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias(
        "buyers"
    )
    merged_sketch = F.theta_union_agg("buyers", BUYER_SKETCH_BITS).alias("buyers")
    return (
        _group_by_month_and_salt(filter_purchases(orders))
        .agg(F.count("*").alias("orders"), partial_sketch)
        .groupBy("month")
        .agg(F.sum("orders").alias("orders"), merged_sketch)
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Return order counts and estimated distinct buyers per month, per year and overall ('all')."""
    periods = F.array(
        format_month("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    buyer_count = F.theta_sketch_estimate(
        F.theta_union_agg("buyers", BUYER_SKETCH_BITS)
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("orders").alias("orders"), buyer_count.alias("buyers"))
    )


def estimate_returning_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the buyer intersection and union for each pair of months."""
    indexed = sketches.withColumn("number", month_number("month"))
    # Pairing runs in a single task, so use only month indexes and join sketches after repartitioning.
    month_pairs = (
        indexed.select(
            "number", F.max("number").over(Window.partitionBy()).alias("last")
        )
        .where(F.col("number") < F.col("last"))
        .select("number", F.explode(F.sequence(F.col("number") + 1, "last")))
        .toDF("earlier_number", "number")
        .join(indexed, "number", "left_semi")
        .repartition(
            int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    )
    earlier_sketches = indexed.select("number", format_month("month"), "buyers")
    earlier_sketches = earlier_sketches.toDF(
        "earlier_number", "earlier_month", "earlier_buyers"
    )
    pairs_with_earlier = month_pairs.join(earlier_sketches, "earlier_number")
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier_buyers", "buyers")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("earlier_buyers", "buyers", BUYER_SKETCH_BITS)
    )
    return pairs_with_earlier.join(indexed, "number").select(
        "earlier_month",
        format_month("month").alias("later_month"),
        F.least(intersection_size, union_size).alias("shared_buyers"),
        union_size.alias("either_buyers"),
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly sale amount percentiles with relative rank error at most 1/``accuracy``."""
    # Summarize each salt bucket with evenly spaced quantiles that represent equal shares of its rows.
    probabilities = F.lit((np.arange(accuracy) + 0.5) / accuracy)
    quantiles = F.percentile_approx("total_amount", probabilities, 2 * accuracy)
    month_window = Window.partitionBy("month")
    scaled_rank = F.sum("rows").over(month_window.orderBy("amount")) * 100
    amounts = [
        F.min(F.when(F.col("reached") >= F.col("weight") * percentile, F.col("amount")))
        for percentile in percentiles
    ]
    return (
        _group_by_month_and_salt(filter_sales(orders))
        .agg(F.count("*").alias("rows"), quantiles.alias("quantiles"))
        .select("month", "rows", F.explode("quantiles").alias("amount"))
        .withColumns(
            {"reached": scaled_rank, "weight": F.sum("rows").over(month_window)}
        )
        .groupBy("month", F.expr(f"weight div {accuracy}").alias("orders"))
        .agg(F.array(amounts).alias("amounts"))
        .select(
            "month",
            "orders",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "amounts")),
        )
        .select(
            format_month("month").alias("month"),
            F.col("key").alias("percentile"),
            "orders",
            F.col("value").cast(MONEY).alias("amount"),
        )
    )


def find_heavy_hitter_customers(
    orders: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Estimate which customers place at least ``min_share`` of a month's orders.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. It is
    sized to keep the error within ``min_share / 4``, and the reporting threshold is
    ``0.75 * min_share``. No heavy hitter is missed, and no customer below ``min_share / 2`` is
    reported.
    """
    top_k = round(2 / min_share)
    num_counters = round(20 / min_share)
    partial_sketch = F.expr(f"approx_top_k_accumulate(customer_id, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_customers = F.expr(f"approx_top_k_estimate({merge_sql}, {top_k})")
    return (
        _group_by_month_and_salt(
            filter_dated_orders(orders).where(F.col("customer_id").isNotNull())
        )
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("orders"))
        .groupBy("month")
        .agg(top_customers.alias("heaviest"), F.sum("orders").alias("month_orders"))
        .select(
            format_month("month").alias("month"),
            F.inline("heaviest").alias("customer_id", "estimated_orders"),
            "month_orders",
        )
        .where(F.col("estimated_orders") >= F.col("month_orders") * (0.75 * min_share))
    )
