"""Reports that read the published lake instead of the database."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.dates import start_of_day, format_month, month_start
from ordermill.functions.money import money_sum
from ordermill.functions.rules import size_label
from ordermill.lake.dataset import LakeDataset
from ordermill.operators.changes import get_latest_per_key
from ordermill.schemas import CURATED


def lake_revenue(
    lake: LakeDataset, start_date: date, end_date: date, schema: StructType = CURATED
) -> DataFrame:
    """Aggregate orders, customers and revenue by month, country and size band.

    The date range is inclusive and only its partitions are read. Orders are deduplicated, keeping
    the latest row.
    """
    partitions = [
        day for day in lake.partitions() if start_date.replace(day=1) <= day <= end_date
    ]
    ordered_at = F.col("ordered_at")
    lake_orders = (
        lake.read(schema, partitions)
        .where(ordered_at >= start_of_day(start_date))
        .where(ordered_at < start_of_day(end_date + timedelta(days=1)))
        .select(
            "order_id",
            "customer_id",
            "country",
            "ordered_at",
            "total_amount",
            "processed_at",
        )
    )
    label = size_label("total_amount").alias("order_size_label")
    return (
        get_latest_per_key(lake_orders, ["order_id"], ["processed_at"])
        .groupBy(month_start(ordered_at).alias("month"), "country", label)
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            money_sum("total_amount").alias("revenue"),
        )
        .withColumn("month", format_month("month"))
    )
