"""Health metrics for the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import seconds_between
from ordermill.operators.quantiles import compute_cumulative_counts, percentile


def compute_feed_delivery_lag(
    changes: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Compute delivery lag statistics per commit date, with lag rounded up to whole seconds.

    Use this to detect feed stalls and to decide how long to wait for a day's late-arriving data.
    """
    lag = (
        F.ceil(seconds_between("changed_at", "received_at")).cast("bigint").alias("lag")
    )
    change_lags = changes.select(
        "change_id", F.to_date("changed_at").alias("change_date"), lag
    )
    late_count = F.when(F.col("lag") > late_after_seconds, F.col("copies")).otherwise(0)
    return (
        compute_cumulative_counts(change_lags.distinct(), ["change_date"], "lag")
        .groupBy("change_date")
        .agg(
            F.sum("copies").alias("changes"),
            F.sum(late_count).alias("late_changes"),
            percentile("lag", 50).alias("median_seconds"),
            percentile("lag", 99).alias("p99_seconds"),
            F.max("lag").alias("max_seconds"),
        )
    )
