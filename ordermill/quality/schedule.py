"""Simulate what export runs would extract, publish and overwrite, in one pass over the orders.

The runs' extraction windows overlap, so a direct join would duplicate each order many times. Orders
are pre-aggregated into buckets that never span a window boundary, and the runs are joined to those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import min_date, format_month, month_number, month_start
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.operators.extraction import DEFAULT_DAYS_BACK, with_customers
from ordermill.plans.daily_export import Outcome
from ordermill.schemas import TIMESTAMP_NTZ
from ordermill.settings import DEFAULT_ENVIRONMENT, ENVIRONMENTS


def simulate_export_runs(
    runs: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each run's expected outcome, rows extracted, and rows and months ready to publish."""
    resolved_runs = _with_defaults(runs)
    is_published = F.col("published")
    run_counts = (
        _join_runs_to_buckets(resolved_runs.where(_is_runnable()), orders, customers)
        .groupBy("run_id")
        .agg(
            F.sum("orders").alias("rows_extracted"),
            F.sum(F.when(is_published, F.col("orders"))).alias("rows_ready"),
            F.size(F.collect_set(F.when(is_published, F.col("month"))))
            .cast("long")
            .alias("months_ready"),
        )
    )
    outcome = (
        F.when(~F.col("env").isin(*ENVIRONMENTS), Outcome.BAD_ENV.value)
        .when(F.col("days_back") <= 0, Outcome.BAD_DAYS.value)
        .when(F.col("rows_extracted").isNull(), Outcome.NO_ORDERS.value)
        .when(F.col("rows_ready").isNull(), Outcome.NONE_READY.value)
        .when(F.col("dry_run"), Outcome.DRY_RUN.value)
        .otherwise(Outcome.WRITTEN.value)
    )
    exit_codes = F.create_map(
        *(F.lit(x) for member in Outcome for x in (member.value, member.exit_code))
    )
    return resolved_runs.join(run_counts, "run_id", "left").select(
        "run_id",
        outcome.alias("outcome"),
        exit_codes[outcome].alias("exit_code"),
        *(null_to_zero(name).alias(name) for name in run_counts.columns[1:]),
    )


def audit_export_schedule(
    runs: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize each environment's snapshots after a schedule of exact-cutoff runs.

    ``rows_lost`` counts orders published by an earlier run and dropped by the month's last overwrite.
    """
    write_runs = _with_defaults(runs).where(_is_runnable() & ~F.col("dry_run"))
    run_order = ("started_at", "run_id")
    bucket_window = Window.partitionBy("env", "month", "latest", "country").orderBy(
        *run_order
    )
    writes = (
        _join_runs_to_buckets(write_runs, orders.where(rules.is_completed()), customers)
        .where("published")
        .withColumn("first_write", F.row_number().over(bucket_window) == 1)
        .groupBy("env", "month", *run_order)
        .agg(
            F.sum("orders").alias("row_count"),
            money_sum("revenue").alias("revenue"),
            F.sum(F.when(F.col("first_write"), F.col("orders"))).alias("new_rows"),
        )
    )

    def last_write_value(col_name: str) -> Column:
        return F.max_by(col_name, F.struct(*run_order))

    return writes.groupBy("env", format_month("month").alias("month")).agg(
        last_write_value("run_id").alias("last_run_id"),
        last_write_value("row_count").alias("row_count"),
        last_write_value("revenue").alias("revenue"),
        F.count("*").alias("writes"),
        (F.sum("new_rows") - last_write_value("row_count")).alias("rows_lost"),
    )


def _with_defaults(runs: DataFrame) -> DataFrame:
    defaults = {
        "days_back": DEFAULT_DAYS_BACK,
        "env": DEFAULT_ENVIRONMENT,
        "dry_run": False,
    }
    return runs.fillna(defaults)


def _is_runnable() -> Column:
    return F.col("env").isin(*ENVIRONMENTS) & (F.col("days_back") > 0)


def _join_runs_to_buckets(
    runs: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each run to the buckets in its window; ``published`` flags those it would write."""
    start_day = F.to_date("started_at")
    days_back = F.least("days_back", F.datediff(start_day, min_date()))
    months = F.sequence(month_number("first_day"), month_number("started_at"))
    run_windows = runs.withColumn("first_day", F.date_sub(start_day, days_back))
    no_country_filter = F.col("countries").isNull() | (F.size("countries") == 0)
    matches_country = no_country_filter | F.array_contains(
        "countries", F.col("country")
    )
    min_window_start = run_windows.agg(F.min("first_day").cast(TIMESTAMP_NTZ)).scalar()
    orders_in_range = orders.where(F.col("ordered_at") >= min_window_start)
    return (
        _aggregate_order_buckets(
            orders_in_range, customers, runs.select("started_at").distinct()
        )
        .withColumns({"month": month_start("day"), "month_number": month_number("day")})
        .join(run_windows.withColumn("month_number", F.explode(months)), "month_number")
        .where(
            (F.col("day") >= F.col("first_day"))
            & (F.col("latest") < F.col("started_at"))
        )
        .withColumn("published", F.col("ready") & matches_country)
    )


def _aggregate_order_buckets(
    orders: DataFrame, customers: DataFrame, run_starts: DataFrame
) -> DataFrame:
    """Aggregate orders by country, publishability and time interval.

    Extraction windows begin at midnight and end when a run starts, so intervals split only there.
    """
    start_day = F.to_date("started_at")
    ordered_at = F.col("ordered_at")
    previous_start = F.lag("started_at").over(
        Window.partitionBy(start_day).orderBy("started_at")
    )
    intervals = run_starts.withColumn(
        "since", F.coalesce(previous_start, start_day.cast(TIMESTAMP_NTZ))
    )
    in_interval = (ordered_at >= F.col("since")) & (ordered_at < F.col("started_at"))
    is_publishable = rules.is_valid(F.col("total_amount")) & rules.is_completed()
    return (
        with_customers(orders, customers)
        .withColumn("day", F.to_date(ordered_at))
        .join(intervals, (F.col("day") == start_day) & in_interval, "left")
        .groupBy("day", "since", "country", is_publishable.alias("ready"))
        .agg(
            F.max(ordered_at).alias("latest"),
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
        )
    )
