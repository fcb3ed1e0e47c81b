"""Revenue, status and backlog reports derived from the order change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    min_date,
    format_month,
    month_start,
    seconds_between,
)
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.functions.rules import PENDING, is_completed
from ordermill.operators.changes import (
    COMMIT_ORDER,
    is_delete,
    get_latest_per_key,
    order_states,
)
from ordermill.operators.extraction import filter_dated_orders
from ordermill.operators.quantiles import compute_cumulative_counts, midpoint_median
from ordermill.operators.split_window import SplitWindow, previous
from ordermill.schemas import MONEY_TOTAL

LOOKBACK_CHOICES = (1, 3, 7, 14, 30, 60, 90, 180, 365)


def revenue_restatement(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return monthly revenue before and after changes, with amounts added, removed and repriced."""
    month = F.when(is_completed(), month_start("ordered_at"))
    amount = null_to_zero("total_amount")
    new_month = F.col("new_month")
    new_amount = F.col("new_amount")
    changed_orders = order_states(changes).select(
        "order_id", month.alias("new_month"), amount.alias("new_amount")
    )
    is_same_month = month.eqNullSafe(new_month)
    snapshot_amounts = (
        filter_dated_orders(orders)
        .where(is_completed())
        .join(changed_orders, "order_id", "left")
        .select(
            month.alias("month"),
            amount.alias("revenue_before"),
            # The feed counts every changed order as added, so offset those in an unchanged month.
            F.when(is_same_month, -new_amount).alias("added"),
            F.when(new_amount.isNotNull() & ~is_same_month, amount).alias("removed"),
            F.when(is_same_month, new_amount - amount).alias("repriced"),
        )
    )
    feed_amounts = changed_orders.where(new_month.isNotNull())
    feed_amounts = feed_amounts.select(
        new_month.alias("month"), new_amount.alias("added")
    )
    restated = (
        F.col("revenue_before") + F.col("added") - F.col("removed") + F.col("repriced")
    )
    return (
        snapshot_amounts.unionByName(feed_amounts, allowMissingColumns=True)
        .groupBy("month")
        .agg(*(money_sum(name).alias(name) for name in snapshot_amounts.columns[1:]))
        .withColumns(
            {
                "month": format_month("month"),
                "revenue_after": restated.cast(MONEY_TOTAL),
            }
        )
    )


def lookback_coverage(
    changes: DataFrame, lookbacks: Sequence[int] = LOOKBACK_CHOICES
) -> DataFrame:
    """Count the changes the next day's export would capture and miss for each lookback window.

    Changes are grouped by order and by month in a single pass. An order or month is missed if its
    oldest change is missed, which avoids a distinct count per lookback window.
    """
    age = F.datediff(F.to_date("changed_at"), F.to_date("ordered_at")) + 1
    grouped_changes = (
        filter_dated_orders(changes)
        .where(~is_delete())
        .select(
            "change_id",
            "order_id",
            month_start("ordered_at").alias("month"),
            age.alias("age"),
        )
        .distinct()
        .groupingSets([["age"], ["order_id"], ["month"]], "age", "order_id", "month")
        .agg(F.count("*").alias("changes"), F.max("age").alias("oldest"))
    )

    def build_coverage_struct(days: int) -> Column:
        exceeds_lookback = F.col("oldest") > days
        return F.struct(
            F.lit(days).alias("days_back"),
            null_to_zero(F.sum(F.when(F.col("age") <= days, F.col("changes")))).alias(
                "caught"
            ),
            null_to_zero(F.sum(F.when(F.col("age") > days, F.col("changes")))).alias(
                "missed"
            ),
            F.count(F.when(exceeds_lookback, F.col("order_id"))).alias("missed_orders"),
            F.count(F.when(exceeds_lookback, F.col("month"))).alias("missed_months"),
        )

    return (
        grouped_changes.agg(
            F.array(*map(build_coverage_struct, lookbacks)).alias("choices")
        )
        .select(F.inline("choices"))
        .withColumn(
            "caught_share", F.try_divide("caught", F.col("caught") + F.col("missed"))
        )
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Return the frequency of each state transition and the time spent in the preceding state."""
    state = F.when(is_delete(), "(deleted)").otherwise(
        F.coalesce("status", F.lit("(none)"))
    )
    change_log = changes.select("order_id", *COMMIT_ORDER, state.alias("to_state"))
    transitions = (
        SplitWindow.over(
            change_log.distinct(), ["order_id"], COMMIT_ORDER, spread_like=change_log
        )
        .with_columns(from_state=previous("to_state"))
        .where(~F.col("from_state").eqNullSafe(F.col("to_state")))
        .with_columns(entered_at=previous("changed_at"))
        .where(F.col("from_state").isNotNull())
        .to_frame()
        .withColumn("seconds", seconds_between("entered_at", "changed_at"))
    )
    transition_count = F.col("transitions")
    outgoing_count = F.sum(transition_count).over(Window.partitionBy("from_state"))
    return (
        compute_cumulative_counts(transitions, ["from_state", "to_state"], "seconds")
        .groupBy("from_state", "to_state")
        .agg(
            F.sum("copies").alias("transitions"),
            F.sum(F.col("seconds") * F.col("copies"))
            .cast("double")
            .alias("total_seconds"),
            midpoint_median("seconds").cast("double").alias("median_seconds"),
        )
        .select(
            "from_state",
            "to_state",
            "transitions",
            (transition_count / outgoing_count).alias("share"),
            (F.col("total_seconds") / transition_count).alias("mean_seconds"),
            "median_seconds",
        )
    )


def pending_backlog(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the count, value and age of pending orders at the end of each day in the feed.

    Each pending state emits a positive delta on its start date and a negative delta on its end
    date, so the cost scales with the number of changes rather than orders times days.
    """
    since = F.col("since")
    until = F.col("until")
    is_pending = F.col("pending")
    stale_from = F.greatest(since, F.date_add("order_date", 8))
    becomes_stale = (
        is_pending
        & F.col("order_date").isNotNull()
        & (until.isNull() | (stale_from < until))
    )

    def build_delta(
        day: Column, count: int = 0, stale: int = 0, in_feed: bool = False
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(count).alias("pending_orders"),
            F.lit(stale).alias("older_than_week"),
            F.lit(in_feed).alias("in_feed"),
        )

    deltas = F.array(
        build_delta(F.when(F.col("from_feed"), since), in_feed=True),
        build_delta(F.when(is_pending, since), count=1),
        build_delta(F.when(is_pending, until), count=-1),
        build_delta(F.when(becomes_stale, stale_from), stale=1),
        build_delta(F.when(becomes_stale, until), stale=-1),
    )
    daily_deltas = (
        _build_daily_states(orders, changes)
        .select(F.inline(deltas), "total_amount")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.sum("pending_orders").alias("pending_orders"),
            money_sum(F.col("total_amount") * F.col("pending_orders")).alias(
                "pending_amount"
            ),
            F.sum("older_than_week").alias("older_than_week"),
            F.max(F.when(F.col("in_feed"), F.col("day"))).alias("feed_day"),
        )
    )
    running_window = Window.orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_end = F.date_sub(F.lead("day").over(running_window), 1)
    intervals = daily_deltas.select(
        F.greatest("day", F.min("feed_day").over(full_window)).alias("first"),
        F.least(interval_end, F.max("feed_day").over(full_window)).alias("last"),
        F.count("feed_day").over(full_window).alias("feed_days"),
        F.sum("pending_orders").over(running_window).alias("pending_orders"),
        F.sum("pending_amount")
        .over(running_window)
        .cast(MONEY_TOTAL)
        .alias("pending_amount"),
        F.sum("older_than_week").over(running_window).alias("older_than_week"),
    )
    return intervals.where(
        (F.col("feed_days") > 0) & (F.col("first") <= F.col("last"))
    ).select(
        F.explode(F.sequence("first", "last")).alias("backlog_date"),
        "pending_orders",
        "pending_amount",
        "older_than_week",
    )


def _build_daily_states(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's end-of-day states, valid from ``since`` to ``until`` (exclusive)."""
    is_pending = F.col("status").eqNullSafe(PENDING)
    value_columns = (F.to_date("ordered_at").alias("order_date"), "total_amount")
    change_log = changes.select(
        "order_id",
        F.to_date("changed_at").alias("since"),
        (is_pending & ~is_delete()).alias("pending"),
        *value_columns,
        *COMMIT_ORDER,
    )
    feed_states = get_latest_per_key(
        change_log, ["order_id", "since"], COMMIT_ORDER
    ).drop(*COMMIT_ORDER)
    snapshot_states = orders.where(is_pending).select(
        "order_id",
        min_date().alias("since"),
        is_pending.alias("pending"),
        *value_columns,
    )
    order_window = Window.partitionBy("order_id").orderBy("since", "from_feed")
    return (
        snapshot_states.withColumn("from_feed", F.lit(False))
        .unionByName(feed_states.withColumn("from_feed", F.lit(True)))
        .withColumn("until", F.lead("since").over(order_window))
    )
