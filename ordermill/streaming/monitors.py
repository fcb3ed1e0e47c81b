"""Monitors for the order change feed: hourly intake, data quality and overdue settlements."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions import rules
from ordermill.functions.dates import epoch_seconds, hour_start
from ordermill.functions.money import clamp_non_negative, money_sum
from ordermill.operators.changes import is_delete
from ordermill.operators.joins import join_totals
from ordermill.schemas import (
    COUNT,
    FLAG,
    ID,
    MONEY_TOTAL,
    TABLES,
    TIMESTAMP_NTZ,
    schema,
)
from ordermill.streaming.job import TableJob, deduplicate_stream
from ordermill.streaming.ranges import RangeSet
from ordermill.workspace import cached

_HOURLY_INTAKE_SCHEMA = schema(
    hour_start=TIMESTAMP_NTZ,
    orders=COUNT,
    amount_sum=MONEY_TOTAL,
    high_value_orders=COUNT,
    late_orders=COUNT,
)
_QUALITY_WINDOW_SCHEMA = schema(
    window_start=TIMESTAMP_NTZ, changes=COUNT, invalid_changes=COUNT, alert=FLAG
)
_EVENT_SCHEMA = schema(
    order_id=ID, changed_at=TIMESTAMP_NTZ, creates=FLAG, settles=FLAG
)
_DEADLINE_SCHEMA = schema(
    order_id=ID,
    created_at=TIMESTAMP_NTZ,
    due_at=TIMESTAMP_NTZ,
    settled_at=TIMESTAMP_NTZ,
)


class HourlyIntake(TableJob):
    """Aggregates new order counts and amounts by hour, routing late rows to the ``late`` table.

    Lateness compares each row's delivery time with its commit time, so it is independent of batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, folder)
        self.late_after = late_after
        self.hours = self.table("hours", _HOURLY_INTAKE_SCHEMA)
        self.late = self.table("late", TABLES["order_changes"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.where(F.col("op") == "insert"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > F.col("changed_at") + F.lit(self.late_after)
        with cached(batch):
            self.late.add(batch_id, batch.where(is_late))
            deltas = batch.groupBy(hour_start("changed_at").alias("hour_start")).agg(
                F.count_if(~is_late).alias("orders"),
                money_sum(F.when(~is_late, clamp_non_negative("total_amount"))).alias(
                    "amount_sum"
                ),
                F.count_if(~is_late & rules.is_high_value("total_amount")).alias(
                    "high_value_orders"
                ),
                F.count_if(is_late).alias("late_orders"),
            )
            self.hours.replace(
                batch_id, self.hours.accumulate(batch_id, deltas, "hour_start")
            )

    def result(self) -> DataFrame:
        return self.hours.read()


class QualityAlerts(TableJob):
    """Tracks the rate of invalid changes over 24-hour windows that slide every six hours."""

    def __init__(
        self,
        folder: str,
        customers: DataFrame,
        max_invalid_pct: int = 25,
        min_changes: int = 10,
    ) -> None:
        super().__init__(customers.sparkSession, folder)
        self.names = customers.select("customer_id", "full_name")
        self.max_invalid_pct = max_invalid_pct
        self.min_changes = min_changes
        self.windows = self.table("windows", _QUALITY_WINDOW_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_columns = (
            "change_id",
            "changed_at",
            "customer_id",
            "status",
            "total_amount",
        )
        return deduplicate_stream(stream.where(~is_delete()).select(*required_columns))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hourly_counts = (
            batch.join(self.names, "customer_id", "left")
            .groupBy(hour_start("changed_at").alias("hour"))
            .agg(
                F.count("*").alias("changes"),
                F.count_if(~rules.is_valid(F.col("total_amount"))).alias(
                    "invalid_changes"
                ),
            )
        )
        window_start = F.window("hour", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )
        changes = F.col("changes")
        invalid = F.col("invalid_changes")
        deltas = hourly_counts.select(window_start, changes, invalid)
        totals = self.windows.accumulate(batch_id, deltas, "window_start")
        alert = (changes >= self.min_changes) & (
            invalid * 100 > changes * self.max_invalid_pct
        )
        self.windows.replace(batch_id, totals.withColumn("alert", alert))

    def result(self) -> DataFrame:
        return self.windows.read()


class OverdueOrders(TableJob):
    """Detects new orders that were not settled by their deadline, measured in event time.

    Inserts and settlements can arrive out of order, so events that can still affect the result are
    logged by order id. Each unsettled order also registers a timer, indexed by due time. A batch
    reads the expiring timers, then re-evaluates their orders and its own from the event log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=48)
    ) -> None:
        super().__init__(spark, folder)
        self.allowed = timeout
        self.events = self.table("events", _EVENT_SCHEMA, index="order_id")
        self.timers = self.table(
            "timers", schema(order_id=ID, second=ID), index="second"
        )
        self.clock = self.table("clock", schema(now=DecimalType(18, 6)))
        self.deadlines = self.table(
            "deadlines", schema(_DEADLINE_SCHEMA, overdue=FLAG), ["order_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_clock = self.clock.read(batch_id)
        event_times = previous_clock.union(batch.select(epoch_seconds("changed_at")))
        [now] = self.clock.replace(
            batch_id, event_times.agg(F.max("now").alias("now"))
        ).first()
        if now is None:
            return
        [previous_time] = previous_clock.agg(
            F.coalesce(F.max("now"), F.lit(now))
        ).first()

        is_settled = F.col("status").isin(
            rules.COMPLETED, rules.CANCELLED, rules.REFUNDED
        )
        events = batch.select(
            "order_id",
            "changed_at",
            (F.col("op") == "insert").alias("creates"),
            (is_delete() | is_settled).alias("settles"),
        )
        events = events.where("creates OR settles").distinct()
        expiring = self.timers.read(
            batch_id, RangeSet.between(math.floor(previous_time), math.floor(now))
        )
        affected_ids = events.select("order_id").union(expiring.select("order_id"))
        deadlines = self._deadlines_of(
            self.events.look_up(batch_id, affected_ids).union(events)
        )

        due = epoch_seconds("due_at")
        on_time = F.coalesce(F.col("settled_at") <= F.col("due_at"), F.lit(False))
        deadlines = self.deadlines.add(
            batch_id, deadlines.withColumn("overdue", (due < now) & ~on_time)
        )
        pending = deadlines.where((due >= now) & ~on_time)
        self.timers.add(batch_id, pending.withColumn("second", F.floor(due)))

        # New events can only move created_at and settled_at earlier, so drop events after them.
        cutoff = F.when(F.col("settles"), F.coalesce("settled_at", "created_at"))
        after_cutoff = F.col("changed_at") > cutoff.otherwise(F.col("created_at"))
        events = events.join(deadlines, "order_id", "left").where(
            ~after_cutoff.eqNullSafe(True)
        )
        self.events.add(batch_id, events)

    def result(self) -> DataFrame:
        return self.deadlines.read().where("overdue").drop("overdue")

    def _deadlines_of(self, events: DataFrame) -> DataFrame:
        creation_times = events.where("creates").groupBy("order_id")
        creation_times = creation_times.agg(F.min("changed_at").alias("created_at"))
        is_valid_settlement = F.col("settles") & (
            F.col("changed_at") >= F.col("created_at")
        )
        return (
            join_totals(events, creation_times, "order_id")
            # Grouping directly on order_id would tie the join to that partitioning, skew included.
            .groupBy(F.struct("order_id", "created_at").alias("order"))
            .agg(
                F.min(F.when(is_valid_settlement, F.col("changed_at"))).alias(
                    "settled_at"
                )
            )
            .select("order.*", "settled_at")
            .withColumn("due_at", F.col("created_at") + F.lit(self.allowed))
        )
