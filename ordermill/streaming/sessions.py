"""Sessionization of each customer's orders by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import epoch_seconds
from ordermill.functions.money import clamp_non_negative
from ordermill.operators.extraction import filter_dated_orders
from ordermill.operators.joins import build_id_lookup
from ordermill.schemas import COUNT, ID, MONEY_TOTAL, TIMESTAMP_NTZ, schema
from ordermill.streaming.job import TableJob
from ordermill.streaming.ranges import RangeSet

_SESSION_SCHEMA = schema(
    customer_id=ID,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    orders=COUNT,
    amount_sum=MONEY_TOTAL,
)


class OrderSessions(TableJob):
    """Maintains each customer's sessions. A late order can extend a session or merge two.

    Spark's session windows would drop late orders and send all of a hot key's orders to one task.
    Instead, each batch is pre-aggregated into time slots of length ``gap``, which cannot span two
    sessions. This leaves at most one row per customer and slot, regardless of order volume.
    Sessions are indexed by time, so a batch reads only those overlapping its own or adjacent slots.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = self.table(
            "sessions",
            schema(_SESSION_SCHEMA, first_slot=ID, last_slot=ID),
            ["customer_id", "session_start"],
            index="first_slot",
            index_end="last_slot",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible_orders = filter_dated_orders(stream).where(
            F.col("customer_id").isNotNull()
        )
        return eligible_orders.select("customer_id", "ordered_at", "total_amount")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        slot_totals = batch.groupBy("customer_id", self._slot("ordered_at")).agg(
            F.min("ordered_at").alias("session_start"),
            F.max("ordered_at").alias("session_end"),
            F.count("*").alias("orders"),
            F.sum(clamp_non_negative("total_amount")).alias("amount_sum"),
        )
        slot_ranges = RangeSet.around(batch, self._slot("ordered_at"), margin=1)
        stored = self.sessions.read(
            batch_id, slot_ranges, build_id_lookup(batch, "customer_id")
        )
        partial_sessions = (
            stored.where(F.col("orders").isNotNull())
            .select(*_SESSION_SCHEMA.names, F.lit(False).alias("is_new"))
            .unionByName(
                slot_totals.select(*_SESSION_SCHEMA.names, F.lit(True).alias("is_new"))
            )
        )
        slots = {
            "first_slot": self._slot("session_start"),
            "last_slot": self._slot("session_end"),
        }
        self.sessions.add(
            batch_id, self._changed_sessions(partial_sessions).withColumns(slots)
        )

    def result(self) -> DataFrame:
        return (
            self.sessions.read()
            .where(F.col("orders").isNotNull())
            .select(_SESSION_SCHEMA.names)
        )

    def _slot(self, timestamp_col: str) -> Column:
        micros = (epoch_seconds(timestamp_col) * 10**6).cast("long")
        gap_micros = self.gap // timedelta(microseconds=1)
        return F.call_function(
            "div", micros - F.pmod(micros, gap_micros), F.lit(gap_micros)
        )

    def _changed_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Return changed sessions, plus tombstones (null ``orders``) for those merged into them."""
        start = F.col("session_start")
        merged_start = F.col("opened")
        window = Window.partitionBy("customer_id").orderBy(start, "is_new")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = previous_end.isNull() | (
            start > previous_end + F.lit(self.gap)
        )
        is_superseded = ~F.col("is_new") & (start != merged_start)
        starts = F.when(is_superseded, F.array(merged_start, start)).otherwise(
            F.array(merged_start)
        )
        is_live = start == merged_start
        return (
            partial_sessions.withColumn("opens", starts_session)
            .withColumn("opened", F.max(F.when(F.col("opens"), start)).over(window))
            .withColumn("session_start", F.explode(starts))
            .groupBy("customer_id", "session_start")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum(F.when(is_live, F.col("orders"))).alias("orders"),
                F.sum(F.when(is_live, F.col("amount_sum"))).alias("amount_sum"),
                F.bool_or(F.col("is_new") | ~is_live).alias("changed"),
            )
            .where("changed")
        )
