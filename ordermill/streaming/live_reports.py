"""Monthly revenue and VIP reports, maintained incrementally from the order change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start
from ordermill.functions.money import rounded_mean, null_to_zero
from ordermill.functions.rules import is_completed, is_vip
from ordermill.operators.ranking import validate_limit
from ordermill.reports.customers import compute_customer_totals, rank_vips
from ordermill.reports.revenue import build_revenue_report
from ordermill.schemas import (
    COUNT,
    CUSTOMERS,
    DATE,
    ID,
    MONEY,
    MONEY_TOTAL,
    PERCENT,
    TEXT,
    schema,
)
from ordermill.streaming.order_state import RetractionJob
from ordermill.streaming.ranges import RangeSet
from ordermill.streaming.tables import SEED_BATCH_ID

_TIERS_PER_DOUBLING = 16

_TOTALS_SCHEMA = schema(order_count=COUNT, priced_orders=COUNT, total_spent=MONEY_TOTAL)
_REVENUE_SCHEMA = schema(
    month=TEXT, revenue=MONEY_TOTAL, orders=COUNT, mom_growth_pct=PERCENT
)
_VIP_SCHEMA = schema(
    CUSTOMERS, order_count=COUNT, avg_order_value=MONEY, total_spent=MONEY_TOTAL
)


def _compute_deltas(orders: DataFrame, key: Column, sign: Column) -> DataFrame:
    """Return each completed order's signed contribution to the totals for its ``key``."""
    return orders.where(is_completed()).select(
        key,
        sign.alias("order_count"),
        (F.col("total_amount").isNotNull().cast("int") * sign).alias("priced_orders"),
        (null_to_zero("total_amount") * sign).alias("total_spent"),
    )


class LiveMonthlyRevenue(RetractionJob):
    """Overwrites the monthly revenue report after each micro-batch."""

    def __init__(self, folder: str, orders: DataFrame) -> None:
        super().__init__(folder, orders.where(is_completed()))
        self.month = month_start("ordered_at").alias("month")
        self.totals = self.table("totals", schema(_TOTALS_SCHEMA, month=DATE))
        self.report = self.table("report", _REVENUE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.report.is_seeded():
            self._update(
                SEED_BATCH_ID,
                _compute_deltas(self.starting_orders(), self.month, F.lit(1)),
            )
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        revisions = self.revisions(batch, batch_id)
        self._update(batch_id, _compute_deltas(revisions, self.month, F.col("sign")))

    def result(self) -> DataFrame:
        return self.report.read().orderBy(F.asc_nulls_last("month"))

    def _update(self, batch_id: int, deltas: DataFrame) -> None:
        totals = self.totals.accumulate(batch_id, deltas, "month")
        monthly_totals = self.totals.replace(
            batch_id, totals.where(F.col("order_count") > 0)
        ).select(
            "month",
            F.when(F.col("priced_orders") > 0, F.col("total_spent")).alias("revenue"),
            F.col("order_count").alias("orders"),
        )
        self.report.replace(batch_id, build_revenue_report(monthly_totals))


class LiveTopCustomers(RetractionJob):
    """Overwrites the VIP ranking after each micro-batch.

    ``customers`` is read once, on the first run, and stored with the totals. VIPs are also indexed
    by spend ``tier``, so a batch reads only the totals it updates and the top tiers.
    """

    def __init__(
        self, folder: str, orders: DataFrame, customers: DataFrame, limit: int = 25
    ) -> None:
        validate_limit(limit)
        super().__init__(folder, orders.where(is_completed()))
        self.customers = customers.select(CUSTOMERS.names)
        self.limit = limit
        totals_schema = schema(CUSTOMERS, _TOTALS_SCHEMA, tier=ID, former_tier=ID)
        self.totals = self.table(
            "totals", totals_schema, ["customer_id"], index="customer_id"
        )
        vips_schema = schema(_VIP_SCHEMA, tier=ID)
        self.vips = self.table(
            "vips", vips_schema, ["tier", "customer_id"], index="tier"
        )
        self.ranking = self.table(
            "ranking", schema(_VIP_SCHEMA, customer_rank=COUNT, tier=ID)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.ranking.is_seeded():
            totals = compute_customer_totals(self.starting_orders())
            totals = self.customers.join(totals, "customer_id", "left")
            self._update(SEED_BATCH_ID, totals.withColumn("tier", F.lit(None)))
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        deltas = _compute_deltas(
            self.revisions(batch, batch_id), F.col("customer_id"), F.col("sign")
        )
        customer_deltas = deltas.groupBy("customer_id").agg(
            F.struct(*(F.sum(name).alias(name) for name in _TOTALS_SCHEMA.names)).alias(
                "move"
            )
        )
        updates = {
            name: null_to_zero(name) + F.col("move")[name]
            for name in _TOTALS_SCHEMA.names
        }
        totals = self.totals.look_up(batch_id, deltas).join(
            customer_deltas, "customer_id"
        )
        self._update(batch_id, totals.withColumns(updates))

    def result(self) -> DataFrame:
        return self.ranking.read().drop("tier").orderBy("customer_rank", "customer_id")

    def _update(self, batch_id: int, totals: DataFrame) -> None:
        count, priced, spent = map(F.col, _TOTALS_SCHEMA.names)
        tier = F.when(
            is_vip(count, priced, spent), F.floor(_TIERS_PER_DOUBLING * F.log2(spent))
        )
        tier_columns = {"former_tier": F.col("tier"), "tier": tier}
        totals = self.totals.add(batch_id, totals.withColumns(tier_columns))

        # When a customer leaves a tier, write a tombstone (null total_spent) for that tier.
        entry_tier = F.explode(
            F.array_distinct(F.array_compact(F.array("tier", "former_tier")))
        )
        entries = totals.withColumn("listed", entry_tier).withColumns(
            {
                "avg_order_value": rounded_mean(spent, priced),
                "total_spent": F.when(F.col("listed") == F.col("tier"), spent),
                "tier": F.col("listed"),
            }
        )
        self.vips.add(batch_id, entries)
        self.ranking.replace(
            batch_id, rank_vips(self._contenders(batch_id), self.limit)
        )

    def _contenders(self, batch_id: int) -> DataFrame:
        """Read VIPs from the previous ranking's lowest tier up, widening to reach ``limit``."""
        min_tier = self.ranking.read(batch_id).agg(F.min("tier")).first()[0] or 0
        step = 1
        while True:
            vips = self.vips.read(batch_id + 1, RangeSet.between(min_tier)).dropna(
                subset="total_spent"
            )
            if min_tier <= 0 or vips.count() >= self.limit:
                return vips
            min_tier, step = min_tier - step, 4 * step
