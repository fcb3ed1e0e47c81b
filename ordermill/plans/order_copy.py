"""A replica of the orders table, kept up to date from a change feed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start
from ordermill.lake.conversion import cast_to_schema
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.operators.changes import STATE_ORDER, order_states
from ordermill.operators.joins import build_id_lookup
from ordermill.schemas import FLAG, ID, ORDERS, TIMESTAMP_NTZ, schema
from ordermill.workspace import materialize

log = logging.getLogger(__name__)

_REPLICA_SCHEMA = schema(
    ORDERS, last_change_id=ID, last_changed_at=TIMESTAMP_NTZ, is_deleted=FLAG
)
_UNDATED_PARTITION = date(1900, 1, 1)


class MergeCounts(NamedTuple):
    """The number of rows inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def _is_not_deleted() -> Column:
    return ~F.col("is_deleted").eqNullSafe(True)


def _partition_month() -> Column:
    timestamp = F.when(_is_not_deleted(), F.col("ordered_at")).otherwise(
        F.col("last_changed_at")
    )
    return F.coalesce(month_start(timestamp), F.lit(_UNDATED_PARTITION))


@dataclass(frozen=True)
class OrderReplica:
    """Raw orders, partitioned by month so that a merge rewrites only the affected months.

    A deleted order is kept as a tombstone in the month of its deletion, so that an older change
    cannot restore it. Merges are therefore idempotent and independent of batching and order.
    """

    dataset: LakeDataset

    def load(self, orders: DataFrame) -> None:
        """Overwrite the replica with ``orders``."""
        orders = orders.select(ORDERS.names)
        rows = orders.select(cast_to_schema(orders, _REPLICA_SCHEMA))
        self.dataset.rewrite(self.dataset.partitions(), rows, _partition_month())

    def read(self) -> DataFrame:
        """Return non-deleted orders with the id and timestamp of their last change, if any."""
        return (
            self.dataset.read(_REPLICA_SCHEMA)
            .where(_is_not_deleted())
            .drop(PARTITION_DATE, "is_deleted")
        )

    def merge(self, changes: DataFrame) -> MergeCounts:
        """Apply each order's latest change, unless the stored version is the same or newer."""
        effective_changes = self._effective(changes)
        existed = F.col("existed").eqNullSafe(True)
        *row_counts, old_months, new_months = effective_changes.agg(
            F.count_if(~existed & _is_not_deleted()),
            F.count_if(existed & _is_not_deleted()),
            F.count_if(existed & ~_is_not_deleted()),
            F.collect_set(PARTITION_DATE),
            F.collect_set(_partition_month()),
        ).first()
        months = {*old_months, *new_months}
        changed_ids = build_id_lookup(effective_changes, "order_id")
        unchanged = self.dataset.read(_REPLICA_SCHEMA, months).join(
            changed_ids, "order_id", "left_anti"
        )
        upserts = effective_changes.select(unchanged.columns)
        self.dataset.rewrite(months, unchanged.union(upserts), _partition_month())

        counts = MergeCounts(*row_counts)
        log.info("merged into %d months: %s", len(months), counts)
        return counts

    def _effective(self, changes: DataFrame) -> DataFrame:
        """Return the order states that modify the replica, with each order's current partition."""
        version = F.struct(*STATE_ORDER)
        stored = (
            self.dataset.read(_REPLICA_SCHEMA)
            .join(build_id_lookup(changes, "order_id"), "order_id", "left_semi")
            .select(
                "order_id",
                PARTITION_DATE,
                version.alias("stored"),
                _is_not_deleted().alias("existed"),
            )
        )
        states = order_states(changes).join(stored, "order_id", "left")
        is_newer = F.coalesce(version > F.col("stored"), F.lit(True))
        return materialize(states.where(is_newer), "merge")
