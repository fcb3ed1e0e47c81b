"""Deduplication of change feeds and repeated rows, keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName
from ordermill.schemas import ORDER_VALUE_COLUMNS

# Changes are applied in commit order, regardless of arrival order.
COMMIT_ORDER = ("changed_at", "change_id")

# The equivalent ordering for the output of ``order_states``.
STATE_ORDER = ("last_changed_at", "last_change_id")


def is_delete() -> Column:
    """Return whether the change is a delete. All other operations carry the full new row."""
    return F.col("op") == "delete"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` value.

    This uses an aggregation rather than a window, so a hot key is reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def order_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each order in a batch or streaming change feed."""
    states = changes.select(
        "order_id",
        *(
            F.when(~is_delete(), F.col(name)).alias(name)
            for name in ORDER_VALUE_COLUMNS
        ),
        is_delete().alias("is_deleted"),
        F.col("change_id").alias("last_change_id"),
        F.col("changed_at").alias("last_changed_at"),
    )
    return get_latest_per_key(states, ["order_id"], STATE_ORDER)
