"""Resumable, batched backfill of the full order history."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from ordermill import files
from ordermill.functions.dates import month_start
from ordermill.lake.dataset import LakeDataset, collect_distinct_dates
from ordermill.lake.snapshots import write_monthly_snapshots
from ordermill.operators.curation import curate_orders, valid_completed
from ordermill.operators.extraction import (
    Orders,
    fetch_orders,
    filter_sales,
    with_customers,
)

log = logging.getLogger(__name__)


def backfill_history(
    orders: Orders,
    customers: DataFrame,
    lake: LakeDataset,
    name: str = "history",
    months_per_step: int = 24,
    stop_after_months: int | None = None,
) -> list[date]:
    """Write the pending monthly snapshots for the backfill ``name``, oldest first.

    Each batch checkpoints its last month only after its snapshots are committed. Rerunning with the
    same name resumes after that month and overwrites any partial output from a failed batch; a new
    name starts over. ``stop_after_months`` ends the call early, to fit a maintenance window.

    The source is queried once for the months with sales, then once per batch for only its months.
    Returns the months that are still pending.
    """
    checkpoint_dir = f"{lake.uri}/_backfills/{name}"
    done = [
        uri.rpartition("/")[2]
        for uri in files.find(lake.spark, f"{checkpoint_dir}/[0-9]*")
    ]
    resume_at = _next_month(date.fromisoformat(done[-1])) if done else None
    if done and resume_at is None:
        return []

    remaining_sales = filter_sales(fetch_orders(lake.spark, orders, resume_at))
    pending_months = collect_distinct_dates(remaining_sales, month_start("ordered_at"))
    run_months = pending_months[:stop_after_months]
    for start in range(0, len(run_months), months_per_step):
        batch = run_months[start : start + months_per_step]
        batch_orders = fetch_orders(
            lake.spark, orders, batch[0], _next_month(batch[-1])
        )
        extract = with_customers(batch_orders, customers)
        write_monthly_snapshots(valid_completed(curate_orders(extract)), lake)
        files.write_text(lake.spark, f"{checkpoint_dir}/{batch[-1].isoformat()}")
        log.info("backfill '%s' has finished the month of %s", name, batch[-1])
    return pending_months[len(run_months) :]


def _next_month(month: date) -> date | None:
    """Return the first day of the next month, or ``None`` if it would exceed ``date.max``."""
    return (
        (month + timedelta(days=31)).replace(day=1)
        if month < date.max.replace(day=1)
        else None
    )
