"""Additional exports: full history, caller-supplied extracts, the VIP list and atomic releases."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ordermill.lake.dataset import LakeDataset
from ordermill.lake.releases import Release, ReleasedDataset
from ordermill.lake.snapshots import (
    write_daily_partitions,
    write_monthly_snapshots,
    write_parquet,
)
from ordermill.operators.curation import curate_orders, valid_completed
from ordermill.operators.extraction import extract_orders_since, with_customers
from ordermill.reports.customers import compute_customer_totals, select_vip_customers

VIP_LIST_COLUMNS = ("customer_id", "full_name", "country", "order_count", "total_spent")


def export_history(
    orders: DataFrame, customers: DataFrame, lake: LakeDataset
) -> list[str]:
    """Publish all valid completed orders as monthly snapshots in a single write."""
    publishable = valid_completed(curate_orders(with_customers(orders, customers)))
    return write_monthly_snapshots(publishable, lake)


def export_extracts(
    extracts: DataFrame, lake: LakeDataset, countries: Collection[str] | None = None
) -> list[str]:
    """Publish each extract's valid completed orders, partitioned by ``extracted_on``."""
    publishable = valid_completed(curate_orders(extracts, countries))
    return (
        []
        if publishable.isEmpty()
        else write_daily_partitions(publishable, lake, "extracted_on")
    )


def publish_vip_list(orders: DataFrame, customers: DataFrame, uri: str) -> bool:
    """Overwrite ``uri`` with all VIP customers, skipping the write if there are none."""
    vips = select_vip_customers(compute_customer_totals(orders), customers).select(
        *VIP_LIST_COLUMNS
    )
    return write_parquet(vips, uri)


def publish_release(
    orders: DataFrame,
    customers: DataFrame,
    dataset: ReleasedDataset,
    since: date = date.min,
) -> Release:
    """Atomically replace the snapshots for the month of ``since`` and all later months.

    A month in that range that no longer has publishable orders becomes empty.
    """
    started_at = datetime.now(UTC)
    first_month = since.replace(day=1)
    extract = extract_orders_since(orders, customers, first_month)
    publishable = valid_completed(curate_orders(extract, processed_at=started_at))
    release = dataset.stage(publishable, started_at, complete_from=first_month)
    dataset.commit(release)
    return release
