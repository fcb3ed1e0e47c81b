"""Maintenance jobs that modify an orders lake in place.

Each job is idempotent and rewrites only the affected months. ``schema`` must list every column of
the lake; by default it is inferred from the files. Partitions that a job empties are retired;
``lake.superseded()`` lists their directories. A lake used as a streaming sink is rejected without
being modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.dates import is_in_dates, format_month, month_start
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.lake.conversion import cast_to_schema, cast_column
from ordermill.lake.dataset import LakeDataset, collect_distinct_dates
from ordermill.lake.layout import PARTITION_DATE
from ordermill.operators.changes import (
    COMMIT_ORDER,
    is_delete,
    get_latest_per_key,
    order_states,
)
from ordermill.operators.curation import (
    curate_orders,
    is_valid_completed,
    valid_completed,
)
from ordermill.operators.extraction import filter_dated_orders, with_customers
from ordermill.operators.joins import build_id_lookup, join_totals
from ordermill.workspace import materialize

# Marker that records the partition versions known to have no duplicate orders among them.
_DEDUPLICATED_MARKER = "free-of-repeats"


def compact_lake(lake: LakeDataset, schema: StructType | None = None) -> DataFrame:
    """Compact daily partitions into monthly snapshots, keeping only the latest row per order.

    The daily partitions are retired only after the snapshots are committed; an interruption in
    between leaves duplicates that the next run removes. Returns each month's row counts before
    and after.
    """
    stored = lake.read(_resolve_lake_schema(lake, schema))
    counts_before = stored.groupBy(month_start(PARTITION_DATE).alias(PARTITION_DATE))
    counts_before = materialize(
        counts_before.agg(F.count("*").alias("rows_before")), "months"
    )
    latest = get_latest_per_key(
        stored.drop(PARTITION_DATE), ["order_id"], ["processed_at"]
    )
    lake.rewrite(lake.partitions(), latest, month_start("ordered_at"))
    return _with_totals_after(counts_before, lake).select(
        lake.path_column(), "rows_before", "rows_after", "revenue_after"
    )


def deleted_customers(customer_changes: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest change is a delete."""
    change_log = customer_changes.select("customer_id", "op", *COMMIT_ORDER)
    latest = get_latest_per_key(change_log, ["customer_id"], COMMIT_ORDER)
    return latest.where(is_delete()).select("customer_id")


def flag_customers(df: DataFrame, customer_ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` that is true if the row's customer is in ``customer_ids``."""
    lookup = customer_ids.select("customer_id", F.lit(True).alias(flag)).distinct()
    joined = join_totals(df, lookup, "customer_id", "left")
    return joined.select(*df.columns, F.col(flag).isNotNull().alias(flag))


def erase_customers(
    lake: LakeDataset, customer_ids: DataFrame, schema: StructType | None = None
) -> list[date]:
    """Set these customers' name and country to null and return the rewritten partitions.

    Retired partitions that are still on disk are also scrubbed, and stay retired.
    """
    all_partitions = sorted([*lake.partitions(), *lake.retired_partitions()])
    schema = _resolve_lake_schema(lake, schema)
    with_pii = lake.read_folders(schema, all_partitions).dropna(
        "all", subset=["full_name", "country"]
    )
    affected_partitions = collect_distinct_dates(
        with_pii.join(customer_ids, "customer_id", "left_semi")
    )
    flagged = flag_customers(
        lake.read_folders(schema, affected_partitions), customer_ids, "_erase"
    )
    redacted_columns = {
        name: F.when(~F.col("_erase"), F.col(name)) for name in ("full_name", "country")
    }
    return lake.replace_files(
        flagged.withColumns(redacted_columns).drop("_erase"), PARTITION_DATE
    )


def upsert_extracts(
    lake: LakeDataset, extracts: DataFrame, schema: StructType | None = None
) -> list[date]:
    """Upsert extracts into monthly snapshots by order id and return the months written.

    The latest row per order is kept; an extract row takes precedence over a stored row from the
    same day. An order is deleted if its latest row is an unpublishable extract row. Rows taken
    from an extract have ``origin`` set to 'extract' and ``processed_at`` set to the extract date.

    Duplicate orders in the lake are deduplicated to their latest row. Only partitions that other
    jobs have written since the last upsert are checked for duplicates.
    """
    schema = schemas.extended(
        _resolve_lake_schema(lake, schema), schemas.schema(origin=schemas.TEXT)
    )
    curated = curate_orders(extracts, processed_at=F.col("extracted_on"))
    curated = curated.withColumn("origin", F.lit("extract"))
    month = F.when(is_valid_completed(), month_start("ordered_at"))
    incoming = curated.select(
        *cast_to_schema(curated, schema), month.alias(PARTITION_DATE)
    )

    checked_versions = lake.recorded(_DEDUPLICATED_MARKER) or {}
    unchecked_partitions = [
        date.fromisoformat(day)
        for day, _ in lake.versions().items() - checked_versions.items()
    ]
    candidate_ids = build_id_lookup(
        incoming.union(lake.read(schema, unchecked_partitions)), "order_id"
    )
    stored = lake.read(schema).join(candidate_ids, "order_id", "left_semi")
    changed = materialize(_find_changed_orders(stored, incoming), "upserts")

    months = F.explode(F.array_append("old_months", F.col("winner")[PARTITION_DATE]))
    affected_months = collect_distinct_dates(
        changed.select(months.alias(PARTITION_DATE))
    )
    written_months = []
    if affected_months:
        unchanged = lake.read(schema, affected_months).join(
            build_id_lookup(changed, "order_id"), "order_id", "anti"
        )
        merged = changed.select("winner.*").unionByName(unchanged)
        written_months = lake.rewrite(affected_months, merged, PARTITION_DATE)
    if affected_months or unchecked_partitions:
        lake.record(_DEDUPLICATED_MARKER, lake.versions())
    return written_months


def _find_changed_orders(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the orders to insert, update, delete or deduplicate.

    The ``winner`` column holds the row to keep, or null for a delete.
    """
    row = F.struct(*incoming.columns)
    is_stored = ~F.col("_incoming")
    processed_date = cast_column(incoming, "processed_at", schemas.DATE)
    sort_key = F.struct(processed_date, "_incoming", "processed_at")
    return (
        incoming.withColumn("_incoming", F.lit(True))
        .unionByName(stored.withColumn("_incoming", F.lit(False)))
        .groupBy("order_id")
        .agg(
            F.max_by(F.when(F.col(PARTITION_DATE).isNotNull(), row), sort_key).alias(
                "winner"
            ),
            F.first(F.when(is_stored, row), ignorenulls=True).alias("old"),
            F.count_if(is_stored).alias("old_rows"),
            F.collect_set(F.when(is_stored, F.col(PARTITION_DATE))).alias("old_months"),
        )
        .where((F.col("old_rows") > 1) | ~F.col("winner").eqNullSafe(F.col("old")))
    )


def refresh_changed_months(
    lake: LakeDataset, changes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Apply a change feed to the export's monthly snapshots, regardless of order age.

    A month is rewritten only if its orders have a net change. Columns missing from the feed
    keep their stored values. Returns one row per month, with the ``action`` taken: 'created',
    'removed', 'rewritten' or 'kept'.
    """
    schema = schemas.extended(_resolve_lake_schema(lake), schemas.CURATED)
    states = materialize(order_states(changes), "order-states")
    changed_ids = build_id_lookup(states, "order_id")
    extract = with_customers(
        filter_dated_orders(states).select(schemas.ORDERS.names), customers
    )
    incoming = valid_completed(curate_orders(extract))
    incoming = incoming.withColumn(PARTITION_DATE, month_start("ordered_at"))

    stored = lake.read(schemas.ORDERS)
    matched = stored.join(changed_ids, "order_id", "left_semi")
    net_changes = (
        matched.withColumn("balance", F.lit(-1))
        .unionByName(incoming.select(*stored.columns, F.lit(1).alias("balance")))
        .groupBy(stored.columns)
        .agg(F.sum("balance").alias("balance"))
    )
    affected_months = collect_distinct_dates(net_changes.where(F.col("balance") != 0))
    counts_before = stored.groupBy(PARTITION_DATE).agg(
        F.count("*").alias("rows_before")
    )
    counts_before = materialize(counts_before, "months")

    is_affected = is_in_dates(PARTITION_DATE, affected_months)
    existing = lake.read(schema, affected_months)
    replaced, unchanged = (
        existing.join(changed_ids, "order_id", how) for how in ("semi", "anti")
    )
    upserts = _with_stored_extra_columns(incoming.where(is_affected), replaced)
    upserts = upserts.select(*cast_to_schema(upserts, schema), PARTITION_DATE)
    lake.rewrite(affected_months, upserts.unionByName(unchanged), PARTITION_DATE)

    action = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "removed")
        .when(is_affected, "rewritten")
        .otherwise("kept")
    )
    return _with_totals_after(counts_before, lake).select(
        format_month(PARTITION_DATE).alias("month"),
        action.alias("action"),
        "rows_before",
        "rows_after",
        "revenue_after",
    )


def _resolve_lake_schema(
    lake: LakeDataset, declared_schema: StructType | None = None
) -> StructType:
    """Check that the lake is writable and return its schema, defaulting to ``CURATED`` if empty."""
    lake.require_writable()
    return declared_schema or lake.schema() or schemas.CURATED


def _with_stored_extra_columns(orders: DataFrame, stored: DataFrame) -> DataFrame:
    extra_columns = [name for name in stored.columns if name not in orders.columns]
    if not extra_columns:
        return orders
    latest = get_latest_per_key(stored, ["order_id"], ["processed_at"])
    return orders.join(latest.select("order_id", *extra_columns), "order_id", "left")


def _with_totals_after(counts_before: DataFrame, lake: LakeDataset) -> DataFrame:
    totals_after = lake.read(schemas.ORDERS).groupBy(PARTITION_DATE)
    totals_after = totals_after.agg(
        F.count("*").alias("rows_after"),
        money_sum("total_amount").alias("revenue_after"),
    )
    zero_filled = {
        name: null_to_zero(name)
        for name in ("rows_before", "rows_after", "revenue_after")
    }
    return counts_before.join(totals_after, PARTITION_DATE, "full").withColumns(
        zero_filled
    )
