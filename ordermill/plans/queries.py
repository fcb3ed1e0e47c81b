"""Named queries that wrap the write jobs.

Each query reads the shop tables from ``tables_uri``, runs its job against a scratch lake under the
shared checkpoint directory, and returns the resulting data. This previews a job without modifying
a production lake.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill import files, schemas
from ordermill.functions.dates import format_month
from ordermill.functions.money import money_sum, null_to_zero
from ordermill.lake import layout, snapshots
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.lake.releases import ReleasedDataset
from ordermill.operators.extraction import with_customers
from ordermill.plans import maintenance, publishing, quarantine
from ordermill.plans.backfill import backfill_history
from ordermill.plans.daily_export import ExportRequest, ExportResult, run_daily_export
from ordermill.plans.order_copy import OrderReplica
from ordermill.reports.lake import lake_revenue
from ordermill.schemas import CURATED, EXTRACT, ORDERS, TABLES
from ordermill.sources.tables import DEFAULT_RUN_DATE, read_shop, read_table
from ordermill.workspace import materialize, create_scratch_folder

_LAKE_ORDERS_SCHEMA = TABLES["lake_orders"]
_RUN_SUMMARY_TYPES = {
    "total_rows": "bigint",
    "total_revenue": schemas.MONEY_TOTAL,
    "valid_rows": "bigint",
    "invalid_rows": "bigint",
    "countries": "array<string>",
    "date_range": "array<string>",
    "rows_ready": "bigint",
}


def _copy_lake(spark: SparkSession, tables_uri: str) -> LakeDataset:
    lake = LakeDataset.scratch(spark)
    snapshots.write_monthly_snapshots(
        read_table(spark, tables_uri, "lake_orders"), lake
    )
    return lake


def _delete_superseded(lake: LakeDataset) -> None:
    """Delete superseded directories from this run's scratch lake, a step left to a lake's owner."""
    for path in lake.superseded():
        files.delete_owned_path(lake.spark, path)


def _run_export(
    spark: SparkSession, request: ExportRequest, **env_vars: str
) -> ExportResult:
    return run_daily_export(spark, request, env_vars).or_raise()


def daily_order_export(
    spark: SparkSession, tables_uri: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export exactly the last 30 days into an empty lake, and return the published orders."""
    lake = LakeDataset.scratch(spark)
    request = ExportRequest(run_date=run_date, whole_months=False)
    _run_export(spark, request, TABLES_URI=tables_uri, LAKE_URI=lake.root)
    return lake.read(CURATED).select(*CURATED.names, lake.path_column())


def daily_export_dry_run(
    spark: SparkSession,
    tables_uri: str,
    run_date: date = DEFAULT_RUN_DATE,
    days_back: int = 7,
) -> DataFrame:
    """Dry-run the export for the last ``days_back`` days, and return the run summary."""
    request = ExportRequest(days_back, run_date, dry_run=True, whole_months=False)
    summary = _run_export(spark, request, TABLES_URI=tables_uri).summary
    return spark.range(1, numPartitions=1).select(
        [
            F.lit(summary[name]).cast(dtype).alias(name)
            for name, dtype in _RUN_SUMMARY_TYPES.items()
        ]
    )


def daily_export_whole_months(
    spark: SparkSession, tables_uri: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Refresh whole months of a populated lake, preserving earlier days, and return its rows."""
    lake = _copy_lake(spark, tables_uri)
    request = ExportRequest(run_date=run_date, whole_months=True)
    written_paths = _run_export(
        spark, request, TABLES_URI=tables_uri, LAKE_URI=lake.root
    ).partitions
    stored = lake.read(EXTRACT).select(*EXTRACT.names, lake.path_column())
    return stored.withColumn("refreshed", F.col("partition_path").isin(*written_paths))


def history_backfill_restart(
    spark: SparkSession, tables_uri: str, stop_after_months: int = 20
) -> DataFrame:
    """Backfill all history, stopping and resuming once, and return the lake's manifest."""
    lake = LakeDataset.scratch(spark)
    backfill_history(
        *read_shop(spark, tables_uri), lake, stop_after_months=stop_after_months
    )
    backfill_history(*read_shop(spark, tables_uri), lake)
    return snapshots.snapshot_manifest(
        lake,
        CURATED,
        distinct_orders=F.count_distinct("order_id"),
        high_value_rows=F.count_if("is_high_value"),
        revenue=money_sum("total_amount"),
    )


def country_order_export(
    spark: SparkSession,
    tables_uri: str,
    countries: Collection[str] | None = ("PL", "DE"),
) -> DataFrame:
    """Publish each extract's orders for the given countries, partitioned by extract date."""
    extracts = read_table(spark, tables_uri, "order_extracts")
    lake = LakeDataset.scratch(spark, prefix="processed")
    publishing.export_extracts(extracts, lake, countries)
    stored_schema = schemas.schema(extracts.schema, CURATED[len(EXTRACT) :])
    return lake.read(stored_schema).select(*stored_schema.names, lake.path_column())


def partition_paths(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Return the daily partition path for each order, without writing."""
    with_paths = layout.partition_paths(
        read_table(spark, tables_uri, "shop_orders"), "orders"
    )
    return with_paths.select("order_id", "ordered_at", "partition_path")


def daily_partition_export(
    spark: SparkSession,
    tables_uri: str,
    prefix: str = "/raw/",
    entity: str = "/orders/",
) -> DataFrame:
    """Write the raw orders with one partition per day, and list the partitions."""
    lake = LakeDataset.scratch(spark, entity, prefix)
    snapshots.write_daily_partitions(read_table(spark, tables_uri, "shop_orders"), lake)
    return snapshots.snapshot_manifest(
        lake,
        ORDERS,
        amount_sum=F.sum("total_amount"),
        first_ordered_at=F.min("ordered_at"),
        last_ordered_at=F.max("ordered_at"),
    )


def change_log_monthly_snapshots(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Archive the customer audit log by the month of each change, and return the manifest."""
    changes = read_table(spark, tables_uri, "customer_changes")
    lake = LakeDataset.scratch(spark, "customer_changes")
    snapshots.write_monthly_snapshots(changes, lake, "changed_at")
    manifest = snapshots.snapshot_manifest(
        lake, changes.schema, customers=F.count_distinct("customer_id")
    )
    row_number = F.row_number().over(Window.orderBy("partition_path")).cast("bigint")
    return manifest.select(
        "partition_path", row_number.alias("partition_number"), "row_count", "customers"
    )


def atomic_object_store_publish(
    spark: SparkSession, tables_uri: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Release the full history, then the daily refresh, and summarize the visible data by month."""
    dataset = ReleasedDataset(spark, create_scratch_folder(spark, "releases"))
    history = publishing.publish_release(*read_shop(spark, tables_uri), dataset)
    first_day = ExportRequest(run_date=run_date).first_day()
    publishing.publish_release(*read_shop(spark, tables_uri), dataset, first_day)
    release = F.when(F.col("release_id") == history.release_id, "history").otherwise(
        "refresh"
    )
    return (
        dataset.read(CURATED)
        .groupBy(PARTITION_DATE, release.alias("release"))
        .agg(
            F.count("*").alias("row_count"), money_sum("total_amount").alias("revenue")
        )
        .select(
            format_month(PARTITION_DATE).alias("month"),
            "release",
            "row_count",
            "revenue",
        )
    )


def ingest_order_dumps(
    spark: SparkSession, tables_uri: str, strict: bool = False
) -> DataFrame:
    """Load CSV dump lines as typed orders, quarantine malformed lines, and return both."""
    output_dir = create_scratch_folder(spark, "dumps")
    outputs = f"{output_dir}/orders", f"{output_dir}/quarantine"
    quarantine.ingest_dumps(
        read_table(spark, tables_uri, "order_dump_lines"), *outputs, strict
    )
    line_schema = schemas.schema(
        line_id=schemas.ID, file_name=schemas.TEXT, reject_reason=schemas.TEXT
    )
    return spark.read.schema(schemas.schema(line_schema, EXTRACT)).parquet(*outputs)


def quarantine_invalid_orders(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Quarantine invalid orders across all history, and return them with their failure reasons."""
    output_dir = f"{create_scratch_folder(spark, 'quarantine')}/orders"
    quarantine.quarantine_invalid(
        with_customers(*read_shop(spark, tables_uri)), output_dir
    )
    return quarantine.read_quarantined(spark, output_dir)


def quality_gated_export(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Publish days that pass the quality gate, and count published and quarantined rows per day."""
    lake = LakeDataset.scratch(spark)
    quarantine_lake = LakeDataset(spark, lake.root, prefix="held")
    report = quarantine.export_with_quality_gate(
        with_customers(*read_shop(spark, tables_uri)), lake, quarantine_lake
    )
    for name, dataset in {"rows_published": lake, "rows_held": quarantine_lake}.items():
        counts = (
            dataset.read(ORDERS)
            .groupBy(F.to_date("ordered_at").alias("order_date"))
            .count()
        )
        report = report.join(counts, "order_date", "left").withColumn(
            name, null_to_zero("count")
        )
        report = report.drop("count")
    return report


def upsert_extracts_into_lake(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Upsert overlapping extracts into the lake by order id, and return its rows."""
    lake = _copy_lake(spark, tables_uri)
    maintenance.upsert_extracts(
        lake, read_table(spark, tables_uri, "order_extracts"), _LAKE_ORDERS_SCHEMA
    )
    origin = F.coalesce("origin", F.lit("lake")).alias("origin")
    stored = lake.read(schemas.schema(EXTRACT, origin=schemas.TEXT))
    return stored.select(*EXTRACT.names, origin, lake.path_column())


def merge_order_changes(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Load the orders table into a replica, merge the change feed, and return the result."""
    replica = OrderReplica(LakeDataset.scratch(spark, prefix="mirror"))
    replica.load(read_table(spark, tables_uri, "shop_orders"))
    replica.merge(read_table(spark, tables_uri, "order_changes"))
    return replica.read().drop("last_changed_at")


def refresh_changed_months(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Rewrite only the snapshots that the change feed affects, and report on each month."""
    orders, customers = read_shop(spark, tables_uri)
    lake = LakeDataset.scratch(spark)
    publishing.export_history(orders, customers, lake)
    changes = read_table(spark, tables_uri, "order_changes")
    report = maintenance.refresh_changed_months(lake, changes, customers)
    _delete_superseded(lake)
    return report


def compact_lake(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Compact a lake of daily partitions into monthly snapshots, and report on each month."""
    lake = LakeDataset.scratch(spark)
    snapshots.write_daily_partitions(read_table(spark, tables_uri, "lake_orders"), lake)
    report = maintenance.compact_lake(lake, _LAKE_ORDERS_SCHEMA)
    _delete_superseded(lake)
    return report


def erase_deleted_customers(spark: SparkSession, tables_uri: str) -> DataFrame:
    """Erase the names and countries of deleted customers from the lake, and return its rows."""
    lake = _copy_lake(spark, tables_uri)
    changes = read_table(spark, tables_uri, "customer_changes")
    deleted_ids = materialize(
        maintenance.deleted_customers(changes), "deleted-customers"
    )
    maintenance.erase_customers(lake, deleted_ids, _LAKE_ORDERS_SCHEMA)
    stored = lake.read(_LAKE_ORDERS_SCHEMA).drop(PARTITION_DATE)
    return maintenance.flag_customers(stored, deleted_ids, "erased")


def lake_quarter_report(
    spark: SparkSession,
    tables_uri: str,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Report one quarter's revenue from the lake, reading only that quarter's partitions."""
    return lake_revenue(
        _copy_lake(spark, tables_uri), first_day, last_day, _LAKE_ORDERS_SCHEMA
    )
