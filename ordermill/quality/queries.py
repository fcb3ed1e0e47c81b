"""Validation steps and audits exposed as named queries over the ``tables`` directory."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.money import nan_to_null
from ordermill.operators import curation, summary
from ordermill.operators.extraction import with_customers
from ordermill.quality import extracts, feed, lake, orders, schedule
from ordermill.sources.tables import DEFAULT_RUN_DATE, read_shop, read_table

HOME_MARKETS = ("PL", "DE")


def _read_extracts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_extracts")


def _read_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_orders")


def _select_extract_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the order id, extract date and given columns, converting NaN amounts to null."""
    normalized = df.withColumn("total_amount", nan_to_null(df))
    return normalized.select("order_id", "extracted_on", *columns)


def filter_countries(
    spark: SparkSession, tables: str, countries: Collection[str] | None = HOME_MARKETS
) -> DataFrame:
    """Return the extract rows for the given countries."""
    filtered = curation.filter_countries(_read_extracts(spark, tables), countries)
    return _select_extract_columns(
        filtered, "customer_id", "country", "status", "total_amount"
    )


def tag_order_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Tag every extract row as 'OK' or 'INVALID'."""
    tagged = curation.tag_validity(_read_extracts(spark, tables))
    validated_cols = ("customer_id", "full_name", "status", "total_amount")
    return _select_extract_columns(tagged, *validated_cols, "validation_status")


def clean_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Return all extract rows with missing and negative amounts set to 0."""
    cleaned = curation.clean_amounts(
        _read_extracts(spark, tables), flag="amount_repaired"
    )
    return _select_extract_columns(cleaned, "total_amount", "amount_repaired")


def valid_completed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the completed extract rows that pass validation without cleaning."""
    valid_orders = curation.valid_completed(
        curation.tag_validity(_read_extracts(spark, tables))
    )
    return _select_extract_columns(
        valid_orders,
        "customer_id",
        "full_name",
        "country",
        "ordered_at",
        "total_amount",
    )


def clean_then_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Clean amounts before selecting valid completed rows, keeping repaired orders with amount 0."""
    valid_orders = (
        _read_extracts(spark, tables)
        .transform(curation.clean_amounts, flag="amount_repaired")
        .transform(curation.tag_validity)
        .transform(curation.valid_completed)
    )
    return _select_extract_columns(
        valid_orders, "customer_id", "ordered_at", "total_amount", "amount_repaired"
    )


def label_and_enrich_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Add the size band, year, month and high-value flag to every raw extract row."""
    enriched = curation.enrich_orders(
        curation.label_order_size(_read_extracts(spark, tables))
    )
    derived_cols = (
        "order_size_label",
        "year",
        "month",
        "is_high_value",
        "processed_at",
    )
    return _select_extract_columns(
        enriched, "ordered_at", "total_amount", *derived_cols
    )


def summarize_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the export summary over the full order history, after validation and cleaning."""
    history = with_customers(*read_shop(spark, tables))
    return summary.summarize_orders(curation.curate_orders(history))


def extract_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each raw extract: row count, revenue, validity counts, countries and date range."""
    tagged = curation.tag_validity(_read_extracts(spark, tables))
    return summary.summarize_orders(tagged, by=["extracted_on"])


def quality_metrics(
    spark: SparkSession, tables: str, countries: Collection[str] | None = HOME_MARKETS
) -> DataFrame:
    """Count the rows affected by each export step, per extract."""
    return summary.quality_metrics(
        _read_extracts(spark, tables), countries, by=["extracted_on"]
    )


def extract_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing, blank and distinct values for every required column in each extract."""
    return extracts.profile_extract_columns(_read_extracts(spark, tables))


def extract_differences(spark: SparkSession, tables: str) -> DataFrame:
    """Find orders added, dropped or changed between consecutive extracts."""
    return extracts.diff_extracts(_read_extracts(spark, tables))


def customer_reference_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report orders with no matching customer and customers with no orders."""
    return orders.audit_customer_references(*read_shop(spark, tables))


def unknown_statuses(spark: SparkSession, tables: str) -> DataFrame:
    """List the statuses that fail validation, each with its likely intended status."""
    return orders.find_unknown_statuses(_read_orders(spark, tables))


def double_submitted_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate orders submitted within ten minutes and link each to the original."""
    return orders.find_double_submitted_orders(_read_orders(spark, tables))


def order_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find orders far above the customer's median amount, e.g. from a misplaced decimal point."""
    return orders.detect_order_amount_outliers(_read_orders(spark, tables))


def order_volume_anomalies(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify each day's order count against the baseline for its weekday."""
    return orders.detect_order_volume_anomalies(_read_orders(spark, tables), run_date)


def stratified_audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible, weighted sample of 200 orders per size band and status for manual audit."""
    return orders.draw_stratified_audit_sample(_read_orders(spark, tables))


def reconcile_lake_with_source(spark: SparkSession, tables: str) -> DataFrame:
    """Find orders that differ between the lake and the source database."""
    lake_orders = read_table(spark, tables, "lake_orders")
    return lake.reconcile_lake_with_source(lake_orders, *read_shop(spark, tables))


def lake_missing_day_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Find the date ranges missing from the lake."""
    lake_orders = read_table(spark, tables, "lake_orders")
    return lake.find_missing_day_ranges(lake_orders, *read_shop(spark, tables))


def unpublished_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Break down the monthly difference between reported and published revenue by cause."""
    return lake.compute_unpublished_revenue(*read_shop(spark, tables))


def feed_delivery_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily delivery lag statistics for the order change feed."""
    return feed.compute_feed_delivery_lag(read_table(spark, tables, "order_changes"))


def export_run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate each export run, returning its outcome and what it would extract and publish."""
    runs = read_table(spark, tables, "export_runs")
    return schedule.simulate_export_runs(runs, *read_shop(spark, tables))


def export_schedule_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the rows retained and lost in each snapshot after a schedule of exact-cutoff runs."""
    runs = read_table(spark, tables, "export_runs")
    return schedule.audit_export_schedule(runs, *read_shop(spark, tables))
