"""Named report queries over the shop tables stored in the ``tables`` directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import extraction
from ordermill.operators.ranking import validate_limit
from ordermill.reports import (
    customers,
    distribution,
    history,
    lifecycle,
    order_flow,
    revenue,
    sketches,
)
from ordermill.sources.tables import DEFAULT_RUN_DATE, read_shop, read_table
from ordermill.workspace import materialize


def _read_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_orders")


def _read_changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_changes")


def _materialize_buyer_sketches(spark: SparkSession, tables: str) -> DataFrame:
    return materialize(
        sketches.build_monthly_buyer_sketches(_read_orders(spark, tables)),
        "buyer-sketches",
    )


def recent_orders(
    spark: SparkSession,
    tables: str,
    days_back: int = extraction.DEFAULT_DAYS_BACK,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return recent orders (30 days by default) with customer name and country, newest first."""
    extraction.validate_days_back(days_back)
    return extraction.recent_orders(*read_shop(spark, tables), days_back, run_date)


def monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue and completed order counts, with month-over-month growth."""
    return revenue.monthly_revenue(_read_orders(spark, tables))


def country_revenue_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue by country, with revenue share and MoM and YoY growth."""
    return revenue.country_revenue_growth(*read_shop(spark, tables))


def daily_revenue_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return gap-filled daily revenue by country, with 7-day, 30-day and month-to-date totals."""
    return revenue.daily_revenue_trend(*read_shop(spark, tables))


def revenue_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate publishable orders by month, country and size band, with all subtotals."""
    return revenue.revenue_cube(*read_shop(spark, tables))


def monthly_status_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return order counts by status and lost revenue for each month and size band."""
    return revenue.monthly_status_mix(_read_orders(spark, tables))


def revenue_growth_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn."""
    return revenue.revenue_growth_bridge(_read_orders(spark, tables))


def top_customers(spark: SparkSession, tables: str, limit: int = 25) -> DataFrame:
    """Return the top VIP customers by lifetime spend, including ties."""
    validate_limit(limit)
    return customers.top_customers(*read_shop(spark, tables), limit)


def top_customers_by_country(
    spark: SparkSession, tables: str, limit: int = 10
) -> DataFrame:
    """Return the top VIP customers by lifetime spend in each country."""
    return customers.top_customers_by_country(*read_shop(spark, tables), limit)


def monthly_customer_leaders(
    spark: SparkSession, tables: str, limit: int = 10
) -> DataFrame:
    """Return each month's top customers by spend, with their previous month's rank."""
    return customers.monthly_customer_leaders(_read_orders(spark, tables), limit)


def customer_value_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all paying customers by lifetime spend, with cumulative share and ABC class."""
    return customers.rank_customers_by_value(*read_shop(spark, tables))


def customer_rfm_scores(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm_scores(_read_orders(spark, tables), run_date)


def cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Return retention and value per customer for each monthly cohort of first-time buyers."""
    return lifecycle.cohort_retention(_read_orders(spark, tables))


def rolling_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Return exact distinct buyer counts per day and over the trailing 7 and 30 days."""
    return lifecycle.rolling_active_customers(_read_orders(spark, tables))


def customer_order_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's purchases with sequence number, gap, cumulative and 30-day spend."""
    return lifecycle.customer_order_timeline(_read_orders(spark, tables))


def vip_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods during which each customer had VIP status."""
    return lifecycle.vip_periods(*read_shop(spark, tables))


def customer_history(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize and return the version history of each customer's name and country."""
    versions = history.customer_history(read_table(spark, tables, "customer_changes"))
    return materialize(versions, "customer-history")


def revenue_by_country_at_order_time(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue by the customer's country as of the order time."""
    changes = read_table(spark, tables, "customer_changes")
    return history.revenue_by_country_at_order_time(*read_shop(spark, tables), changes)


def revenue_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly revenue before and after applying the change feed."""
    return order_flow.revenue_restatement(
        _read_orders(spark, tables), _read_changes(spark, tables)
    )


def lookback_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the order changes the daily export would miss for each lookback window."""
    return order_flow.lookback_coverage(_read_changes(spark, tables))


def status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the frequency and duration of order status transitions."""
    return order_flow.status_transitions(_read_changes(spark, tables))


def pending_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count, value and age of pending orders at the end of each day."""
    return order_flow.pending_backlog(
        _read_orders(spark, tables), _read_changes(spark, tables)
    )


def order_value_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact order value percentiles per country and year."""
    return distribution.order_value_percentiles(*read_shop(spark, tables))


def order_value_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of order amounts."""
    return distribution.order_value_drift(_read_orders(spark, tables))


def approx_distinct_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from stored monthly sketches."""
    return sketches.estimate_distinct_buyers(_materialize_buyer_sketches(spark, tables))


def approx_returning_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate buyer overlap for each pair of months from stored monthly sketches."""
    return sketches.estimate_returning_buyers(
        _materialize_buyer_sketches(spark, tables)
    )


def approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate order value percentiles per month."""
    return sketches.estimate_amount_quantiles(_read_orders(spark, tables))


def approx_heavy_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate which customers place at least 1% of a month's orders."""
    return sketches.find_heavy_hitter_customers(_read_orders(spark, tables))
