"""Extracting orders and joining them to customers.

These joins have no broadcast hint, because the customers table grows with the shop. Spark
broadcasts it while its measured size allows. Beyond that, adaptive query execution splits skewed
customer partitions, and a shuffle hash join avoids sorting full order rows. Callers that
aggregate by customer do so before joining.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import start_of_day
from ordermill.functions.rules import has_name, is_completed
from ordermill.operators.joins import join_lookup
from ordermill.schemas import CUSTOMERS, EXTRACT_COLUMNS, ORDERS, require_columns

DEFAULT_DAYS_BACK = 30


class OrderSource(Protocol):
    """An order source that supports date filter pushdown, such as ``DatabaseSource``."""

    def orders(
        self, spark: SparkSession, since: date | None, until: date | None
    ) -> DataFrame:
        """Return orders in the date range ``[since, until)``. ``None`` means unbounded."""


# Jobs that read a date range accept either type. With a source, only that range is fetched.
Orders = DataFrame | OrderSource


def fetch_orders(
    spark: SparkSession,
    orders: Orders,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return orders in the date range ``[since, until)``. ``None`` means unbounded."""
    if not isinstance(orders, DataFrame):
        return orders.orders(spark, since, until)
    require_columns(orders, ORDERS.names)
    if since:
        orders = orders.where(F.col("ordered_at") >= start_of_day(since))
    return orders.where(F.col("ordered_at") < start_of_day(until)) if until else orders


def validate_days_back(days_back: int) -> None:
    """Raise ``ValueError`` if ``days_back`` is not positive."""
    if days_back <= 0:
        raise ValueError(f"days_back must be positive, got {days_back}")


def get_lookback_start(days_back: int, run_date: date | None = None) -> date:
    """Return the start date of the lookback window for ``run_date`` (default: today)."""
    validate_days_back(days_back)
    return (run_date or date.today()) - timedelta(days=days_back)


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join the customer's name and country onto each order, null for unknown customers."""
    require_columns(orders, ORDERS.names)
    customer_lookup = require_columns(customers, CUSTOMERS.names).select(
        CUSTOMERS.names
    )
    extra_cols = [name for name in orders.columns if name not in EXTRACT_COLUMNS]
    return join_lookup(orders, customer_lookup, "customer_id").select(
        *EXTRACT_COLUMNS, *extra_cols
    )


def with_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join the customer's country onto each row, null for unknown customers."""
    return df.join(customers.select("customer_id", "country"), "customer_id", "left")


def extract_orders_since(
    orders: Orders, customers: DataFrame, start_date: date
) -> DataFrame:
    """Return orders on or after ``start_date``, including pre-orders, joined to customers."""
    return with_customers(
        fetch_orders(customers.sparkSession, orders, start_date), customers
    )


def recent_orders(
    orders: Orders,
    customers: DataFrame,
    days_back: int = DEFAULT_DAYS_BACK,
    run_date: date | None = None,
) -> DataFrame:
    """Return orders from the last ``days_back`` days joined to customers, newest first."""
    recent = extract_orders_since(
        orders, customers, get_lookback_start(days_back, run_date)
    )
    # The order_id tiebreaker lets the sort split a heavily skewed timestamp across tasks.
    return recent.orderBy(F.desc("ordered_at"), F.desc("order_id"))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null ``ordered_at``."""
    return orders.where(F.col("ordered_at").isNotNull())


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Filter to completed orders with a date and a customer id, regardless of amount."""
    return filter_dated_orders(orders).where(
        is_completed() & F.col("customer_id").isNotNull()
    )


def filter_sales(orders: DataFrame) -> DataFrame:
    """Filter to completed orders with a date and a non-negative amount, regardless of customer."""
    return filter_dated_orders(orders).where(
        is_completed() & (F.col("total_amount") >= 0)
    )


def select_publishable_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the source columns of orders eligible for the lake: sales with a customer name."""
    return with_customers(filter_sales(orders), customers).where(has_name())
