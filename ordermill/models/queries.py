"""Named queries that run the models on the ``tables`` directory.

The predictive queries are backtests: they train on orders before a cutoff, return predictions
alongside actuals, and log evaluation metrics.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import (
    amount_limits,
    future_value,
    order_scores,
    revenue_forecast,
    segments,
    size_bands,
)
from ordermill.models.learning import evaluate_probabilities
from ordermill.reports.customers import buyer_profiles
from ordermill.sources.tables import DEFAULT_RUN_DATE, read_shop, read_table

log = logging.getLogger(__name__)

_LATEST_FULL_HORIZON_CUTOFF = DEFAULT_RUN_DATE - timedelta(
    days=future_value.HORIZON_DAYS
)
_ORDER_CUTOFF = date(2026, 5, 1)


def _read_orders(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "shop_orders")


def fit_size_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Refit the four size bands to the actual order amounts."""
    return size_bands.fit_size_bands(_read_orders(spark, tables))


def country_amount_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each country's upper outlier threshold for order amounts."""
    return amount_limits.country_amount_limits(*read_shop(spark, tables))


def customer_segments(
    spark: SparkSession, tables: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    segmented = segments.segment_customers(
        buyer_profiles(_read_orders(spark, tables), run_date)
    )
    for segment in sorted(segments.describe_segments(segmented).collect()):
        log.info("%s", segment.asDict())
    return segmented


def repeat_purchase_model(
    spark: SparkSession, tables: str, cutoff: date = _LATEST_FULL_HORIZON_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days."""
    scored = future_value.predict_repeat_purchase(_read_orders(spark, tables), cutoff)
    log.info(
        "repeat purchases: %s",
        evaluate_probabilities(scored, "probability", "bought_again"),
    )
    return scored


def customer_spend_forecast(
    spark: SparkSession, tables: str, cutoff: date = _LATEST_FULL_HORIZON_CUTOFF
) -> DataFrame:
    """Forecast each customer's spend over the next 90 days."""
    forecast = future_value.forecast_spend(_read_orders(spark, tables), cutoff)
    log.info("spend forecast: %s", future_value.evaluate_spend_forecast(forecast))
    return forecast


def cancellation_risk(
    spark: SparkSession, tables: str, cutoff: date = _ORDER_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of recent and pending orders."""
    scored = order_scores.cancellation_risk(*read_shop(spark, tables), cutoff)
    log.info(
        "cancellation risk: %s", evaluate_probabilities(scored, "risk", "was_cancelled")
    )
    return scored


def impute_missing_amounts(
    spark: SparkSession, tables: str, cutoff: date = _ORDER_CUTOFF
) -> DataFrame:
    """Impute missing order amounts from each customer's history."""
    orders, customers = read_shop(spark, tables)
    estimates = order_scores.impute_amounts(orders, customers, cutoff)
    log.info(
        "imputed amounts: %s",
        order_scores.compute_imputation_errors(estimates, orders, cutoff),
    )
    return estimates


def country_revenue_forecast(
    spark: SparkSession, tables: str, cutoff: date = DEFAULT_RUN_DATE.replace(day=1)
) -> DataFrame:
    """Forecast each country's daily revenue four weeks ahead."""
    forecast = revenue_forecast.forecast_revenue(*read_shop(spark, tables), cutoff)
    log.info("revenue forecast: %s", revenue_forecast.compute_forecast_errors(forecast))
    return forecast
