"""Revenue by month, day, country and size band.

Orders are aggregated before applying window functions. Each window has one row per period, so its
size is bounded by the date range regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import format_month, month_number, month_start
from ordermill.functions.money import (
    clamp_non_negative,
    growth_pct,
    money_sum,
    null_to_zero,
)
from ordermill.operators.extraction import (
    filter_dated_orders,
    filter_purchases,
    filter_sales,
    with_country,
)
from ordermill.operators.series import fill_missing_days, fill_missing_months
from ordermill.schemas import MONEY_TOTAL


def _order_month() -> Column:
    return month_start("ordered_at").alias("month")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return monthly revenue, completed order counts and growth in chronological order.

    Amounts are not cleaned: negatives are included and nulls are ignored. Orders without a date
    are grouped into a final row with a null month.
    """
    totals = (
        orders.where(rules.is_completed())
        .groupBy(_order_month())
        .agg(F.sum("total_amount").alias("revenue"), F.count("*").alias("orders"))
    )
    return build_revenue_report(totals)


def build_revenue_report(totals: DataFrame) -> DataFrame:
    """Build the report from monthly totals. Growth uses the previous row, even across gaps."""
    month_asc = F.asc_nulls_last("month")
    previous_revenue = F.lag("revenue").over(Window.orderBy(month_asc))
    return (
        totals.withColumn("previous", previous_revenue)
        .orderBy(month_asc)
        .select(
            format_month("month").alias("month"),
            F.col("revenue").cast(MONEY_TOTAL),
            "orders",
            growth_pct("revenue", "previous").alias("mom_growth_pct"),
        )
    )


def country_revenue_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly revenue by country, with revenue share and MoM and YoY growth."""
    country_window = Window.partitionBy("country").orderBy(month_number("month"))
    return (
        with_country(filter_dated_orders(orders).where(rules.is_completed()), customers)
        .groupBy("country", _order_month())
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "previous": F.lag("revenue").over(country_window),
                "year_ago": F.max("revenue").over(
                    country_window.rangeBetween(-12, -12)
                ),
                "month_total": F.sum("revenue").over(Window.partitionBy("month")),
            }
        )
        .select(
            "country",
            format_month("month").alias("month"),
            "orders",
            "revenue",
            growth_pct("revenue", "previous").alias("mom_growth_pct"),
            growth_pct("revenue", "year_ago").alias("yoy_growth_pct"),
            F.try_divide(F.col("revenue").cast("double"), "month_total").alias(
                "month_share"
            ),
        )
    )


def daily_revenue_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue by country, with rolling and month-to-date totals."""
    daily_totals = (
        with_country(filter_dated_orders(orders).where(rules.is_completed()), customers)
        .groupBy("country", F.to_date("ordered_at").alias("order_date"))
        .agg(F.count("*").alias("orders"), money_sum("total_amount").alias("revenue"))
    )
    country_window = Window.partitionBy("country").orderBy("order_date")
    month_window = Window.partitionBy("country", month_start("order_date")).orderBy(
        "order_date"
    )
    windows = {
        "revenue_7d": country_window.rowsBetween(-6, 0),
        "revenue_30d": country_window.rowsBetween(-29, 0),
        "revenue_month_to_date": month_window,
    }
    return fill_missing_days(daily_totals, "order_date", ["country"]).withColumns(
        {
            name: F.sum("revenue").over(window).cast(MONEY_TOTAL)
            for name, window in windows.items()
        }
    )


def revenue_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate publishable orders by month, country and size band, with all subtotals.

    ``rollup_level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for country, 1 for band.

    A cube with a distinct count would shuffle every order eight times. Instead, each customer's
    first row per month, per band and overall is flagged, which makes the counts additive.
    """
    size_label = rules.size_label("total_amount").alias("order_size_label")
    customer_totals = (
        filter_sales(orders)
        .groupBy("customer_id", _order_month(), size_label)
        .agg(
            F.count("*").alias("orders"),
            F.count_if(rules.is_high_value("total_amount")).alias("high_value_orders"),
            F.sum("total_amount").alias("revenue"),
        )
        .join(
            customers.where(rules.has_name()).select("customer_id", "country"),
            "customer_id",
        )
    )
    customer_window = Window.partitionBy("customer_id")
    previous_month = F.lag("month").over(customer_window.orderBy("month"))
    previous_band = F.lag("order_size_label").over(
        customer_window.orderBy("order_size_label")
    )
    first_row_flags = {
        "first_in_month": ~previous_month.eqNullSafe(F.col("month")),
        "first_in_band": ~previous_band.eqNullSafe(F.col("order_size_label")),
        "first_overall": previous_month.isNull(),
    }
    dimensions = ("month", "country", "order_size_label")
    base_aggregates = (
        customer_totals.withColumns(first_row_flags)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("customers"),
            *(F.count_if(name).alias(name) for name in first_row_flags),
            *(
                F.sum(name).alias(name)
                for name in ("orders", "high_value_orders", "revenue")
            ),
        )
    )
    all_months = F.grouping("month") == 1
    all_bands = F.grouping("order_size_label") == 1
    distinct_customers = (
        F.when(all_months & all_bands, F.sum("first_overall"))
        .when(all_months, F.sum("first_in_band"))
        .when(all_bands, F.sum("first_in_month"))
        .otherwise(F.sum("customers"))
    )
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("orders").alias("orders"),
        distinct_customers.alias("customers"),
        F.sum("high_value_orders").alias("high_value_orders"),
        money_sum("revenue").alias("revenue"),
    )
    return cube.withColumn("month", format_month("month")).select(
        "rollup_level",
        *dimensions,
        "orders",
        "customers",
        "high_value_orders",
        "revenue",
    )


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Return order counts by status and cancelled or refunded value per month and size band."""
    status = F.col("status")
    is_reversed = status.isin(rules.CANCELLED, rules.REFUNDED)
    paid_count = F.col(rules.COMPLETED) + F.col(rules.REFUNDED)
    return (
        orders.groupBy(
            _order_month(), rules.size_label("total_amount").alias("order_size_label")
        )
        .agg(
            *(F.count_if(status == name).alias(name) for name in rules.KNOWN_STATUSES),
            F.count_if(status.isNull() | ~status.isin(*rules.KNOWN_STATUSES)).alias(
                "other_status"
            ),
            money_sum(F.when(is_reversed, clamp_non_negative("total_amount"))).alias(
                "lost_amount"
            ),
        )
        .withColumn("month", format_month("month"))
        .withColumn("refund_rate", F.try_divide(rules.REFUNDED, paid_count))
    )


def revenue_growth_bridge(orders: DataFrame) -> DataFrame:
    """Split monthly revenue change into new, reactivation, expansion, contraction and churn."""
    month = F.col("month")
    spend = F.col("spent")
    previous_spend = F.col("spent_before")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(customer_window) == F.add_months(
        month, -1
    )
    customer_spend = (
        filter_purchases(orders)
        .where(F.col("total_amount") > 0)
        .groupBy("customer_id", _order_month())
        .agg(F.sum("total_amount").alias("spent"))
        .withColumns(
            {
                "is_new": F.lag("month").over(customer_window).isNull(),
                "spent_before": F.when(
                    is_consecutive_month, F.lag("spent").over(customer_window)
                ),
                "stays": F.lead("month")
                .over(customer_window)
                .eqNullSafe(F.add_months(month, 1)),
            }
        )
    )
    components = {
        "new_spend": F.when(F.col("is_new"), spend),
        "returned_spend": F.when(~F.col("is_new") & previous_spend.isNull(), spend),
        "increase": clamp_non_negative(spend - previous_spend),
        "decrease": clamp_non_negative(previous_spend - spend),
    }
    monthly_totals = customer_spend.groupBy("month").agg(
        *(money_sum(component).alias(name) for name, component in components.items()),
        money_sum(F.when(~F.col("stays"), spend)).alias("lapsing"),
        money_sum(spend).alias("revenue"),
    )
    month_window = Window.orderBy("month")
    return fill_missing_months(monthly_totals, "month").select(
        format_month("month").alias("month"),
        null_to_zero(F.lag("revenue").over(month_window)).alias("previous_revenue"),
        *components,
        null_to_zero(F.lag("lapsing").over(month_window)).alias("lapsed_spend"),
        "revenue",
    )
