"""Reports that use historical customer attributes from the customer audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import format_month, month_start
from ordermill.functions.money import money_sum
from ordermill.functions.rules import is_completed
from ordermill.operators.changes import is_delete, get_latest_per_key
from ordermill.operators.extraction import filter_dated_orders
from ordermill.operators.split_window import (
    SplitWindow,
    lead,
    last_before,
    previous,
    running_sum,
)


def customer_history(customer_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name and country.

    Only the last change per timestamp applies. No-op changes do not create a version, and a delete
    closes the current one. ``valid_to`` is exclusive, and null for the current version.
    """
    attributes = F.when(~is_delete(), F.struct("full_name", "country")).alias("values")
    change_log = customer_changes.select(
        "customer_id", "changed_at", "change_id", attributes
    )
    deduplicated = get_latest_per_key(
        change_log, ["customer_id", "changed_at"], ["change_id"]
    ).drop("change_id")
    is_upsert = F.col("values").isNotNull()
    return (
        SplitWindow.over(
            deduplicated, ["customer_id"], ["changed_at"], spread_like=change_log
        )
        .with_columns(values_before=previous("values"))
        .where(~F.col("values").eqNullSafe(F.col("values_before")))
        .with_columns(
            version_number=running_sum(is_upsert.cast("int")),
            valid_to=lead("changed_at"),
        )
        .where(is_upsert)
        .to_frame()
        .select(
            "customer_id",
            "version_number",
            "values.*",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def revenue_by_country_at_order_time(
    orders: DataFrame, customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Compute monthly revenue by the customer's country as of the order time.

    ``moved_orders`` counts orders whose customer now has a different country. Joining orders to
    changes would pair every order of a hot key with all of its changes. Instead, the three tables
    are unioned into one timeline per customer and the countries are forward-filled onto orders.
    """
    current_countries = customers.select(
        "customer_id", F.col("country").alias("current_country")
    )
    country_changes = customer_changes.select(
        "customer_id",
        F.col("changed_at").alias("at"),
        "change_id",
        F.struct(F.when(~is_delete(), F.col("country")).alias("country")).alias("move"),
    )
    sales = filter_dated_orders(orders).where(is_completed())
    sales = sales.select(
        "customer_id", F.col("ordered_at").alias("at"), "order_id", "total_amount"
    )
    timeline = current_countries.unionByName(country_changes, allowMissingColumns=True)
    timeline = timeline.unionByName(sales, allowMissingColumns=True)

    # Nulls sort first, so the current-country row leads and changes precede same-timestamp orders.
    orders_with_country = (
        SplitWindow.over(timeline, ["customer_id"], ["at", "order_id", "change_id"])
        .with_columns(then=last_before("move"), now=last_before("current_country"))
        .where(F.col("order_id").isNotNull())
        .to_frame()
    )
    country = F.col("then.country")
    return (
        orders_with_country.groupBy(
            month_start("at").alias("month"), country.alias("country")
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum("total_amount").alias("revenue"),
            F.count_if(~country.eqNullSafe(F.col("now"))).alias("moved_orders"),
        )
        .withColumn("month", format_month("month"))
    )
