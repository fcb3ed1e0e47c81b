"""Group accounts into buyers using direct and transitive staff-confirmed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum, null_to_zero
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_totals
from ordermill.reports.customers import compute_customer_totals


def linked_account_value(
    links: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each account's buyer, with the buyer's account count, completed orders and spend.

    The buyer id is the lowest account id in the connected component. Deleted accounts still
    connect other accounts and count towards the totals.
    """
    secondary_accounts = connected_components(
        links, "customer_id", "linked_customer_id"
    )
    secondary_accounts = secondary_accounts.toDF("customer_id", "buyer_id")

    def add_buyer_id(df: DataFrame) -> DataFrame:
        joined = df.join(secondary_accounts, "customer_id", "left")
        return joined.withColumn("buyer_id", F.coalesce("buyer_id", "customer_id"))

    buyer_totals = (
        add_buyer_id(compute_customer_totals(orders))
        .unionByName(
            secondary_accounts.withColumn("follows", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("buyer_id")
        .agg(
            F.count("follows").alias("followers"),
            F.sum("order_count").alias("orders"),
            money_sum("total_spent").alias("spent"),
        )
    )
    accounts = add_buyer_id(customers.select("customer_id"))
    return join_totals(accounts, buyer_totals, "buyer_id", "left").select(
        "customer_id",
        "buyer_id",
        (null_to_zero("followers") + 1).alias("accounts"),
        null_to_zero("orders").alias("buyer_orders"),
        null_to_zero("spent").alias("buyer_spent"),
    )
