"""Customer rankings and scores.

Orders are aggregated per customer before any join or ranking, so a hot key is reduced to a single
row and does not skew later shuffles on customer id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import start_of_day, format_month, month_start
from ordermill.functions.money import rounded_mean, money_sum
from ordermill.operators.extraction import filter_purchases, filter_sales
from ordermill.operators.quantiles import compute_cumulative_counts, percentile
from ordermill.operators.ranking import (
    validate_limit,
    top_with_ties,
    rank_distinct_values,
)
from ordermill.operators.split_window import SplitWindow, group_sum, running_sum
from ordermill.schemas import CUSTOMERS
from ordermill.workspace import materialize

# Upper bounds of value classes A and B, as cumulative percentages of total spend.
CLASS_A_PCT, CLASS_B_PCT = 80, 95


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders per customer: order count, non-null amount count and total spend."""
    return (
        orders.where(rules.is_completed() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count("total_amount").alias("priced_orders"),
            F.sum("total_amount").alias("total_spent"),
        )
    )


def select_vip_customers(
    totals: DataFrame,
    customers: DataFrame,
    orders_above: int = rules.VIP_ORDER_COUNT_THRESHOLD,
    mean_above: int = rules.VIP_MEAN_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Select the known customers who qualify as VIPs based on ``compute_customer_totals``."""
    order_count = F.col("order_count")
    priced_count = F.col("priced_orders")
    total_spent = F.col("total_spent")
    return (
        totals.where(
            rules.is_vip(
                order_count, priced_count, total_spent, orders_above, mean_above
            )
        )
        .join(customers, "customer_id")
        .withColumn("avg_order_value", rounded_mean(total_spent, priced_count))
        .select(*CUSTOMERS.names, order_count, "avg_order_value", total_spent)
    )


def rank_vips(vips: DataFrame, limit: int) -> DataFrame:
    """Return the VIPs whose ``customer_rank`` by total spend is at most ``limit``, unsorted."""
    return top_with_ties(vips, "total_spent", limit, "customer_rank")


def top_customers(
    orders: DataFrame,
    customers: DataFrame,
    limit: int = 25,
    orders_above: int = rules.VIP_ORDER_COUNT_THRESHOLD,
    mean_above: int = rules.VIP_MEAN_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Return the top VIPs by descending spend. Ties share a rank and may exceed ``limit`` rows."""
    validate_limit(limit)
    vips = select_vip_customers(
        compute_customer_totals(orders), customers, orders_above, mean_above
    )
    return rank_vips(materialize(vips, "vips"), limit).orderBy(
        "customer_rank", "customer_id"
    )


def top_customers_by_country(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top VIPs by spend in each country, including ties."""
    vips = materialize(
        select_vip_customers(compute_customer_totals(orders), customers), "vips"
    )
    return top_with_ties(vips, "total_spent", limit, "country_rank", ["country"])


def monthly_customer_leaders(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top spenders with their spend and rank in the previous month."""
    validate_limit(limit)
    spend = filter_purchases(orders).groupBy(
        month_start("ordered_at").alias("month"), "customer_id"
    )
    spend = materialize(
        spend.agg(money_sum("total_amount").alias("spent")), "monthly-spend"
    )
    ranks = materialize(
        rank_distinct_values(spend, "spent", "month_rank", ["month"]), "monthly-ranks"
    )

    def lag_one_month(df: DataFrame) -> DataFrame:
        column_mapping = {"spent": "previous_spent", "month_rank": "previous_rank"}
        return df.withColumn("month", F.add_months("month", 1)).withColumnsRenamed(
            column_mapping
        )

    return (
        spend.join(ranks.where(F.col("month_rank") <= limit), ["month", "spent"])
        .join(lag_one_month(spend), ["month", "customer_id"], "left")
        .join(lag_one_month(ranks), ["month", "previous_spent"], "left")
        .withColumn("month", format_month("month"))
        .select(
            "month",
            "customer_id",
            "spent",
            "month_rank",
            "previous_spent",
            "previous_rank",
        )
    )


def rank_customers_by_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all paying customers, with their cumulative share of spend and an A, B or C class."""
    customer_spend = compute_customer_totals(orders).where(F.col("total_spent") > 0)
    customer_spend = customer_spend.join(customers, "customer_id", "left_semi").select(
        "customer_id", "total_spent"
    )
    customer_spend = materialize(customer_spend, "paying-customers")

    tie_groups = customer_spend.groupBy("total_spent").agg(
        F.count("*").alias("tied"), F.sum("total_spent").alias("tied_spend")
    )
    running_totals = SplitWindow.over(
        tie_groups, [], [-F.col("total_spent")], spread_like=customer_spend
    ).with_columns(
        passed=running_sum("tied"),
        spend=running_sum("tied_spend"),
        overall=group_sum("tied_spend"),
    )
    higher_ranked_spend = F.col("spend") - F.col("tied_spend")
    grand_total = F.col("overall")
    rankings = running_totals.to_frame().select(
        "total_spent",
        (F.col("passed") - F.col("tied") + 1).alias("customer_rank"),
        (F.col("spend").cast("double") / grand_total).alias("cumulative_share"),
        F.when(higher_ranked_spend * 100 < grand_total * CLASS_A_PCT, "A")
        .when(higher_ranked_spend * 100 < grand_total * CLASS_B_PCT, "B")
        .otherwise("C")
        .alias("value_class"),
    )
    return customer_spend.join(rankings, "total_spent").select(
        "customer_id", *rankings.columns
    )


def buyer_profiles(orders: DataFrame, run_date: date) -> DataFrame:
    """Compute each buyer's recency, order count and spend from sales before ``run_date``."""
    return (
        filter_sales(orders)
        .where(
            F.col("customer_id").isNotNull()
            & (F.col("ordered_at") < start_of_day(run_date))
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(run_date), F.to_date(F.max("ordered_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("total_spent"),
        )
    )


def customer_rfm_scores(orders: DataFrame, run_date: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend.

    A score is 1 plus the number of full quintiles of buyers ranked strictly lower. That equals the
    number of exact quintile boundaries exceeded, so scoring needs only 12 boundary values.
    """
    profiles = materialize(buyer_profiles(orders, run_date), "buyer-profiles")
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spent"),
    }
    metric_values = profiles.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = F.array(*(percentile("merit", percent) for percent in (20, 40, 60, 80)))
    counts = compute_cumulative_counts(metric_values, ["score"], "merit")
    bounds = dict(counts.groupBy("score").agg(quintiles).collect())
    return profiles.withColumns(
        {
            score_col: sum(
                ((metric > bound).cast("int") for bound in bounds.get(score_col, ())),
                F.lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )
