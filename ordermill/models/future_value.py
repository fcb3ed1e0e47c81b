"""Predict each customer's repeat purchase probability and spend over a forecast horizon.

The models are trained on the last complete period before the cutoff, with features as of the start
of that period and labels from the purchases made during it. They then score customer features as
of the cutoff. Later orders only populate the ground-truth columns used for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import start_of_day
from ordermill.functions.money import clamp_non_negative, money_sum
from ordermill.models.learning import fit_logistic, fit_linear
from ordermill.operators.extraction import filter_purchases
from ordermill.workspace import materialize

HORIZON_DAYS = 90

# Cap predictions at e**40 so that extrapolation cannot overflow.
_MAX_LOG_SPEND = 40.0


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each past buyer's repurchase ``probability`` within ``horizon_days`` of the cutoff."""
    train_df, scoring_df = _build_customer_snapshots(orders, cutoff, horizon_days)
    probability = fit_logistic(train_df, _activity_features(), F.col("bought_again"))
    return scoring_df.select(
        "customer_id", "past_orders", "bought_again", probability.alias("probability")
    )


def forecast_spend(
    orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each past buyer's ``predicted_spend`` within ``horizon_days`` of the cutoff.

    The model estimates ln(1 + spend) as the purchase probability times the expected value given a
    purchase. The result is a typical spend, so summing it over customers understates total revenue.
    """
    train_df, scoring_df = _build_customer_snapshots(orders, cutoff, horizon_days)
    probability = fit_logistic(train_df, _activity_features(), F.col("bought_again"))
    features = [*_activity_features(), F.col("mean_log_amount")]
    conditional_log_spend = fit_linear(
        train_df.where("bought_again"), features, F.log1p("actual_spend")
    )
    predicted_spend = F.expm1(
        F.least(
            probability * clamp_non_negative(conditional_log_spend),
            F.lit(_MAX_LOG_SPEND),
        )
    )
    return scoring_df.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )


def evaluate_spend_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Return the RMSLE of the forecast and of a naive baseline that repeats the previous period."""

    def rmsle(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_spend")) ** 2))

    metrics = [
        rmsle("predicted_spend").alias("error"),
        rmsle("previous_spend").alias("baseline"),
    ]
    return forecast.agg(*metrics).first().asDict()


def _build_customer_snapshots(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build customer snapshots one period before the cutoff and at the cutoff, in a single scan."""
    train_cutoff = cutoff - timedelta(days=horizon_days)
    age_days = F.col("age")
    amount = clamp_non_negative("total_amount")
    is_past = age_days > 0
    snapshots = (
        filter_purchases(orders)
        .where(
            F.col("ordered_at") < start_of_day(cutoff + timedelta(days=horizon_days))
        )
        .withColumn("seen_on", F.explode(F.lit([train_cutoff, cutoff])))
        .withColumn("age", F.datediff("seen_on", F.to_date("ordered_at")))
        .where(age_days > -horizon_days)
        .groupBy("customer_id", "seen_on")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(age_days.between(1, horizon_days // 3)).alias("latest_orders"),
            F.count_if(age_days.between(1, horizon_days)).alias("previous_orders"),
            F.count_if(age_days.between(1, horizon_days * 3)).alias("recent_orders"),
            F.min(F.when(is_past, age_days)).alias("quiet_days"),
            F.max(F.when(is_past, age_days)).alias("known_days"),
            F.avg(F.when(is_past, F.log1p(amount))).alias("mean_log_amount"),
            money_sum(F.when(age_days.between(1, horizon_days), amount)).alias(
                "previous_spend"
            ),
            F.bool_or(~is_past).alias("bought_again"),
            money_sum(F.when(~is_past, amount)).alias("actual_spend"),
        )
        .where(F.col("past_orders") > 0)
    )
    snapshots = materialize(snapshots, "customer-views")
    return snapshots.where(F.col("seen_on") == train_cutoff), snapshots.where(
        F.col("seen_on") == cutoff
    )


def _activity_features() -> list[Column]:
    """Return frequency, recency and tenure features, plus orders missed at the usual order rate."""
    recency = F.col("quiet_days")
    tenure = F.col("known_days")
    order_count = F.col("past_orders")
    order_rate = order_count / (tenure - recency + 60)
    orders_missed = F.least(recency * order_rate, F.lit(10.0))
    count_cols = ("past_orders", "latest_orders", "previous_orders", "recent_orders")
    return [
        *map(F.log1p, (*count_cols, recency, tenure)),
        F.log(order_rate),
        orders_missed,
    ]
