"""Order-level models for cancellation risk and imputation of missing amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import start_of_day
from ordermill.functions.money import clamp_non_negative, null_to_zero
from ordermill.models.learning import estimate_customer_effects, fit_logistic
from ordermill.workspace import materialize

_HOURS_PER_TIME_BUCKET = 3


def cancellation_risk(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict cancellation ``risk`` for orders on or after the cutoff, training on earlier orders.

    Amount and time of day give a base risk, which is scaled by the customer's cancellation history.
    """
    status = F.col("status")
    derived_cols = {
        "was_cancelled": F.when(status != rules.PENDING, status == rules.CANCELLED),
        "magnitude": F.ceil(F.log1p(clamp_non_negative("total_amount")) * 10) / 10,
        "shift": F.floor(F.hour("ordered_at") / _HOURS_PER_TIME_BUCKET),
    }
    valid_orders = orders.where(status.isin(*rules.KNOWN_STATUSES)).withColumns(
        derived_cols
    )
    before_cutoff = F.col("ordered_at") < start_of_day(cutoff)
    train_df = valid_orders.where(before_cutoff & (status != rules.PENDING))

    # The features have low cardinality, so fit on grouped counts instead of individual orders.
    time_indicators = [
        F.col("shift") == bucket for bucket in range(1, 24 // _HOURS_PER_TIME_BUCKET)
    ]
    features = [F.col("magnitude"), F.col("magnitude") == 0, *time_indicators]
    label = F.col("was_cancelled").cast("double")
    grouped = train_df.groupBy("magnitude", "shift")
    grouped = grouped.agg(F.avg(label).alias("share"), F.count("*").alias("orders"))
    base_risk = fit_logistic(
        materialize(grouped, "traits"), features, F.col("share"), F.col("orders")
    )

    # With these weights, a customer's mean residual is (actual / expected cancellations) - 1.
    expected = F.col("expected")
    residual = label / expected - 1
    effects = estimate_customer_effects(
        train_df.withColumn("expected", base_risk), customers, residual, expected
    )
    risk = F.least(base_risk * (1 + null_to_zero("effect")), F.lit(1.0))
    return (
        valid_orders.where(~before_cutoff)
        .join(effects, "customer_id", "left")
        .select("order_id", "was_cancelled", clamp_non_negative(risk).alias("risk"))
    )


def _filter_training_rows(orders: DataFrame, cutoff: date) -> DataFrame:
    return orders.where(
        (F.col("total_amount") > 0) & (F.col("ordered_at") < start_of_day(cutoff))
    )


def impute_amounts(orders: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Impute order amounts from each customer's typical amount before the cutoff.

    Orders with a null amount get the ``role`` 'missing'. Orders on or after the cutoff with a
    positive amount are also scored, with the role 'check', as a holdout set for evaluation.
    """
    train_df = _filter_training_rows(orders, cutoff)
    log_amount = F.log("total_amount")
    global_log_mean = train_df.agg(null_to_zero(F.avg(log_amount))).first()[0]
    effects = estimate_customer_effects(
        train_df, customers, log_amount - global_log_mean, F.lit(1.0)
    )

    is_missing = F.col("total_amount").isNull()
    is_holdout = (F.col("total_amount") > 0) & (
        F.col("ordered_at") >= start_of_day(cutoff)
    )
    return (
        orders.where(is_missing | is_holdout)
        .join(effects, "customer_id", "left")
        .select(
            "order_id",
            F.when(is_missing, "missing").otherwise("check").alias("role"),
            "total_amount",
            F.exp(global_log_mean + null_to_zero("effect")).alias("estimated_amount"),
        )
    )


def compute_imputation_errors(
    estimates: DataFrame, orders: DataFrame, cutoff: date
) -> dict[str, float | None]:
    """Return the holdout mean absolute log error of the estimates and of a median baseline."""
    median = (
        _filter_training_rows(orders, cutoff)
        .agg(F.percentile_approx("total_amount", 0.5))
        .scalar()
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return F.avg(F.abs(F.log(prediction_col) - F.log("total_amount")))

    holdout_df = estimates.where(F.col("role") == "check").withColumn("median", median)
    metrics = mean_abs_log_error("estimated_amount").alias("error"), mean_abs_log_error(
        "median"
    ).alias("baseline")
    return holdout_df.agg(*metrics).first().asDict()
