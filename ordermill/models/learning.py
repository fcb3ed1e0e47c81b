"""Fit small models on large tables.

Fitted models are returned as column expressions, so scoring is a plain projection. Fitting uses
Spark ML's iteratively reweighted least squares (IRLS), which needs only a few passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import null_to_zero
from ordermill.operators.joins import join_null_safe
from ordermill.operators.split_window import SplitWindow, running_sum
from ordermill.workspace import cached, materialize

_L2_PENALTY = 1e-3

# Prior strength: shrink each country's effect as if it had this many more zero-effect customers.
_COUNTRY_PRIOR_CUSTOMERS = 20


def assemble_features(
    rows: DataFrame, features: Sequence[Column], **other: Column
) -> DataFrame:
    """Assemble the Spark ML ``features`` vector and return it with the ``other`` columns."""
    feature_cols = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    input_df = rows.select(
        *(column.alias(name) for name, column in (feature_cols | other).items())
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(input_df).select("features", *other)


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true.

    A row may represent ``weight`` examples, in which case its label is the fraction of positives.
    """
    return 1 / (1 + F.exp(-_fit_glm("binomial", train_df, features, label, weight)))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression and return the expected value of ``label``."""
    return _fit_glm("gaussian", train_df, features, label, 1)


def _fit_glm(
    family: str,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | int,
) -> Column:
    columns = {"label": label.cast("double"), "copies": F.lit(weight).cast("double")}
    with cached(assemble_features(train_df, features, **columns)) as features_df:
        count, min_label, max_label = features_df.agg(
            F.sum("copies"), F.min("label"), F.max("label")
        ).first()
        if not count:
            return F.lit(0.0)
        if min_label == max_label:
            # A constant label needs only an intercept. A 0.5 pseudocount keeps the log-odds finite.
            if family == "binomial":
                return F.lit(
                    math.log(
                        (count * min_label + 0.5) / (count * (1 - min_label) + 0.5)
                    )
                )
            return F.lit(min_label)
        model = GeneralizedLinearRegression(
            family=family, weightCol="copies", regParam=_L2_PENALTY, tol=1e-3
        ).fit(features_df)
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature.cast("double") * coef for feature, coef in terms),
        F.lit(model.intercept),
    )


def estimate_customer_effects(
    train_df: DataFrame, customers: DataFrame, residual: Column, weight: Column
) -> DataFrame:
    """Estimate each customer's random ``effect`` relative to a customer-agnostic model.

    Each customer's weighted mean residual is shrunk toward their country's effect; the greater the
    customer's total weight, the less shrinkage. Shrinkage strength is the ratio of within-customer
    to between-customer variance. Customers with no training rows get their country's effect.
    """
    total_weight = F.col("evidence")
    mean_residual = F.col("mean")
    customer_stats = (
        train_df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("examples"),
            F.sum(weight).alias("evidence"),
            (F.sum(weight * residual) / F.sum(weight)).alias("mean"),
            F.sum(weight * residual * residual).alias("squares"),
        )
        .join(customers.select("customer_id", "country"), "customer_id", "full")
    )
    customer_stats = materialize(customer_stats, "customer-residuals")

    explained_sum_squares = F.sum(total_weight * mean_residual * mean_residual)
    within_var_expr = F.try_divide(
        F.sum("squares") - explained_sum_squares,
        F.sum("examples") - F.count("examples"),
    )
    between_var_expr = F.try_divide(
        explained_sum_squares - within_var_expr * F.count("examples"),
        F.sum(total_weight),
    )
    within_var, between_var = customer_stats.agg(
        within_var_expr, between_var_expr
    ).first()
    has_signal = between_var is not None and between_var > 0
    credibility = (
        null_to_zero(total_weight / (total_weight + max(within_var, 0) / between_var))
        if has_signal
        else F.lit(0.0)
    )

    country_effects = customer_stats.groupBy("country").agg(
        null_to_zero(
            F.sum(credibility * mean_residual)
            / (F.sum(credibility) + _COUNTRY_PRIOR_CUSTOMERS)
        ).alias("usual")
    )
    # Materialize so Spark knows the table size and can broadcast it or split a skewed country key.
    country_effects = materialize(country_effects, "country-effects")
    effect = credibility * null_to_zero(mean_residual) + (1 - credibility) * F.col(
        "usual"
    )
    return join_null_safe(customer_stats, country_effects, ["country"]).select(
        "customer_id", effect.alias("effect")
    )


def evaluate_probabilities(
    predictions: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC, Brier score and calibration metrics over the labeled rows."""
    probability = F.col(probability_col)
    label = F.col(label_col)
    score_stats = (
        predictions.where(label.isNotNull())
        .groupBy(probability.alias("level"))
        .agg(
            F.count_if(label).cast("double").alias("hits"),
            F.count_if(~label).cast("double").alias("misses"),
            F.sum(probability).alias("expected"),
            F.sum((probability - label.cast("double")) ** 2).alias("squares"),
        )
    )
    score_window = SplitWindow.over(
        materialize(score_stats, "score-levels"), [], ["level"]
    )
    score_stats = score_window.with_columns(
        misses_so_far=running_sum("misses")
    ).to_frame()
    negatives_below = F.col("misses_so_far") - F.col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    metrics = score_stats.withColumn("wins", F.col("hits") * negatives_below).agg(
        F.try_divide(F.sum("wins"), positives * negatives).alias("roc_area"),
        (F.sum("squares") / (positives + negatives)).alias("squared_error"),
        (positives * negatives / (positives + negatives) ** 2).alias(
            "squared_error_of_constant"
        ),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
        (positives / (positives + negatives)).alias("actual_share"),
    )
    return metrics.first().asDict()
