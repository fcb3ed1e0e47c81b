"""Tests comparing fitted thresholds with pure Python references and predictions with actuals."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_right
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.functions.dates import start_of_day
from ordermill.models import (
    amount_limits,
    future_value,
    order_scores,
    queries,
    revenue_forecast,
    size_bands,
)
from ordermill.models.learning import evaluate_probabilities
from ordermill.schemas import MONEY
from ordermill.sources.tables import read_shop, read_table
from tests import awkward_shop
from tests.building import customers, orders, table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


def roc_area(labels, scores) -> float:
    positives = scores[labels]
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def collect_column_arrays(df, *columns: str) -> list[np.ndarray]:
    return list(np.array(df.select(*columns).collect(), dtype=float).T)


def brute_force_size_bands(amounts: list) -> list[tuple]:
    def split_into_bands(bounds):
        return [
            [x for x in amounts if bisect_right(bounds, x) == band] for band in range(4)
        ]

    bounds = [100, 500, 1000]
    for _ in range(50):
        means = [
            band and statistics.geometric_mean(map(float, band))
            for band in split_into_bands(bounds)
        ]
        new_bounds = [
            math.floor(math.sqrt(low * high) + 0.5) if low and high else bound
            for bound, low, high in zip(bounds, means, means[1:])
        ]
        if new_bounds == bounds:
            break
        bounds = new_bounds
    bands = zip(("S", "M", "L", "XL"), [0, *bounds], split_into_bands(bounds))
    return [(label, bound, len(band), sum(band)) for label, bound, band in bands]


@pytest.mark.parametrize(
    ("folder", "reach"), [("shop", 1000), ("shop", 20), ("awkward", 1000)]
)
def test_size_bands(spark, request, folder, reach):
    tables = request.getfixturevalue(folder)
    sql = (
        "SELECT total_amount AS x FROM shop_orders WHERE status = 'completed' AND x > 0"
    )
    amounts = [amount for (amount,) in run_sql(sql, tables)[1]]
    bands_df = size_bands.fit_size_bands(
        read_table(spark, tables, "shop_orders"), reach=reach
    )
    assert bands_df.collect() == brute_force_size_bands(amounts)


def test_bound_adjacent_to_empty_band_is_unchanged(spark):
    bands_df = size_bands.fit_size_bands(
        orders(spark, {"total_amount": 4}, {"total_amount": 100})
    )
    expected = [("S", 0, 1, 4), ("M", 20, 1, 100), ("L", 500, 0, 0), ("XL", 1000, 0, 0)]
    assert bands_df.collect() == expected


def brute_force_amount_limit(amounts: list, max_passes: int) -> tuple:
    inliers = list(map(Fraction, amounts))
    for _ in range(max_passes):
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        new_inliers = [
            x for x in inliers if x <= mean or (x - mean) ** 2 <= 16 * variance
        ]
        if len(new_inliers) == len(inliers):
            break
        inliers = new_inliers
    mean = float(statistics.mean(inliers))
    return len(amounts), len(inliers), mean, mean + 4 * statistics.pstdev(inliers)


@pytest.mark.parametrize(
    ("folder", "passes", "reach"),
    [("shop", 20, 3000), ("shop", 5, 30), ("awkward", 20, 3000)],
)
def test_amount_limits(spark, request, folder, passes, reach):
    tables = request.getfixturevalue(folder)
    sql = """
        SELECT country, list(total_amount)
        FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
        WHERE total_amount > 0 GROUP BY country
    """
    expected = [
        (country, *brute_force_amount_limit(amounts, passes))
        for country, amounts in run_sql(sql, tables)[1]
    ]
    limits_df = amount_limits.country_amount_limits(
        *read_shop(spark, tables), 4, passes, reach
    )
    assert_same_rows(limits_df.collect(), expected)


def test_amount_limit_is_inclusive_and_respects_max_passes(spark):
    amounts = {
        "single": ["0.07"],
        "equal": ["9999999999.99"] * 7,
        "on the limit": ["0.1"] * 16 + ["33.33"],
        "over the limit": ["0.1"] * 17 + ["33.33"],
        "many layers": ["1"] * 40 + ["10", "1000", "100000", "10000000"],
    }
    customers_df = customers(spark, *({"country": country} for country in amounts))
    rows = [
        {"customer_id": customer_id, "total_amount": amount}
        for customer_id, values in enumerate(amounts.values(), start=1)
        for amount in values
    ]
    limits_df = amount_limits.country_amount_limits(
        orders(spark, *rows), customers_df, max_passes=2
    )
    expected = [
        (country, *brute_force_amount_limit(values, 2))
        for country, values in amounts.items()
    ]
    assert [inlier_count for _, _, inlier_count, *_ in expected] == [1, 7, 17, 17, 42]
    assert_same_rows(limits_df.collect(), expected)


def test_segments_have_low_within_cluster_variance(spark, shop):
    segments_df = queries.customer_segments(spark, shop)
    *features, labels = collect_column_arrays(segments_df, *segments_df.columns[1:])
    log_features = np.log1p(np.column_stack(features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), labels.astype(int)].sum()
        <= 0.35 * (points**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_repeat_purchases_are_predicted(spark, shop):
    scored_df = queries.repeat_purchase_model(spark, shop)
    labels, probability = collect_column_arrays(
        scored_df, "bought_again", "probability"
    )
    assert roc_area(labels == 1, probability) >= 0.85
    assert ((probability - labels) ** 2).mean() <= 0.7 * labels.var()


def test_spend_forecast_beats_naive_baseline(spark, shop):
    forecast_df = queries.customer_spend_forecast(spark, shop)
    previous, actual, predicted = map(
        np.log1p, collect_column_arrays(forecast_df, *forecast_df.columns[1:])
    )
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(previous - actual)


def test_cancellation_risk_ranks_well_and_is_calibrated(spark, shop):
    labeled_df = queries.cancellation_risk(spark, shop).dropna(subset="was_cancelled")
    cancelled, risk = collect_column_arrays(labeled_df, "was_cancelled", "risk")
    assert roc_area(cancelled == 1, risk) >= 0.65
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.02)


def test_imputed_amounts_beat_median_baseline(spark, shop):
    holdout_df = queries.impute_missing_amounts(spark, shop).where("role = 'check'")
    actual, estimated = collect_column_arrays(
        holdout_df, "total_amount", "estimated_amount"
    )
    training_set_sql = (
        "FROM shop_orders WHERE total_amount > 0 AND ordered_at < '2026-05-01'"
    )
    [(median,)] = run_sql(
        f"SELECT median(total_amount)::DOUBLE {training_set_sql}", shop
    )[1]
    assert (
        np.abs(np.log(estimated / actual)).mean()
        <= 0.7 * np.abs(np.log(median / actual)).mean()
    )


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, shop):
    forecast_df = queries.country_revenue_forecast(spark, shop)
    actual, baseline, predicted = collect_column_arrays(
        forecast_df, *forecast_df.columns[2:]
    )
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()


# Expected output of each backtest, excluding the prediction (the last column).
REFERENCE_SQL = {
    queries.customer_segments: """
        SELECT customer_id, DATE '2026-07-29' - max(ordered_at)::DATE, count(*), sum(total_amount)
        FROM shop_orders WHERE status = 'completed' AND total_amount >= 0
            AND customer_id IS NOT NULL AND ordered_at < '2026-07-29'
        GROUP BY customer_id
    """,
    queries.repeat_purchase_model: """
        SELECT customer_id, count(*) FILTER (ordered_at < '2026-04-30') AS past,
            bool_or(ordered_at >= '2026-04-30' AND ordered_at < '2026-07-29')
        FROM shop_orders WHERE status = 'completed' AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING past > 0
    """,
    queries.customer_spend_forecast: """
        SELECT customer_id, sum(if(day BETWEEN -90 AND -1, greatest(total_amount, 0), 0)),
            sum(if(day BETWEEN 0 AND 89, greatest(total_amount, 0), 0))
        FROM (SELECT *, ordered_at::DATE - DATE '2026-04-30' AS day FROM shop_orders)
        WHERE status = 'completed' AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(day) < 0
    """,
    queries.cancellation_risk: """
        SELECT order_id, nullif(status, 'pending') = 'cancelled' FROM shop_orders
        WHERE status IN ('completed', 'refunded', 'cancelled', 'pending')
            AND ordered_at >= '2026-05-01'
    """,
    queries.impute_missing_amounts: """
        SELECT order_id, if(total_amount IS NULL, 'missing', 'check'), total_amount FROM shop_orders
        WHERE total_amount IS NULL OR total_amount > 0 AND ordered_at >= '2026-05-01'
    """,
    queries.country_revenue_forecast: """
        WITH sold AS (
            SELECT country, total_amount, ordered_at::DATE - DATE '2026-07-01' AS day
            FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
            WHERE status = 'completed' AND total_amount >= 0
        )
        SELECT country, DATE '2026-07-01' + ahead::INTEGER, sum(if(day = ahead, total_amount, 0)),
            sum(if(day = ahead % 7 - 7, total_amount, 0))
        FROM sold, range(28) horizon (ahead)
        GROUP BY country, ahead HAVING min(day) < 0
    """,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_edge_cases_match_reference_sql_and_have_finite_predictions(
    spark, awkward, query
):
    rows = query(spark, awkward).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(REFERENCE_SQL[query], awkward)[1]
    )
    assert all(0 <= row[-1] < math.inf for row in rows)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_predictions_are_finite_with_minimal_history(spark, tmp_path, query):
    rows = [(1, 1, "2026-04-29", "completed", 5), (2, 1, "2026-07-01", "completed", 5)]
    tables = awkward_shop.write_tables(tmp_path, {"shop_orders": rows})
    predictions = [row[-1] for row in query(spark, tables).collect()]
    assert predictions and all(0 <= value < math.inf for value in predictions)


PREDICTORS = {
    "repeat": lambda orders, _, cutoff: future_value.predict_repeat_purchase(
        orders, cutoff
    ),
    "spend": lambda orders, _, cutoff: future_value.forecast_spend(orders, cutoff),
    "risk": order_scores.cancellation_risk,
    "amount": order_scores.impute_amounts,
    "revenue": revenue_forecast.forecast_revenue,
}


@pytest.mark.parametrize("predict", PREDICTORS.values(), ids=PREDICTORS)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(spark, shop, predict):
    cutoff = date(2026, 5, 1)
    orders_df, customers_df = read_shop(spark, shop)
    is_holdout = F.col("ordered_at") >= start_of_day(cutoff)
    status = F.col("status")
    outcomes = {
        "status": F.when(is_holdout & (status == "completed"), "cancelled").otherwise(
            status
        )
    }
    if predict is not order_scores.cancellation_risk:
        factor = F.when(is_holdout, 3).otherwise(1)
        outcomes["total_amount"] = (factor * F.col("total_amount")).cast(MONEY)

    baseline_df, perturbed_df = (
        predict(df, customers_df, cutoff)
        for df in (orders_df, orders_df.withColumns(outcomes))
    )
    columns = baseline_df.columns[0], baseline_df.columns[-1]
    assert_same_rows(
        collect_sorted_rows(perturbed_df, *columns),
        collect_sorted_rows(baseline_df, *columns),
    )


def test_probability_metrics(spark):
    scored_rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.3, None)]
    assert evaluate_probabilities(
        table(spark, "p double, y boolean", scored_rows), "p", "y"
    ) == {
        "roc_area": 0.875,
        "squared_error": pytest.approx(0.13),
        "squared_error_of_constant": 0.25,
        "mean_probability": pytest.approx(0.5),
        "actual_share": 0.5,
    }


def test_roc_auc_distinguishes_close_probabilities(spark):
    scored_df = table(
        spark, "p double, y boolean", [(0.500002, True), (0.500001, False)]
    )
    assert evaluate_probabilities(scored_df, "p", "y")["roc_area"] == 1
