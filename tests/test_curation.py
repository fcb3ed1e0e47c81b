"""Tests for order validation, cleaning, size bands, enrichment and summaries."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import ordermill as om
from tests.building import extract
from tests.comparing import collect_sorted_rows


def column(df, column_name):
    return [value for _, value in collect_sorted_rows(df, "order_id", column_name)]


@pytest.fixture(params=["decimal", "double", "nan"])
def five_orders(spark, request):
    """Return two valid sales, a missing amount, a cancellation and a negative amount.

    Parametrized over decimal amounts, double amounts, and doubles with NaN instead of null.
    """
    df = extract(
        spark,
        {"ordered_at": "2026-05-01", "total_amount": 1200},
        {"ordered_at": "2026-05-15", "total_amount": 50},
        {
            "ordered_at": "2026-06-01",
            "total_amount": None,
            "status": "pending",
            "country": "DE",
        },
        {"ordered_at": "2026-06-10", "total_amount": 300, "status": "cancelled"},
        {"ordered_at": "2026-07-01", "total_amount": -20, "country": "FR"},
    )
    if request.param != "decimal":
        df = df.withColumn("total_amount", F.col("total_amount").cast("double"))
    return df.fillna({"total_amount": float("nan")}) if request.param == "nan" else df


def test_reports_missing_columns_in_sorted_order(spark):
    df = (
        extract(spark, {})
        .drop("status", "country")
        .withColumnRenamed("order_id", "Order_Id")
    )
    with pytest.raises(ValueError, match="country, order_id, status$"):
        om.curate_orders(df)


def test_extra_columns_pass_through(spark):
    df = extract(spark, {}).withColumn("channel", F.lit("web"))
    assert column(om.curate_orders(df), "channel") == ["web"]


@pytest.mark.parametrize(
    ("countries", "kept"),
    [(None, [1, 2, 3, 4]), ([], [1, 2, 3, 4]), (["PL"], [1]), ({"pl"}, [2])],
)
def test_country_filter(spark, countries, kept):
    df = extract(
        spark, *({"country": country} for country in ("PL", "pl", "PL ", None))
    )
    assert column(om.filter_countries(df, countries), "order_id") == kept


def test_country_filter_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        om.filter_countries(extract(spark, {}), "PL")


def test_each_validation_rule(spark):
    invalid_rows = [
        {"customer_id": None},
        {"full_name": None},
        {"full_name": ""},
        {"status": None},
        {"status": "Completed"},
        {"status": "lost_in_post"},
        {"total_amount": None},
        {"total_amount": "-0.01"},
    ]
    valid_rows = [
        {"full_name": " "},
        {"total_amount": 0},
        {"country": None},
        {"ordered_at": None},
    ]
    statuses = column(
        om.tag_validity(extract(spark, *invalid_rows, *valid_rows)), "validation_status"
    )
    assert statuses == ["INVALID"] * len(invalid_rows) + ["OK"] * len(valid_rows)


def test_curate_orders_validates_before_cleaning(five_orders):
    curated_df = om.curate_orders(five_orders)
    derived_columns = (
        "validation_status",
        "total_amount",
        "order_size_label",
        "month",
        "is_high_value",
    )
    assert collect_sorted_rows(curated_df, "order_id", *derived_columns) == [
        (1, "OK", 1200, "XL", 5, True),
        (2, "OK", 50, "S", 5, False),
        (3, "INVALID", 0, "S", 6, False),
        (4, "OK", 300, "M", 6, False),
        (5, "INVALID", 0, "S", 7, False),
    ]
    assert column(om.valid_completed(curated_df), "order_id") == [1, 2]


def test_invalid_amounts_pass_validation_when_cleaned_first(five_orders):
    valid_df = om.valid_completed(
        om.tag_validity(om.clean_amounts(five_orders, flag="repaired"))
    )
    assert collect_sorted_rows(valid_df, "order_id", "repaired") == [
        (1, False),
        (2, False),
        (5, True),
    ]


def test_clean_amounts_preserves_dtypes_and_is_idempotent(five_orders):
    cleaned_df = om.clean_amounts(five_orders)
    assert cleaned_df.dtypes == five_orders.dtypes
    assert collect_sorted_rows(om.clean_amounts(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_missing_and_negative_amounts_are_small_and_not_high_value(five_orders):
    enriched_df = om.enrich_orders(om.label_order_size(five_orders)).where(
        "order_id in (3, 5)"
    )
    assert (
        collect_sorted_rows(enriched_df, "order_size_label", "is_high_value")
        == [("S", False)] * 2
    )


def test_size_and_high_value_thresholds(spark):
    amounts = ("99.99", "100", "499.99", "500", "500.01", "999.99", "1000")
    curated_df = om.curate_orders(
        extract(spark, *({"total_amount": amount} for amount in amounts))
    )
    assert column(curated_df, "order_size_label") == [
        "S",
        "M",
        "M",
        "L",
        "L",
        "L",
        "XL",
    ]
    assert column(curated_df, "is_high_value") == [False] * 4 + [True] * 3


def test_rules_are_configurable(spark):
    df = extract(spark, {"status": "shipped", "total_amount": 20})
    df = om.tag_validity(df, statuses=["shipped"])
    df = om.enrich_orders(
        om.label_order_size(df, {"low": 0, "high": 15}), high_value_above=19
    )
    actual = collect_sorted_rows(
        df, "validation_status", "order_size_label", "is_high_value"
    )
    assert actual == [("OK", "high", True)]


def test_processed_at_is_constant_across_rows_and_actions(spark):
    start_time = datetime.now(UTC).timestamp()
    enriched_df = om.enrich_orders(extract(spark, {}, {}))
    (processed_at,) = {
        *column(enriched_df, "processed_at"),
        *column(enriched_df, "processed_at"),
    }
    assert start_time <= processed_at.timestamp() <= datetime.now(UTC).timestamp()


@pytest.mark.parametrize("ansi", [True, False])
def test_date_string_parsing(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    def enrich_with_date(date_str):
        return om.enrich_orders(
            extract(spark, {}).withColumn("ordered_at", F.lit(date_str))
        )

    assert collect_sorted_rows(
        enrich_with_date("2025-02-03 04:05"), "year", "month"
    ) == [(2025, 2)]
    assert collect_sorted_rows(enrich_with_date(""), "year", "month") == [(None, None)]
    with pytest.raises(PySparkException, match="unreadable date in ordered_at: soon"):
        enrich_with_date("soon").collect()


def test_valid_completed_requires_validation_status(spark):
    with pytest.raises(ValueError, match="validation_status"):
        om.valid_completed(extract(spark, {}))


def test_summary(five_orders):
    assert collect_sorted_rows(om.summarize_orders(om.curate_orders(five_orders))) == [
        (
            5,
            Decimal(1550),
            3,
            2,
            ["DE", "FR", "PL"],
            ["2026-05-01 00:00:00", "2026-07-01 00:00:00"],
        )
    ]


def test_summary_without_validation_status(spark):
    summary = om.summarize_orders(
        extract(spark, {"ordered_at": "2026-03-29 02:30:00.5"})
    ).first()
    assert (summary.valid_rows, summary.invalid_rows) == (None, None)
    assert summary.date_range == ["2026-03-29 02:30:00.500000"] * 2


def test_summary_handles_empty_input(spark):
    assert collect_sorted_rows(
        om.summarize_orders(om.tag_validity(extract(spark)))
    ) == [(0, 0, 0, 0, [], [])]


def test_quality_metrics(five_orders):
    assert om.quality_metrics(five_orders, ["PL", "DE"]).first().asDict() == {
        "rows_in": 5,
        "rows_in_countries": 4,
        "invalid_rows": 1,
        "amounts_filled": 1,
        "amounts_clipped": 0,
        "size_s": 2,
        "size_m": 1,
        "size_l": 0,
        "size_xl": 1,
        "rows_kept": 2,
    }
