"""Edge case tests for the three core reports: recent orders, monthly revenue and top customers."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import ordermill as om
from ordermill.functions.money import growth_pct, rounded_mean
from ordermill.reports import queries
from tests.building import customers, orders, table
from tests.comparing import collect_sorted_rows

RUN_DATE = date(2026, 7, 29)
GROWTH_CASE_SCHEMA = "now decimal(22,2), base decimal(22,2), expected decimal(26,1)"


def make_purchases(customer_id, *amounts):
    return [{"customer_id": customer_id, "total_amount": amount} for amount in amounts]


def test_recent_orders_use_midnight_cutoff_and_sort_newest_first(spark):
    orders_df = orders(
        spark,
        {"ordered_at": "2026-06-28 23:59:59.999999"},
        {"ordered_at": "2026-06-29 00:00:00", "status": None},
        {"ordered_at": "2026-08-15", "customer_id": 404},
        {"ordered_at": None},
        {"ordered_at": "2026-07-04", "customer_id": None},
    )
    recent_rows = om.recent_orders(
        orders_df, customers(spark, {}), 30, RUN_DATE
    ).collect()
    assert [(row.order_id, row.country) for row in recent_rows] == [
        (3, None),
        (5, None),
        (2, "PL"),
    ]


def test_recent_orders_default_run_date_is_today(spark):
    orders_df = orders(
        spark, {"ordered_at": date.today()}, {"ordered_at": "2001-01-01"}
    )
    assert collect_sorted_rows(
        om.recent_orders(orders_df, customers(spark), 2), "order_id"
    ) == [(1,)]


@pytest.mark.parametrize("bad", [0, -5])
def test_invalid_arguments_raise_before_reading(spark, bad):
    with pytest.raises(ValueError, match="days_back"):
        queries.recent_orders(spark, "/no/such/folder", days_back=bad)
    with pytest.raises(ValueError, match="limit"):
        queries.top_customers(spark, "/no/such/folder", limit=bad)


def test_monthly_revenue_handles_gaps_zeros_and_nulls(spark):
    sales = [
        ("2026-01-05", 100),
        ("2026-01-06", None),
        ("2026-03-05", 0),
        ("2026-04-05", -50),
        ("2026-05-05", 25),
        ("2026-06-05", None),
        ("2026-07-05", 8),
        (None, 10),
    ]
    rows = [{"ordered_at": day, "total_amount": amount} for day, amount in sales]
    report_df = om.monthly_revenue(orders(spark, *rows, {"status": "refunded"}))
    assert report_df.collect() == [
        ("2026-01", 100, 2, None),
        ("2026-03", 0, 1, -100),
        ("2026-04", -50, 1, None),
        ("2026-05", 25, 1, -150),
        ("2026-06", None, 1, None),
        ("2026-07", 8, 1, None),
        (None, 10, 1, 25),
    ]


def test_growth_is_rounded_once_and_away_from_zero(spark):
    cases = [
        ("2001", "2000", "0.1"),
        ("1999", "2000", "-0.1"),
        ("-2001", "-2000", "0.1"),
        ("20009999999999999999.99", "20000000000000000000", "0.0"),
    ]
    cases_df = table(spark, GROWTH_CASE_SCHEMA, cases)
    assert (
        cases_df.where(
            ~growth_pct("now", "base").eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_mean_is_rounded_once_and_away_from_zero(spark):
    cases = [
        ("100", 20_001, "0"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("5", 0, None),
    ]
    cases_df = table(
        spark, "total decimal(22,2), n bigint, expected decimal(12,2)", cases
    )
    assert (
        cases_df.where(
            ~rounded_mean("total", "n").eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_growth_matches_exact_arithmetic_at_every_magnitude(spark):
    rng = random.Random(4)

    def generate_cents() -> int:
        return rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randrange(1, 22))

    def make_case(current_cents: int, base_cents: int) -> tuple:
        growth_tenths = Fraction(1000 * (current_cents - base_cents), base_cents)
        rounded_tenths = int(
            growth_tenths + Fraction(1 if growth_tenths > 0 else -1, 2)
        )
        return (
            Decimal(current_cents) / 100,
            Decimal(base_cents) / 100,
            Decimal(rounded_tenths) / 10,
        )

    cases_df = table(
        spark,
        GROWTH_CASE_SCHEMA,
        [make_case(generate_cents(), generate_cents()) for _ in range(5000)],
    )
    assert (
        cases_df.where(
            ~growth_pct("now", "base").eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_top_customers_applies_vip_criteria(spark):
    orders_df = orders(
        spark,
        *make_purchases(1, 500, 500, "500.01"),
        *make_purchases(2, 900, 900),
        *make_purchases(3, 500, 500, "500.01", "500.01"),
        *make_purchases(4, 900, None, None),
        *make_purchases(5, None, None, None),
        *make_purchases(404, 900, 900, 900),
        *make_purchases(None, 900, 900, 900),
    )
    top_df = om.top_customers(
        orders_df, customers(spark, {}, {}, {}, {"full_name": None}, {})
    )
    metrics_df = top_df.select(
        "customer_id", "order_count", "avg_order_value", "customer_rank"
    )
    assert metrics_df.collect() == [(3, 4, Decimal("500.01"), 1), (4, 3, 900, 2)]


def test_vip_thresholds_are_configurable(spark):
    top_df = om.top_customers(
        orders(spark, {}), customers(spark, {}), orders_above=0, mean_above=9
    )
    assert collect_sorted_rows(top_df, "customer_id") == [(1,)]


@pytest.mark.parametrize(
    ("limit", "ranks"), [(2, [1, 2, 2]), (3, [1, 2, 2]), (5000, [1, 2, 2, 4])]
)
def test_ties_share_a_rank(spark, limit, ranks):
    amounts = {1: 600, 2: 700, 3: 1000, 4: 700}
    orders_df = orders(
        spark,
        *(
            row
            for customer_id, x in amounts.items()
            for row in make_purchases(customer_id, x, x, x)
        ),
    )
    top_df = om.top_customers(orders_df, customers(spark, {}, {}, {}, {}), limit)
    assert [row.customer_rank for row in top_df.collect()] == ranks
