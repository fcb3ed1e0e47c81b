"""Tests that sketch estimates and samples stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.quality.orders import draw_stratified_audit_sample
from ordermill.reports import queries
from ordermill.schemas import MONEY, TIMESTAMP_NTZ
from ordermill.sources.tables import read_table
from tests.comparing import collect_sorted_rows, run_sql

BUYERS_PER_MONTH_SQL = """
    SELECT strftime(ordered_at, '%Y-%m') AS month, list(customer_id) FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND month IS NOT NULL
    GROUP BY month
"""


@pytest.fixture(scope="module")
def crowd(session, tmp_path_factory):
    """Three months of orders with heavy hitters and buyer cardinality far above sketch capacity."""
    tables_dir = tmp_path_factory.mktemp("crowd")
    month = F.floor(F.rand(1) * 3).cast("int")
    hot_id = F.floor(F.rand(2) ** 2 * 40)
    tail_id = F.floor(F.rand(3) * 200_000) + month * 50_000
    session.range(450_000, numPartitions=8).select(
        F.col("id").alias("order_id"),
        F.when(F.rand(4) < 0.33, hot_id).otherwise(tail_id).alias("customer_id"),
        F.add_months(F.lit(date(2025, 12, 5)), month)
        .cast(TIMESTAMP_NTZ)
        .alias("ordered_at"),
        F.lit("completed").alias("status"),
        F.exp(F.randn(5) + 5).cast(MONEY).alias("total_amount"),
    ).write.parquet(str(tables_dir / "shop_orders.parquet"))
    return str(tables_dir)


@pytest.fixture(params=["awkward", "crowd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, tables):
    buyers_by_period: dict[str, list[int]] = {}
    for month, buyer_ids in run_sql(BUYERS_PER_MONTH_SQL, tables)[1]:
        for period in (month, month[:4], "all"):
            buyers_by_period.setdefault(period, []).extend(buyer_ids)
    estimates = queries.approx_distinct_buyers(spark, tables).collect()
    assert sorted(row.period for row in estimates) == sorted(buyers_by_period)
    for period, order_count, buyer_count in estimates:
        assert order_count == len(buyers_by_period[period])
        assert buyer_count == pytest.approx(
            len(set(buyers_by_period[period])), rel=0.03
        )


def test_returning_buyers(spark, tables):
    buyers = {
        month: set(ids) for month, ids in run_sql(BUYERS_PER_MONTH_SQL, tables)[1]
    }
    estimates = collect_sorted_rows(queries.approx_returning_buyers(spark, tables))
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for earlier, later, approx_intersection, approx_union in estimates:
        union_size = len(buyers[earlier] | buyers[later])
        assert approx_union == pytest.approx(union_size, rel=0.03)
        assert approx_intersection == pytest.approx(
            len(buyers[earlier] & buyers[later]), abs=0.02 * union_size
        )


def test_amount_quantiles(spark, tables):
    sql = """
        SELECT strftime(ordered_at, '%Y-%m') AS month, list_sort(list(total_amount))
        FROM shop_orders WHERE status = 'completed' AND total_amount >= 0 AND month IS NOT NULL
        GROUP BY month
    """
    amounts = dict(run_sql(sql, tables)[1])
    estimates = queries.approx_amount_quantiles(spark, tables).collect()
    assert len(estimates) == 6 * len(amounts)
    for month, percent, order_count, amount in estimates:
        count_below = bisect_left(amounts[month], amount)
        count_at_or_below = bisect_right(amounts[month], amount)
        assert order_count == len(amounts[month]) and count_below < count_at_or_below
        assert count_below <= (percent + 0.5) / 100 * order_count + 1
        assert count_at_or_below >= (percent - 0.5) / 100 * order_count - 1


def test_heavy_customers(spark, tables):
    sql = """
        SELECT strftime(ordered_at, '%Y-%m') AS month, customer_id, count(*),
            sum(count(*)) OVER (PARTITION BY month)
        FROM shop_orders WHERE customer_id IS NOT NULL AND month IS NOT NULL
        GROUP BY 1, 2
    """
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_customers(spark, tables).collect()
    }
    for month, customer_id, order_count, total in run_sql(sql, tables)[1]:
        if (month, customer_id) in estimates:
            estimate, month_orders = estimates.pop((month, customer_id))
            assert month_orders == total
            assert abs(estimate - order_count) <= 0.005 * total <= order_count
        else:
            assert order_count < 0.01 * total
    assert estimates == {}


def test_audit_sample_is_uniform_weighted_and_deterministic(spark, shop):
    orders_df = read_table(spark, shop, "shop_orders")
    population = collect_sorted_rows(
        draw_stratified_audit_sample(orders_df, size=1_000_000)
    )
    assert len(population) == orders_df.count()

    sample = collect_sorted_rows(draw_stratified_audit_sample(orders_df))
    assert sample == collect_sorted_rows(
        draw_stratified_audit_sample(orders_df.repartition(5, "total_amount"))
    )
    assert sample != collect_sorted_rows(
        draw_stratified_audit_sample(orders_df, seed=8)
    )
    assert {row[:5] for row in sample} <= {row[:5] for row in population}
    for stratum, size in Counter(row[1:3] for row in population).items():
        stratum_sample = [row for row in sample if row[1:3] == stratum]
        assert len({row[0] for row in stratum_sample}) == min(size, 200)
        assert {row[4:] for row in stratum_sample} == {
            (size, size / len(stratum_sample))
        }

        ids = [row[0] for row in population if row[1:3] == stratum]
        lower_half = (size + 1) // 2
        lower_half_sampled = sum(
            row[0] <= ids[lower_half - 1] for row in stratum_sample
        )
        assert lower_half_sampled / len(stratum_sample) == pytest.approx(
            lower_half / size, abs=0.16
        )
