"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import ordermill as om
from ordermill.operators.joins import build_id_lookup, join_totals
from ordermill.reports import queries
from tests import building
from tests.comparing import assert_same_rows


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that runs a query and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 2000)

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return execute_and_explain


def test_cutoff_filter_is_pushed_down(spark, shop, final_plan):
    plan = final_plan(queries.recent_orders(spark, shop))
    assert "GreaterThanOrEqual(ordered_at,2026-06-29T00:00)" in plan


def test_monthly_revenue_uses_column_pruning_and_partial_aggregation(
    spark, shop, final_plan
):
    plan = final_plan(queries.monthly_revenue(spark, shop))
    assert (
        "struct<ordered_at:timestamp_ntz,status:string,total_amount:decimal(12,2)>"
        in plan
    )
    assert "EqualTo(status,completed)" in plan and "partial_sum" in plan


def test_ranking_applies_limit_before_single_partition_shuffle(spark, shop, final_plan):
    plan = final_plan(queries.top_customers(spark, shop))
    assert re.search(r"WindowGroupLimit .* Partial|TakeOrderedAndProject", plan)


def test_curation_avoids_shuffle_and_pushes_down_filters(spark, shop, final_plan):
    extracts_df = om.read_table(spark, shop, "order_extracts")
    plan = final_plan(om.valid_completed(om.curate_orders(extracts_df, ["PL"])))
    assert "Exchange" not in plan
    assert "EqualTo(country,PL)" in plan and "EqualTo(status,completed)" in plan


@pytest.fixture
def big_shop(spark, shop, configure, tmp_path):
    """Return the shop's orders and customers, with Spark configured to plan them as large tables."""
    orders_df, customers_df = om.read_shop(spark, shop)
    orders_df.repartition(8).write.parquet(str(tmp_path / "orders"))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.minPartitionNum", 8)
    configure("spark.sql.shuffle.partitions", 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return spark.read.parquet(str(tmp_path / "orders")), customers_df


def test_customer_join_splits_skewed_partition(big_shop, final_plan):
    summary_df = om.summarize_orders(om.curate_orders(om.with_customers(*big_shop)))
    assert "SortMergeJoin(skew=true)" in final_plan(summary_df)


@pytest.fixture
def million_orders(spark):
    """Generate skewed orders: 70% for customer ID 1, and 10% each for IDs 2, 3 and null."""
    bucket = F.col("id") % 10
    customer_id = F.when(bucket > 3, 1).when(bucket > 0, bucket)
    return building.generate_orders(spark, 10**6, customer_id=customer_id)


@pytest.mark.usefixtures("big_shop")
def test_customer_join_avoids_sorting_large_orders_table(
    spark, million_orders, final_plan
):
    customers_df = building.customers(
        spark,
        {},
        {"country": "DE"},
        {"customer_id": 2, "country": "FR"},
        {"customer_id": None},
    )
    counts_df = (
        om.with_customers(million_orders, customers_df).groupBy("country").count()
    )
    plan = final_plan(counts_df)
    assert "ShuffledHashJoin(skew=true)" in plan and "Sort" not in plan
    expected = [("PL", 700_000), ("DE", 100_000), ("FR", 100_000), (None, 200_000)]
    assert_same_rows(counts_df.collect(), expected)


@pytest.mark.parametrize(
    ("accounts", "join"),
    [
        (10, "BroadcastHashJoin"),
        (700_000, "ShuffledHashJoin"),
        (10**8, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_customer_table_size(spark, capsys, accounts, join):
    orders_df = building.generate_orders(
        spark, 10**9, customer_id=F.col("id") % accounts
    )
    columns = "id AS customer_id", "string(id) AS full_name", "'PL' AS country"
    om.with_customers(orders_df, spark.range(accounts).selectExpr(*columns)).explain()
    assert join in capsys.readouterr().out


def test_join_totals_splits_skewed_partition(big_shop, final_plan):
    orders_df, _ = big_shop
    totals_df = orders_df.groupBy("customer_id").count()
    assert "skew=true" not in final_plan(orders_df.join(totals_df, "customer_id"))
    assert "skew=true" in final_plan(join_totals(orders_df, totals_df, "customer_id"))


@pytest.mark.parametrize(
    ("allowed", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_id_lookup_is_broadcast_only_within_threshold(
    big_shop, final_plan, allowed, join
):
    orders_df, customers_df = big_shop
    lookup_df = build_id_lookup(customers_df, "customer_id", max_broadcast=allowed)
    assert join in final_plan(orders_df.join(lookup_df, "customer_id", "left_semi"))
