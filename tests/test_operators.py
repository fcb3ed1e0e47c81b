"""Tests comparing skew-resistant operators with simple reference implementations."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill import files
from ordermill.operators import split_window as split
from ordermill.operators.components import connected_components
from ordermill.operators.quantiles import (
    compute_cumulative_counts,
    midpoint_median,
    percentile,
)
from ordermill.operators.ranking import top_with_ties
from ordermill.operators.series import fill_missing_days
from ordermill.workspace import get_checkpoint_root
from tests.building import table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Skewed rows: a third with key 'hot', a third with a null key, many null times and values."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", None, str(rng.randrange(60))]),
            rng.choice([None, 7, rng.randrange(50)]),
            row_id,
            rng.choice([None, None, rng.randrange(-9, 10)]) if row_id > 200 else None,
        )
        for row_id in range(900)
    ]
    return table(spark, "key string, time int, id int, value int", rows)


@pytest.mark.parametrize("block_rows", [16, 1_000_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_native_window(lopsided, configure, keys, block_rows):
    configure(split.MIN_BLOCK_ROWS_KEY, block_rows)
    window = split.SplitWindow.over(lopsided, keys, ["time", "id"])
    assert window.divided == (block_rows == 16)
    actual = (
        window.with_columns(
            running=split.running_sum("value"),
            whole=split.group_sum("value"),
            peak=split.max_before("value"),
            known=split.last_before("value"),
            before=split.previous("value"),
        )
        .where(F.col("id").between(150, 400))
        .with_columns(after=split.lead("running"))
    )

    ordered_window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (
        lopsided.withColumn(
            "running", F.coalesce(F.sum("value").over(ordered_window), F.lit(0))
        )
        .withColumn("whole", F.sum("value").over(Window.partitionBy(*keys)))
        .withColumn("peak", F.max("value").over(preceding_window))
        .withColumn("known", F.last("value", ignorenulls=True).over(preceding_window))
        .withColumn("before", F.lag("value").over(ordered_window))
        .where(F.col("id").between(150, 400))
        .withColumn("after", F.lead("running").over(ordered_window))
    )
    assert collect_sorted_rows(actual.to_frame()) == collect_sorted_rows(expected)


def test_split_window_distributes_hot_key_with_identical_timestamps(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_count = 900_000
    key = F.when(F.col("id") >= row_count // 2, F.col("id"))
    df = spark.range(row_count, numPartitions=8).withColumns(
        {"key": key, "time": F.lit(0)}
    )
    numbered = split.SplitWindow.over(df, ["key"], ["time", "id"]).with_columns(
        number=split.running_sum(F.lit(1))
    )
    partition_stats_df = (
        numbered.to_frame()
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("number"))
    )
    _, partition_sizes, max_row_numbers = zip(*partition_stats_df.collect())
    assert (sum(partition_sizes), max(max_row_numbers)) == (row_count, row_count // 2)
    assert max(partition_sizes) < row_count / 4


def test_percentiles_are_exact(lopsided, tiny_blocks):
    non_null_df = lopsided.dropna(subset="value")
    actual = compute_cumulative_counts(non_null_df, ["key"], "value").groupBy("key")
    actual = actual.agg(percentile("value", 25), midpoint_median("value"))
    lower_quartile = F.expr("percentile_disc(0.25) within group (order by value)")
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        non_null_df.groupBy("key").agg(lower_quartile, F.median("value"))
    )


@pytest.mark.parametrize("pruned_up_to", [1000, 1])
def test_top_with_ties_matches_rank_filter(lopsided, configure, pruned_up_to):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", pruned_up_to)
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    expected = lopsided.withColumn("rank", rank).where("rank <= 5")
    assert collect_sorted_rows(
        top_with_ties(lopsided, "value", 5, "rank", ["key"])
    ) == collect_sorted_rows(expected)


def test_series_is_truncated_or_padded_to_end_date(spark):
    totals = [("a", "2026-02-27", 1), ("a", "2026-03-05", 2), (None, "2026-02-28", 3)]
    df = table(spark, "key string, day date, n int", totals)
    filled_df = fill_missing_days(df, "day", ["key"], until=date(2026, 3, 1))
    assert [n for *_, n in collect_sorted_rows(filled_df)] == [3, 0, 1, 0, 0]


def test_fills_gap_between_min_and_max_supported_dates(spark):
    endpoints_df = spark.sql(
        "VALUES (DATE '0001-01-01', 1), (DATE '9999-12-31', 2) AS ends(day, orders)"
    )
    day_offset = F.datediff("day", F.lit("0001-01-01"))
    totals = (
        fill_missing_days(endpoints_df, "day")
        .agg(F.count("*"), F.sum(day_offset), F.sum("orders"))
        .first()
    )
    day_count = date.max.toordinal()
    assert totals == (day_count, sum(range(day_count)), 3)


def test_connected_components_retains_only_last_checkpoint(spark):
    def list_checkpoints():
        return set(files.find(spark, f"{get_checkpoint_root(spark)}/stars-*"))

    checkpoints_before = list_checkpoints()
    components_df = connected_components(
        spark.range(8).selectExpr("id", "id + 1 AS next"), "id", "next"
    )
    assert (
        len(list_checkpoints() - checkpoints_before) == 1
        and collect_sorted_rows(components_df, "root") == [(0,)] * 8
    )


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((2500, leaf) for leaf in range(2000, 2300))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(5, None), (None, None), (4000, 4000), *edges[:20]]

    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if None not in (src, dst):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    actual = connected_components(table(spark, "a bigint, b bigint", edges), "a", "b")
    assert collect_sorted_rows(actual) == sorted(expected)
