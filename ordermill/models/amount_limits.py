"""Compute per-country outlier thresholds for order amounts using iterative sigma clipping.

Each pass drops the amounts above the mean plus a multiple of the standard deviation, so only the
upper tail is clipped. The ``kept`` struct holds the clipping state: the count ``n``, sum ``s`` and
sum of squares ``q`` of the remaining amounts in cents, the ``limit`` of the current pass, and the
number of ``passes`` started.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.extraction import with_country
from ordermill.operators.joins import join_null_safe
from ordermill.workspace import materialize

_MOMENT_COLUMNS = ("n", "s", "q")


def country_amount_limits(
    orders: DataFrame,
    customers: DataFrame,
    n_sigma: int = 4,
    max_passes: int = 20,
    scan_range: int = 3000,
) -> DataFrame:
    """Return each country's order count before and after clipping, clipped mean and upper limit.

    The orders are read once and aggregated into counts per amount. Each scan of those counts
    collects, per country, one bucket for everything above the limit, plus the individual amounts
    up to ``scan_range`` below it. That bounded list is reused by every pass whose limit stays in
    range, so a few scans give the exact result.
    """
    clipping = _Clipping(n_sigma, max_passes)
    amount_counts = (
        with_country(orders.where(F.col("total_amount") > 0), customers)
        .groupBy("country", "total_amount")
        .count()
        .select(
            "country",
            (F.col("total_amount") * 100).cast("bigint").alias("cents"),
            "count",
        )
    )
    amount_counts = materialize(amount_counts, "amount-counts")

    # Invariant: every amount above a country's ceiling has already been dropped.
    state = F.col("kept")
    limit = F.col("kept.limit")
    ceiling = F.col("ceiling")
    initial_state = F.struct(
        *_exact_moment_sums(), F.max("cents").alias("limit"), F.lit(0).alias("passes")
    )
    country_states = amount_counts.groupBy("country").agg(
        F.sum("count").alias("orders"),
        F.max("cents").alias("ceiling"),
        initial_state.alias("kept"),
    )
    scan_lower_bound = limit - scan_range * 100
    while True:
        current_state = F.when(limit < ceiling, state).otherwise(
            clipping.next_pass(state)
        )
        country_states = materialize(
            country_states.withColumn("kept", current_state), "amount-limits"
        )
        active_countries = country_states.where(limit < ceiling)
        if active_countries.isEmpty():
            break
        tail_buckets = (
            join_null_safe(amount_counts, active_countries, ["country"])
            .where((F.col("cents") > scan_lower_bound) & (F.col("cents") <= ceiling))
            .groupBy("country", F.least("cents", limit + 1).alias("level"))
            .agg(*_exact_moment_sums())
            .groupBy("country")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("level", *_MOMENT_COLUMNS)), asc=False
                ).alias("top")
            )
        )
        clipped_state = F.coalesce(F.aggregate("top", state, clipping.meet), state)
        country_states = (
            join_null_safe(country_states, tail_buckets, ["country"], "left")
            .withColumns({"kept": clipped_state, "ceiling": scan_lower_bound})
            .select(
                "country", "orders", "kept", F.greatest(ceiling, limit).alias("ceiling")
            )
        )

    return country_states.select(
        "country",
        "orders",
        state["n"].cast("bigint").alias("kept_orders"),
        (state["s"].cast("double") / state["n"] / 100).alias("mean_amount"),
        (clipping.upper_limit(state) / 100).alias("upper_limit"),
    )


def _exact_moment_sums() -> list[Column]:
    cents = F.col("cents").cast("decimal(13,0)")
    return [
        F.sum(F.col("count") * power).cast("decimal(38,0)").alias(name)
        for name, power in zip(_MOMENT_COLUMNS, (1, cents, cents * cents), strict=True)
    ]


@dataclass(frozen=True)
class _Clipping:
    deviations: int
    max_passes: int

    def upper_limit(self, state: Column) -> Column:
        """Return the mean plus the allowed number of standard deviations, in cents.

        The sums are centered on an integer before the cast to double. This keeps rounding error
        from dropping an amount exactly at the limit, e.g. when all amounts are equal.
        """
        n, s, q = (state[name] for name in _MOMENT_COLUMNS)
        center = F.call_function("div", s, n)
        centered_sum = s - center * n
        centered_sum_squares = (q - center * (s + centered_sum)).cast("double")
        scaled_stddev = F.sqrt(
            F.greatest(
                centered_sum_squares * n - centered_sum.cast("double") ** 2, F.lit(0.0)
            )
        )
        return center + (centered_sum + scaled_stddev * self.deviations) / n

    def next_pass(self, state: Column) -> Column:
        """Start the next pass unless ``max_passes`` is reached. The limit never increases."""
        limit = F.least(state["limit"], F.floor(self.upper_limit(state)))
        next_state = _clipping_state(
            [state[name] for name in _MOMENT_COLUMNS], limit, state["passes"] + 1
        )
        return F.when(state["passes"] < self.max_passes, next_state).otherwise(state)

    def meet(self, state: Column, bucket: Column) -> Column:
        """Drop the highest remaining bucket from the state if it exceeds the limit.

        If the bucket is within the current limit, start the next pass and check against its limit.
        """
        pass_state = F.when(bucket["level"] > state["limit"], state).otherwise(
            self.next_pass(state)
        )
        remaining_sums = [state[name] - bucket[name] for name in _MOMENT_COLUMNS]
        clipped_state = _clipping_state(
            remaining_sums, pass_state["limit"], pass_state["passes"]
        )
        return F.when(bucket["level"] > pass_state["limit"], clipped_state).otherwise(
            pass_state
        )


def _clipping_state(sums: list[Column], limit: Column, passes: Column) -> Column:
    names = (*_MOMENT_COLUMNS, "limit", "passes")
    return F.struct(
        *(value.alias(name) for name, value in zip(names, [*sums, limit, passes]))
    )
