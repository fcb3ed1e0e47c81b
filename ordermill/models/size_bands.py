"""Refitting the size bands to the actual order amounts."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.money import money_sum


def fit_size_bands(
    orders: DataFrame,
    initial_bands: Mapping[str, int] = rules.SIZE_BANDS,
    max_iterations: int = 50,
    reach: int = 1000,
) -> DataFrame:
    """Refit the size bands with one-dimensional k-means on the log amounts of completed orders.

    Each iteration moves every bound to the geometric mean of its two adjacent centroids, rounded
    to an integer. A scan builds a histogram with unit-width bins within ``reach`` of a bound and
    one bin per remaining interval. This small, bounded histogram is reused until a bound moves by
    more than ``reach``, so the fit is exact and usually needs one scan.
    """
    sales = orders.where(rules.is_completed() & (F.col("total_amount") > 0))
    labels = sorted(initial_bands, key=initial_bands.get)
    bounds = scanned_bounds = [initial_bands[label] for label in labels[1:]]
    bins = _aggregate_bins_near_bounds(sales, bounds, reach)
    for _ in range(max_iterations):
        if any(
            abs(current - scanned) > reach
            for current, scanned in zip(bounds, scanned_bounds, strict=True)
        ):
            bins, scanned_bounds = (
                _aggregate_bins_near_bounds(sales, bounds, reach),
                bounds,
            )
        if (new_bounds := _update_bounds(bins, bounds)) == bounds:
            break
        bounds = new_bounds

    bands = dict(zip(labels, [0, *bounds], strict=True))

    def summarize_band(label: str) -> Column:
        in_band = F.col("label") == label
        return F.struct(
            F.lit(label).alias("order_size_label"),
            F.lit(bands[label]).cast("bigint").alias("lower_bound"),
            F.count_if(in_band).alias("orders"),
            money_sum(F.when(in_band, F.col("total_amount"))).alias("revenue"),
        )

    labelled = sales.withColumn("label", rules.size_label("total_amount", bands))
    return labelled.agg(F.array(*map(summarize_band, labels)).alias("bands")).select(
        F.inline("bands")
    )


def _aggregate_bins_near_bounds(
    sales: DataFrame, bounds: Sequence[int], reach: int
) -> list[Row]:
    """Collect at most 2 * ``reach`` + 2 bins per bound, plus one, regardless of the order count."""
    amount_floor = F.floor("total_amount").cast("bigint")
    unit_bin = F.coalesce(
        *(
            F.when(F.abs(amount_floor - bound) <= reach, amount_floor)
            for bound in bounds
        )
    )
    band_index = sum((amount_floor >= bound).cast("int") for bound in bounds)
    bins = sales.groupBy(unit_bin, band_index).agg(
        F.min(amount_floor).alias("start"),
        F.count("*").alias("orders"),
        F.sum(F.log("total_amount")).alias("logs"),
    )
    return bins.collect()


def _update_bounds(bins: Sequence[Row], bounds: Sequence[int]) -> list[int]:
    counts = [0] * (len(bounds) + 1)
    log_sums = [0.0] * (len(bounds) + 1)
    for bin_row in bins:
        band_index = bisect_right(bounds, bin_row.start)
        counts[band_index] += bin_row.orders
        log_sums[band_index] += bin_row.logs
    means = [
        total / count if count else None
        for total, count in zip(log_sums, counts, strict=True)
    ]
    return [
        (
            bound
            if None in adjacent_means
            else math.floor(round(math.exp(sum(adjacent_means) / 2), 9) + 0.5)
        )
        for bound, adjacent_means in zip(bounds, pairwise(means), strict=True)
    ]
