"""Range filters that summarize a batch's lookup values for Parquet data skipping."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName, as_column

_MAX_RANGES = 128
_MAX_COLLECTED = 1 << 16
_COARSENING_BITS = 8


@dataclass(frozen=True)
class RangeSet:
    """Disjoint, inclusive ranges of longs in ascending order."""

    lows: list[int]
    highs: list[int]

    @classmethod
    def between(cls, low: int, high: int = 2**63 - 1) -> RangeSet:
        """Build a set containing the single range ``[low, high]``."""
        return cls([low], [high])

    @classmethod
    def around(cls, df: DataFrame, column: ColumnOrName, margin: int = 0) -> RangeSet:
        """Build a bounded number of ranges covering all non-null values, padded by ``margin``.

        Ranges are split at the widest gaps between values. If there are too many values to collect,
        they are rounded into progressively wider buckets, so a large batch skips less data.
        """
        for bits in range(0, 64, _COARSENING_BITS):
            bucket_start = F.shiftleft(
                F.shiftright(as_column(column).cast("long"), bits), bits
            )
            buckets = (
                df.select(bucket_start).dropna().distinct().take(_MAX_COLLECTED + 1)
            )
            if len(buckets) <= _MAX_COLLECTED:
                break
        if not buckets:
            return cls([], [])
        lows = np.array(sorted(bucket - margin for (bucket,) in buckets), object)
        highs = lows + ((1 << bits) - 1 + 2 * margin)
        gaps = (lows[1:] - highs[:-1]).astype(float)
        split_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
        split_indices = split_indices[gaps[split_indices] > 1]
        return cls(
            [lows[0], *lows[split_indices + 1]], [*highs[split_indices], highs[-1]]
        )

    def overlap(self, low: int, high: int) -> bool:
        """Return whether ``[low, high]`` overlaps any range in the set."""
        index = bisect_left(self.highs, low)
        return index < len(self.lows) and self.lows[index] <= high

    def condition(self, low_col: str, high_col: str) -> Column:
        """Express ``overlap`` on two columns as comparisons that can be pushed down to Parquet."""
        ranges = zip(self.lows, self.highs)
        predicates = [
            f"{high_col} >= {start}L AND {low_col} <= {end}L" for start, end in ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")
