"""Window functions over groups that are too large for one task.

``Window.partitionBy("customer_id")`` sends all of a customer's rows to one task, and a window
without keys sends the whole table there. ``SplitWindow`` computes the same results in three steps:

1. Sample the input to find oversized groups and the sort key boundaries that split each into
   blocks. Sampling only affects load balancing: any boundaries give the same, exact result.
2. Run a regular window per group and block. Every group that is not split forms a single block.
3. Aggregate each block of a split group into one summary row. A window over the summaries computes
   each block's carry-over from the other blocks, which is then joined back.

The input is shuffled once. The sample size is tied to the number of shuffle partitions, so the
boundaries and summaries are small enough to broadcast regardless of table size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName, as_column
from ordermill.functions.money import null_to_zero
from ordermill.operators.joins import join_null_safe
from ordermill.workspace import materialize

# Session config key for the minimum number of rows per block.
MIN_BLOCK_ROWS_KEY = "spark.ordermill.splitWindow.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = "40000"

_SAMPLES_PER_BLOCK = 16
_BLOCKS_PER_PARTITION = 4

# Internal columns: the split group's id (null for other groups) and the block index within it.
_GROUP, _BLOCK = "_divided_group", "_block"


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function decomposed into per-block and cross-block steps."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> SplitWindowFunction:
    """Compute the cumulative sum through the current row, treating nulls as 0."""
    return SplitWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda local, carry: null_to_zero(F.coalesce(carry + local, local, carry)),
    )


def group_sum(value: ColumnOrName) -> SplitWindowFunction:
    """Compute the sum over the row's entire group."""
    return SplitWindowFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda local, group_total: F.coalesce(group_total, local),
    )


def max_before(value: ColumnOrName) -> SplitWindowFunction:
    """Compute the maximum over the preceding rows. Cheaper than ``last_before``."""
    return SplitWindowFunction(
        lambda window: F.max(value).over(_preceding_frame(window)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        F.greatest,
    )


def last_before(value: ColumnOrName) -> SplitWindowFunction:
    """Get the last non-null value in the preceding rows."""
    return SplitWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(_preceding_frame(window)),
        lambda sort_key: F.max_by(
            value, F.when(as_column(value).isNotNull(), sort_key)
        ),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        F.coalesce,
    )


def _neighbour(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> SplitWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the block.
    wrapped = F.struct(as_column(value).alias("value"))
    return SplitWindowFunction(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda summary, window: offset_fn(summary).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous(value: ColumnOrName) -> SplitWindowFunction:
    """Get the previous row's value (lag), or null for the group's first row."""
    return _neighbour(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> SplitWindowFunction:
    """Get the next row's value, or null for the group's last row."""
    return _neighbour(value, F.lead, F.min_by)


@dataclass(frozen=True)
class SplitWindow:
    """A partitioned, ordered DataFrame that supports chaining window functions and filters."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    divided: bool

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        spread_like: DataFrame | None = None,
    ) -> SplitWindow:
        """Partition ``df`` by ``keys`` and sort by ``order_by``, ascending with nulls first.

        ``order_by`` should be unique within a group, because ties cannot be split across blocks.
        If ``df`` is an aggregate, pass its input as ``spread_like``: sampling that saves a shuffle.
        """
        boundaries = _compute_block_boundaries(
            df if spread_like is None else spread_like, keys, order_by
        )
        largest_group = (
            boundaries.select(F.size("_cuts").alias("cuts"))
            .orderBy(F.desc("cuts"))
            .first()
        )
        if largest_group is None:
            return cls(df, keys, order_by, divided=False)
        if keys:
            df = join_null_safe(df, F.broadcast(boundaries), keys, "left")
        else:
            df = df.withColumns(
                {name: boundaries.select(name).scalar() for name in boundaries.columns}
            )

        # Find each row's block by binary search, unrolled to stay in whole-stage codegen.
        df = df.withColumn(_BLOCK, F.lit(0))
        for bit in reversed(range(largest_group.cuts.bit_length())):
            candidate = F.col(_BLOCK) + (1 << bit)
            reaches_boundary = F.get("_cuts", candidate - 1) <= _position(order_by)
            df = df.withColumn(
                _BLOCK, F.when(reaches_boundary, candidate).otherwise(F.col(_BLOCK))
            )
        return cls(df.drop("_cuts"), keys, order_by, divided=True)

    def with_columns(self, **functions: SplitWindowFunction) -> SplitWindow:
        """Add one column per window function. Chained calls share one shuffle."""
        partition_cols = [*self.keys, _GROUP, _BLOCK] if self.divided else self.keys
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: f.within_block(window) for name, f in functions.items()}
        )
        output_cols, carry = df.columns, dict.fromkeys(functions, F.lit(None))
        if self.divided:
            df = df.join(
                F.broadcast(self._inheritance(functions)), [_GROUP, _BLOCK], "left"
            )
            carry = {name: F.col(f"_inherited_{name}") for name in functions}
        combined = {
            name: f.combine(F.col(name), carry[name]) for name, f in functions.items()
        }
        return replace(self, rows=df.withColumns(combined).select(output_cols))

    def where(self, condition: Column) -> SplitWindow:
        """Filter by ``condition``. Subsequent window functions see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, dropping internal columns."""
        return self.rows.drop(_GROUP, _BLOCK)

    def _inheritance(self, functions: dict[str, SplitWindowFunction]) -> DataFrame:
        sort_key = _position(self.order)
        summary_window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
        carry_cols = [
            f.across_blocks(F.col(name), summary_window).alias(f"_inherited_{name}")
            for name, f in functions.items()
        ]
        return (
            self.rows.where(F.col(_GROUP).isNotNull())
            .groupBy(_GROUP, _BLOCK)
            .agg(
                *(
                    f.block_summary(sort_key).alias(name)
                    for name, f in functions.items()
                )
            )
            .select(_GROUP, _BLOCK, *carry_cols)
        )


def _position(order_by: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *(as_column(column).alias(f"part_{i}") for i, column in enumerate(order_by))
    )


def _compute_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return one row per oversized group, with its block boundaries in sort order.

    The result is materialized so that a retried task assigns every row to the same block.
    """
    conf = df.sparkSession.conf
    sample_rate = _SAMPLES_PER_BLOCK / int(
        conf.get(MIN_BLOCK_ROWS_KEY, _DEFAULT_MIN_BLOCK_ROWS)
    )
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BLOCKS_PER_PARTITION * _SAMPLES_PER_BLOCK

    # Keeping one sampled row per hash bucket bounds the sample without knowing the table size.
    sample_key = F.struct(*keys, _position(order_by).alias("_position"))
    sample_hash = F.xxhash64(sample_key)
    sort_keys = F.sort_array(F.collect_list("_position"))
    block_starts = F.filter(
        sort_keys, lambda _, i: (i > 0) & (i % _SAMPLES_PER_BLOCK == 0)
    )
    boundaries = (
        df.sample(min(sample_rate, 1.0), seed=0)
        .groupBy(F.pmod(sample_hash, num_buckets))
        .agg(F.min_by(sample_key, sample_hash).alias("drawn"))
        .select("drawn.*")
        .groupBy(*keys)
        .agg(block_starts.alias("_cuts"))
        .where(F.size("_cuts") > 0)
        .withColumn(_GROUP, F.monotonically_increasing_id())
    )
    return materialize(boundaries, "cut-points")
