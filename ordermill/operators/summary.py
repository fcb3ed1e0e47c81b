"""Summary metrics for extracted orders, each computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import as_timestamp, format_timestamp
from ordermill.functions.money import nan_to_null, money_sum
from ordermill.operators.curation import in_countries
from ordermill.schemas import MONEY, require_columns


def summarize_orders(
    orders: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the row count, revenue, validation counts, sorted countries and date range.

    The result has one row, or one per group of ``by``. Revenue includes every status and rounds
    each amount to the nearest cent. The validation counts are null if ``validation_status`` is
    missing. ``extra_aggs`` are additional named aggregates to compute in the same pass.
    """
    require_columns(orders)
    ordered_at = as_timestamp(orders, "ordered_at")

    def count_with_status(validation_status: str) -> Column:
        if "validation_status" not in orders.columns:
            return F.lit(None).cast("bigint")
        return F.count_if(F.col("validation_status") == validation_status)

    date_range = F.array(
        format_timestamp(F.min(ordered_at)), format_timestamp(F.max(ordered_at))
    )
    return orders.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        money_sum(nan_to_null(orders).cast(MONEY)).alias("total_revenue"),
        count_with_status(rules.VALID).alias("valid_rows"),
        count_with_status(rules.INVALID).alias("invalid_rows"),
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.array_compact(date_range).alias("date_range"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def quality_metrics(
    orders: DataFrame, countries: Collection[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows of a raw extract that each export step would affect.

    ``rows_in`` covers every row; the other counts cover the rows that pass the country filter.
    """
    amount = nan_to_null(require_columns(orders))
    is_valid = rules.is_valid(amount)
    conditions = {
        "rows_in_countries": F.lit(True),
        "invalid_rows": ~is_valid,
        "amounts_filled": amount.isNull(),
        "amounts_clipped": amount < 0,
        **{
            f"size_{band.lower()}": rules.size_label(amount) == band
            for band in rules.SIZE_BANDS
        },
        "rows_kept": is_valid & rules.is_completed(),
    }
    country_filter = in_countries(countries)
    return orders.groupBy(*by).agg(
        F.count("*").alias("rows_in"),
        *(
            F.count_if(country_filter & condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
