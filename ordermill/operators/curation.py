"""Validating, cleaning and enriching extracted orders.

Every step is a projection or a filter. Steps chain with ``DataFrame.transform`` in any order,
preserve extra columns, and compile into a single codegen stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import rules
from ordermill.functions.dates import as_timestamp
from ordermill.functions.money import clamp_non_negative, nan_to_null
from ordermill.schemas import require_columns


def in_countries(countries: Collection[str] | None) -> Column:
    """Return whether the country exactly matches one of ``countries``; true if none are given."""
    if isinstance(countries, str):
        raise TypeError(
            f"countries must be a list of codes, not the text {countries!r}"
        )
    return F.col("country").isin(*countries) if countries else F.lit(True)


def is_valid_completed() -> Column:
    """Return whether a tagged order is valid and completed, and therefore publishable."""
    return (F.col("validation_status") == rules.VALID) & rules.is_completed()


def filter_countries(orders: DataFrame, countries: Collection[str] | None) -> DataFrame:
    """Filter orders to the given countries. ``None`` or an empty list disables the filter."""
    return orders.where(in_countries(countries))


def tag_validity(
    orders: DataFrame, statuses: Collection[str] = rules.KNOWN_STATUSES
) -> DataFrame:
    """Add ``validation_status`` ('OK' or 'INVALID') without dropping any rows.

    A valid order has a customer id, a name, a known status and a non-negative amount.
    """
    is_valid = rules.is_valid(nan_to_null(require_columns(orders)), statuses)
    validation_status = F.when(is_valid, rules.VALID).otherwise(rules.INVALID)
    return orders.withColumn("validation_status", validation_status)


def clean_amounts(orders: DataFrame, flag: str | None = None) -> DataFrame:
    """Set null, NaN and negative amounts to 0, marking them in the optional ``flag`` column."""
    amount = nan_to_null(orders)
    columns = {"total_amount": clamp_non_negative(amount)}
    if flag:
        columns[flag] = amount.isNull() | (amount < 0)
    return orders.withColumns(columns)


def label_order_size(
    orders: DataFrame, bands: Mapping[str, int] = rules.SIZE_BANDS
) -> DataFrame:
    """Add ``order_size_label``, the size band of the amount."""
    return orders.withColumn(
        "order_size_label", rules.size_label(nan_to_null(orders), bands)
    )


def enrich_orders(
    orders: DataFrame,
    processed_at: datetime | Column | None = None,
    high_value_above: int = rules.HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Add ``year``, ``month``, ``is_high_value`` and ``processed_at``.

    ``processed_at`` defaults to the time of this call, captured as a literal so that it is
    identical across rows and across re-evaluations of the result.
    """
    ordered_at = as_timestamp(orders, "ordered_at")
    return orders.withColumns(
        {
            "year": F.year(ordered_at),
            "month": F.month(ordered_at),
            "is_high_value": rules.is_high_value(nan_to_null(orders), high_value_above),
            "processed_at": F.lit(
                datetime.now(UTC) if processed_at is None else processed_at
            ),
        }
    )


def valid_completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders tagged 'OK'. Raise if ``validation_status`` is missing."""
    return require_columns(orders, ["validation_status", "status"]).where(
        is_valid_completed()
    )


def curate_orders(
    orders: DataFrame,
    countries: Collection[str] | None = None,
    processed_at: datetime | Column | None = None,
) -> DataFrame:
    """Apply all export transformations except the final filter.

    Validation runs before cleaning, so an order whose amount was corrected stays invalid.
    """
    return (
        require_columns(orders)
        .transform(filter_countries, countries)
        .transform(tag_validity)
        .transform(clean_amounts)
        .transform(label_order_size)
        .transform(enrich_orders, processed_at)
    )
