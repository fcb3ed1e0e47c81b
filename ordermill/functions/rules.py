"""Business rules for order validation, order size and VIP status."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName, as_column

# Allowed order statuses. Matching is exact and case-sensitive, so 'Completed' is unknown.
KNOWN_STATUSES = ("completed", "pending", "cancelled", "refunded")
COMPLETED, PENDING, CANCELLED, REFUNDED = KNOWN_STATUSES

# Values of the validation_status column.
VALID, INVALID = "OK", "INVALID"

# Size bands and their inclusive lower bounds.
SIZE_BANDS = {"S": 0, "M": 100, "L": 500, "XL": 1000}

# The threshold is exclusive, so an order of exactly 500 is 'L' but not high-value.
HIGH_VALUE_THRESHOLD = 500

# A VIP's completed order count and rounded mean amount must both exceed these thresholds.
VIP_ORDER_COUNT_THRESHOLD = 2
VIP_MEAN_AMOUNT_THRESHOLD = 500


def is_completed() -> Column:
    """Return whether the order is completed and therefore counts towards revenue."""
    return F.col("status") == COMPLETED


def has_name() -> Column:
    """Return whether ``full_name`` is neither null nor empty. Whitespace counts as a name."""
    return F.col("full_name").isNotNull() & (F.col("full_name") != "")


def order_checks(
    amount: Column, statuses: Collection[str] = KNOWN_STATUSES
) -> dict[str, Column]:
    """Return the predicates a valid order must pass, keyed by failure reason. None can be null."""
    return {
        "no_customer_id": F.col("customer_id").isNotNull(),
        "no_name": has_name(),
        "unknown_status": F.col("status").isNotNull() & F.col("status").isin(*statuses),
        "no_amount": amount.isNotNull(),
        "negative_amount": amount.isNull() | (amount >= 0),
    }


def is_valid(amount: Column, statuses: Collection[str] = KNOWN_STATUSES) -> Column:
    """Return whether the order passes every validation check."""
    return reduce(operator.and_, order_checks(amount, statuses).values())


def failed_checks(amount: Column, statuses: Collection[str] = KNOWN_STATUSES) -> Column:
    """Return the comma-separated failure reasons, or an empty string for a valid order."""
    checks = order_checks(amount, statuses)
    return F.concat_ws(
        ",", *(F.when(~passed, reason) for reason, passed in checks.items())
    )


def size_label(amount: ColumnOrName, bands: Mapping[str, int] = SIZE_BANDS) -> Column:
    """Return the size band for the amount. Null and negative amounts get the lowest band."""
    lowest_band, *higher_bands = sorted(bands, key=bands.get)
    label = F.lit(lowest_band)
    for band in higher_bands:
        label = F.when(as_column(amount) >= bands[band], band).otherwise(label)
    return label


def is_high_value(
    amount: ColumnOrName, threshold: int = HIGH_VALUE_THRESHOLD
) -> Column:
    """Return whether the amount exceeds the threshold, or false if the amount is null."""
    return F.coalesce(as_column(amount) > threshold, F.lit(False))


def is_vip(
    order_count: Column,
    priced_order_count: Column,
    total_spent: Column,
    count_threshold: int = VIP_ORDER_COUNT_THRESHOLD,
    mean_threshold: int = VIP_MEAN_AMOUNT_THRESHOLD,
) -> Column:
    """Return whether a customer's order count and mean amount both exceed the VIP thresholds.

    The mean covers only orders with a non-null amount. It is treated as rounded to cents, so it
    must exceed the threshold by at least half a cent.
    """
    min_total = priced_order_count * (mean_threshold + Decimal("0.005"))
    return (
        (order_count > count_threshold)
        & (priced_order_count > 0)
        & (total_spent >= min_total)
    )
