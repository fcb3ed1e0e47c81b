"""Tests for reports and audits on small synthetic datasets with hand-calculated expected results.

The inputs cover each rule's edge cases: time boundaries, ties, equal change timestamps and null groups.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ordermill.catalog import discover_queries
from tests.awkward_shop import write_tables
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows

JUNE = "2026-06-10 12:00"
JULY = "2026-07-10 12:00"
CUSTOMERS = [(1, "Ada", "PL"), (2, "Bo", "PL"), (3, "Cy", None), (4, "", "DE")]
UNKNOWN_CUSTOMER_ID = 9
# Customers 10 and 11 tie at rank 10, and customer 12 falls outside the top 10.
SPEND_BY_CUSTOMER = {
    customer_id: 1000 - 10 * min(customer_id, 10) for customer_id in range(1, 12)
} | {12: 800}


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a function that runs the query the test is named after and asserts the expected rows."""

    def assert_query_result(expected, **tables):
        tables_dir = write_tables(tmp_path, {"shop_customers": CUSTOMERS} | tables)
        result_df = discover_queries()[request.node.name.removeprefix("test_")](
            spark, tables_dir
        )
        typed_expected = make_arrow_table(
            result_df.schema.toNullable(), expected
        ).to_pylist()
        assert_same_rows(
            result_df.collect(), [tuple(row.values()) for row in typed_expected]
        )

    return assert_query_result


def orders(*rows):
    """Build order rows from (customer_id, ordered_at, amount[, status]) tuples.

    Order IDs start at 1, and the status defaults to "completed".
    """
    return [
        (order_id, customer_id, ordered_at, *(status or ["completed"]), amount)
        for order_id, (customer_id, ordered_at, amount, *status) in enumerate(rows, 1)
    ]


def change(
    order_id,
    changed_at="2026-08-01",
    op="update",
    ordered=JULY,
    status="completed",
    amount=10,
):
    payload = (None,) * 4 if op == "delete" else (1, ordered, status, amount)
    return order_id, op, changed_at, changed_at, *payload


def feed(*changes):
    """Build a change feed with IDs starting at 1, in reverse order and with the last change duplicated."""
    change_rows = [(change_id, *row) for change_id, row in enumerate(changes, 1)]
    return [*reversed(change_rows), change_rows[-1]]


def make_lake_order_row(order_id, ordered_at, amount, customer=CUSTOMERS[0]):
    return order_id, *customer, ordered_at, "completed", amount, "2026-07-12"


def day(start_date, offset_days):
    return date.fromisoformat(start_date) + timedelta(days=offset_days)


def test_country_revenue_growth(check):
    order_rows = [(1, "2025-01-10", 100), (1, "2025-03-10", 150), (2, "2026-01-10", 50)]
    order_rows += [
        (3, "2026-01-11", 100),
        (UNKNOWN_CUSTOMER_ID, "2026-01-12", 50),
        (3, "2026-02-01", None),
    ]
    expected = [
        ("PL", "2025-01", 1, 100, None, None, 1),
        ("PL", "2025-03", 1, 150, 50, None, 1),
        ("PL", "2026-01", 1, 50, -66.7, -50, 0.25),
        (None, "2026-01", 2, 150, None, None, 0.75),
        (None, "2026-02", 1, None, None, None, None),
    ]
    check(expected, shop_orders=orders(*order_rows))


def test_daily_revenue_trend(check):
    order_rows = orders(
        (1, "2026-01-31", 5),
        (2, "2026-03-02", 7),
        (UNKNOWN_CUSTOMER_ID, "2026-01-01", None),
    )
    expected = [
        ("PL", "2026-01-31", 1, 5, 5, 5, 5),
        *(
            ("PL", day("2026-01-31", n), 0, 0, 5 if n < 7 else 0, 5, 0)
            for n in range(1, 30)
        ),
        ("PL", "2026-03-02", 1, 7, 7, 7, 7),
        (None, "2026-01-01", 1, 0, 0, 0, 0),
    ]
    check(expected, shop_orders=order_rows)


def test_revenue_cube(check):
    expected = [
        (
            grouping_id,
            None if grouping_id & 4 else "2026-07",
            None,
            None if grouping_id & 1 else "L",
            2,
            1,
            1,
            1000.01,
        )
        for grouping_id in range(8)
    ]
    check(expected, shop_orders=orders((3, JULY, 500), (3, JULY, 500.01), (4, JULY, 7)))


def test_monthly_status_mix(check):
    order_rows = [
        (1, JULY, 100),
        (1, JULY, 499.99, "refunded"),
        (1, JULY, 100, "Completed"),
    ]
    order_rows += [
        (1, JULY, -5, "cancelled"),
        (1, JULY, 99.99, "pending"),
        (1, None, None, None),
    ]
    expected = [
        ("2026-07", "M", 1, 0, 0, 1, 1, 499.99, 0.5),
        ("2026-07", "S", 0, 1, 1, 0, 0, 0, None),
        (None, "S", 0, 0, 0, 0, 1, 0, None),
    ]
    check(expected, shop_orders=orders(*order_rows))


def test_revenue_growth_bridge(check):
    order_rows = [(1, "2026-01-05", 100), (2, "2026-01-05", 50), (3, "2026-01-05", 9)]
    order_rows += [(1, "2026-02-05", 130), (2, "2026-02-05", 20), (3, "2026-02-05", 0)]
    expected = [
        ("2026-01", 0, 159, 0, 0, 0, 0, 159),
        ("2026-02", 159, 0, 0, 30, 30, 9, 150),
        ("2026-03", 150, 0, 0, 0, 0, 150, 0),
        ("2026-04", 0, 0, 7, 0, 0, 0, 7),
    ]
    check(expected, shop_orders=orders(*order_rows, (1, "2026-04-05", 7)))


def test_top_customers_by_country(check):
    order_rows = [
        (customer_id, JULY, amount)
        for customer_id, amount in (SPEND_BY_CUSTOMER | {13: 501}).items()
    ]
    customer_rows = [
        *((customer_id, "Ada", "PL") for customer_id in SPEND_BY_CUSTOMER),
        (13, None, None),
    ]
    expected = [
        (n, "Ada", "PL", 3, SPEND_BY_CUSTOMER[n], 3 * SPEND_BY_CUSTOMER[n], min(n, 10))
        for n in range(1, 12)
    ]
    expected.append((13, None, None, 3, 501, 1503, 1))
    check(expected, shop_orders=orders(*order_rows * 3), shop_customers=customer_rows)


def test_monthly_customer_leaders(check):
    order_rows = [
        (customer_id, "2026-01-31", amount)
        for customer_id, amount in SPEND_BY_CUSTOMER.items()
    ]
    expected = [
        *(
            ("2026-01", n, SPEND_BY_CUSTOMER[n], min(n, 10), None, None)
            for n in range(1, 12)
        ),
        ("2026-02", 12, 5, 1, 800, 12),
        ("2026-04", 12, 0, 1, None, None),
    ]
    check(
        expected,
        shop_orders=orders(
            *order_rows, (12, "2026-02-01", 5), (12, "2026-04-01", None)
        ),
    )


def test_customer_value_ranking(check):
    order_rows = orders(
        (1, None, 40),
        (2, JULY, 40),
        (3, JULY, 15),
        (4, JULY, 5),
        (UNKNOWN_CUSTOMER_ID, JULY, 99),
    )
    tied_rows = [(1, 40, 1, 0.8, "A"), (2, 40, 1, 0.8, "A")]
    expected = [*tied_rows, (3, 15, 3, 0.95, "B"), (4, 5, 4, 1, "C")]
    check(expected, shop_orders=order_rows)


def test_customer_rfm_scores(check):
    order_rows = [(1, "2026-07-28 23:59:59", 10), (1, JULY, 10), (2, "2026-07-28", 20)]
    expected = [(1, 1, 2, 20, 2, 4, 2), (2, 1, 1, 20, 2, 1, 2), (3, 10, 1, 5, 1, 1, 1)]
    check(
        expected,
        shop_orders=orders(*order_rows, (3, "2026-07-19", 5), (4, "2026-07-29", 5)),
    )


def test_cohort_retention(check):
    order_rows = [(1, "2025-12-31", 10), (2, "2025-12-01", None), (1, "2026-02-01", -4)]
    expected = [
        ("2025-12", 0, 2, 2, 1, 10, 5),
        ("2025-12", 2, 2, 1, 0.5, -4, 3),
        ("2026-02", 0, 1, 1, 1, 5, 5),
    ]
    check(expected, shop_orders=orders(*order_rows, (3, "2026-02-02", 5)))


def test_rolling_active_customers(check):
    order_rows = orders(
        (1, "2026-01-01", None), (1, "2026-01-03", -1), (2, "2026-02-02", 1)
    )
    expected = [
        ("2026-01-01", 1, 1, 1, 1),
        *((day("2026-01-01", n), 0, int(n == 2), int(n <= 8), 1) for n in range(1, 32)),
        ("2026-02-02", 1, 1, 1, 1),
    ]
    check(expected, shop_orders=order_rows)


def test_customer_order_timeline(check):
    first_ts = "2026-01-01 10:00"
    in_window_ts = "2026-01-31 09:59:59.999999"
    boundary_ts = "2026-01-31 10:00"
    order_rows = orders(
        (1, first_ts, 1),
        (1, in_window_ts, 2),
        (1, boundary_ts, 4),
        (1, boundary_ts, None),
    )
    expected = [
        (1, 1, first_ts, 1, None, 1, 1, 1),
        (2, 1, in_window_ts, 2, 30, 3, 2, 3),
        (3, 1, boundary_ts, 3, 0, 7, 3, 6),
        (4, 1, boundary_ts, 4, 0, 7, 3, 6),
    ]
    check(expected, shop_orders=order_rows)


def test_vip_periods(check):
    amounts = [
        (1, 600),
        (2, None),
        (3, 600),
        (4, 300),
        (5, 2000),
        (5, -1000),
        (6, 500.03),
    ]
    order_rows = orders(*((1, f"2026-07-0{n}", amount) for n, amount in amounts))
    check(
        [(1, "2026-07-03", "2026-07-04", 3), (1, "2026-07-06", None, 7)],
        shop_orders=order_rows,
    )


def test_customer_history(check):
    changes = feed(
        (1, "insert", "2026-01-01", "Ada", "PL"),
        (1, "update", "2026-01-02", "Ada", "PL"),
        (1, "update", "2026-01-03", "Bo", "PL"),
        (1, "update", "2026-01-03", "Ada", None),
        (1, "update", "2026-01-04", "Ada", None),
        (1, "delete", "2026-01-05", None, None),
        (1, "insert", "2026-01-06", "Ada", None),
    )
    expected = [
        (1, 1, "Ada", "PL", "2026-01-01", "2026-01-03", False),
        (1, 2, "Ada", None, "2026-01-03", "2026-01-05", False),
        (1, 3, "Ada", None, "2026-01-06", None, True),
    ]
    check(expected, customer_changes=changes)


def test_revenue_by_country_at_order_time(check):
    changes = feed(
        (1, "insert", "2026-07-02", "Ada", "FR"),
        (1, "update", "2026-07-02", "Ada", "DE"),
        (1, "delete", "2026-07-04", None, None),
        (1, "insert", "2026-07-06", "Ada", "PL"),
    )
    order_rows = [
        (1, "2026-07-01 23:59:59", 1),
        (1, "2026-07-02", 2),
        (1, "2026-07-05", 4),
    ]
    order_rows += [(1, "2026-07-06", 8), (UNKNOWN_CUSTOMER_ID, "2026-07-06", 16)]
    expected = [
        ("2026-07", None, 3, 21, 2),
        ("2026-07", "DE", 1, 2, 1),
        ("2026-07", "PL", 1, 8, 0),
    ]
    check(expected, shop_orders=orders(*order_rows), customer_changes=changes)


def test_revenue_restatement(check):
    changes = feed(
        change(1, ordered=JUNE, amount=11),
        change(1, ordered=JUNE, amount=15),
        change(3, op="delete"),
        change(4, op="insert", amount=None),
        change(2, amount=25),
    )
    order_rows = orders((1, JUNE, 10), (1, JUNE, 20), (1, JUNE, 40))
    expected = [("2026-06", 70, 0, 60, 5, 15), ("2026-07", 0, 25, 0, 0, 25)]
    check(expected, shop_orders=order_rows, order_changes=changes)


def test_lookback_coverage(check):
    changes = feed(
        change(3, op="delete"),
        change(1, ordered="2026-07-30"),
        change(2, ordered="2026-07-29 23:59:59"),
        change(2, ordered="2025-08-01 23:59:59"),
    )
    long_lookback_rows = [
        (days, 2, 1, 1, 1, 2 / 3) for days in (7, 14, 30, 60, 90, 180, 365)
    ]
    check(
        [(1, 0, 3, 2, 2, 0), (3, 1, 2, 1, 2, 1 / 3), *long_lookback_rows],
        order_changes=changes,
    )


def test_status_transitions(check):
    events = [
        (1, "00:00", "pending"),
        (1, "01:00", "pending"),
        (1, "02:00", "completed"),
    ]
    events += [(2, "00:00", "pending"), (2, "01:00", "completed")]
    events += [(3, "00:00", "pending"), (3, "00:30", None)]
    changes = [
        change(order_id, f"2026-08-01 10:{offset}", status=status)
        for order_id, offset, status in events
    ]
    expected = [
        ("pending", "completed", 2, 2 / 3, 90, 90),
        ("pending", "(none)", 1, 1 / 3, 30, 30),
        ("completed", "(deleted)", 1, 1, 0, 0),
    ]
    check(
        expected, order_changes=feed(*changes, change(1, "2026-08-01 10:02", "delete"))
    )


def test_pending_backlog(check):
    pending_orders = orders((1, "2026-07-25", 10, "pending"), (1, None, 5, "pending"))
    changes = feed(
        change(3, "2026-08-01", "insert", "2026-08-01", "pending", None),
        change(2, "2026-08-03 23:59:59", status="pending"),
        change(2, "2026-08-03 23:59:59"),
    )
    expected = [
        ("2026-08-01", 3, 15, 0),
        ("2026-08-02", 3, 15, 1),
        ("2026-08-03", 2, 10, 1),
    ]
    check(expected, shop_orders=pending_orders, order_changes=changes)


def test_order_value_percentiles(check):
    order_rows = orders(
        *((1, JULY, n) for n in (9, 2, 2, 1, -1)),
        (3, JULY, 0),
        (UNKNOWN_CUSTOMER_ID, JULY, 5),
    )
    check(
        [("PL", 2026, 4, 1, 2, 2, 9, 9), (None, 2026, 2, 0, 0, 5, 5, 5)],
        shop_orders=order_rows,
    )


def test_order_value_drift(check):
    amounts_by_date = {
        "2026-01-09": (1, 2, 2, 3),
        "2026-04-09": (2, 4, None),
        "2026-05-09": (2, 2, 4, 4),
    }
    order_rows = orders(
        *(
            (1, ordered_at, amount)
            for ordered_at, amounts in amounts_by_date.items()
            for amount in amounts
        )
    )
    check(
        [("2026-04", "2026-01", 2, 4, 0.5), ("2026-05", "2026-04", 4, 2, 0)],
        shop_orders=order_rows,
    )


def test_extract_column_profile(check):
    duplicate_row = (1, 1, " ", "PL", None, "completed", "nan", "2026-07-15")
    profile = {
        "order_id": (0, 0, 2, 2),
        "customer_id": (1, 0, 1, 2),
        "full_name": (0, 3, 2, 2),
        "country": (0, 0, 2, 2),
        "ordered_at": (3, 0, 0, 0),
        "status": (0, 0, 1, 3),
        "total_amount": (2, 0, 1, 1),
    }
    rows = [
        duplicate_row,
        duplicate_row,
        (2, None, "", "pl", None, "completed", 5, "2026-07-15"),
    ]
    expected = [
        ("2026-07-15", column, 3, *counts) for column, counts in profile.items()
    ]
    check(expected, order_extracts=rows)


def test_extract_differences(check):
    extracts_by_date = {
        "2026-07-01": [(1, "PL", "nan"), (2, "PL", 5), (3, "PL", 5)],
        "2026-07-15": [(1, "PL", None), (2, None, 6), (4, "PL", 5), (4, "PL", 5)],
    }
    rows = [
        (order_id, 1, None, country, JULY, "completed", amount, extract_date)
        for extract_date, extract_rows in extracts_by_date.items()
        for order_id, country, amount in extract_rows
    ]
    expected = [
        (2, "changed", "country,total_amount"),
        (3, "dropped", None),
        (4, "added", None),
    ]
    check([("2026-07-15", *row) for row in expected], order_extracts=rows)


def test_customer_reference_audit(check):
    order_rows = [(1, JULY, 1), (2, None, None, None), (3, JULY, 1)]
    order_rows += [
        (UNKNOWN_CUSTOMER_ID, None, -5),
        (UNKNOWN_CUSTOMER_ID, None, None),
        (None, JULY, 3),
    ]
    expected = [
        (4, "no_orders", 0, 0, None),
        (UNKNOWN_CUSTOMER_ID, "unknown_customer", 2, -5, None),
        (None, "no_customer_id", 1, 3, JULY),
    ]
    check(expected, shop_orders=orders(*order_rows))


def test_double_submitted_orders(check):
    timestamps = [
        f"2026-07-01 10:{minute}" for minute in ("00", "00", "10", "20:00.000001", "21")
    ]
    order_rows = orders(
        *((1, ts, 10) for ts in timestamps),
        (1, timestamps[0], 11),
        *[(1, timestamps[0], 0)] * 2,
    )
    expected = [
        (2, 1, timestamps[1], 10, 1, 1),
        (3, 1, timestamps[2], 10, 2, 1),
        (5, 1, timestamps[4], 10, 4, 4),
    ]
    check(expected, shop_orders=order_rows)


def test_order_amount_outliers(check):
    amounts_by_customer = {
        1: [9, 9, 9, 10, 10, 10, 11, 20, 20.01],
        2: [5] * 7 + [999],
        3: [*range(1, 7), 999],
    }
    order_rows = orders(
        *(
            (customer_id, None, amount)
            for customer_id, amounts in amounts_by_customer.items()
            for amount in amounts
        )
    )
    check([(9, 1, 20.01, 10, 1)], shop_orders=order_rows)


def test_order_volume_anomalies(check):
    counts_by_weekday = [[4] * 8 + [latest_count] for latest_count in (8, 9, 2, 1)] + [
        [2, 3] * 4 + [0]
    ]
    order_rows = [
        (1, day("2026-05-29", weekday + 7 * week), 1)
        for weekday, counts in enumerate(counts_by_weekday)
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = [
        ("2026-07-24", 8, 4, "normal"),
        ("2026-07-25", 9, 4, "spike"),
        ("2026-07-26", 2, 4, "normal"),
        ("2026-07-27", 1, 4, "drop"),
        ("2026-07-28", 0, 2.5, "too_few"),
    ]
    check(expected, shop_orders=orders(*order_rows))


def test_reconcile_lake_with_source(check):
    order_rows = orders(
        (1, JULY, 10), (1, JULY, 20), (1, JULY, 30), (3, JULY, 40), (1, JUNE, 50)
    )
    lake_rows = [make_lake_order_row(2, JULY, 20)] * 2
    lake_rows += [
        make_lake_order_row(3, JULY, 31),
        make_lake_order_row(4, JULY, 40, CUSTOMERS[2]),
        make_lake_order_row(6, JULY, 7),
    ]
    expected = [
        (1, "missing", 0, -10),
        (2, "repeated", 2, 20),
        (3, "different", 1, 1),
        (6, "stale", 1, 7),
    ]
    check(expected, shop_orders=order_rows, lake_orders=lake_rows)


def test_lake_missing_day_ranges(check):
    order_rows = orders(
        (1, "2026-07-01", 1), (1, "2026-07-05", 2), (1, JULY, 8), (1, "2026-07-11", 4)
    )
    lake_rows = [
        make_lake_order_row(8, "2026-07-03", 1),
        make_lake_order_row(9, JULY, 1),
    ]
    expected = [
        ("2026-07-01", "2026-07-05", 2, 2, 3),
        ("2026-07-11", "2026-07-11", 1, 1, 4),
    ]
    check(expected, shop_orders=order_rows, lake_orders=lake_rows)


def test_export_run_outcomes(check):
    run_start = "2026-07-01 02:00"
    order_rows = orders(
        (1, "2026-06-30", 1), (3, "2026-07-01 01:59:59", 1), (1, run_start, 1)
    )
    cases = [
        ((run_start, 1, "prod", False, []), ("written", 0, 2, 2, 2)),
        ((run_start, None, None, True, ["PL"]), ("dry_run", 0, 2, 1, 1)),
        ((run_start, 0, "test", None, None), ("bad_env", 2, 0, 0, 0)),
        ((run_start, 0, None, None, None), ("bad_days", 1, 0, 0, 0)),
        ((run_start, 1, None, True, ["DE"]), ("none_ready", 0, 2, 0, 0)),
        (("2026-06-30", 1, None, None, None), ("no_orders", 0, 0, 0, 0)),
    ]
    runs = [(run_id, *run_params) for run_id, (run_params, _) in enumerate(cases)]
    expected = [(run_id, *outcome) for run_id, (_, outcome) in enumerate(cases)]
    check(expected, shop_orders=order_rows, export_runs=runs)


def test_export_schedule_audit(check):
    order_rows = orders(
        (1, "2026-06-19 23:59:59", 1), (1, "2026-06-20", 2), (1, "2026-07-01", 4)
    )
    runs = [
        (1, "2026-07-20", 31, "prod", None, None),
        (2, "2026-07-20", 30, "prod", None, None),
        (3, "2026-07-21", 90, "prod", True, None),
        (4, "2026-07-02", 1, None, None, None),
    ]
    expected = [
        ("prod", "2026-06", 2, 1, 2, 2, 1),
        ("prod", "2026-07", 2, 1, 4, 2, 0),
        ("dev", "2026-07", 4, 1, 4, 1, 0),
    ]
    check(expected, shop_orders=order_rows, export_runs=runs)


def test_unknown_statuses(check):
    order_rows = [
        (1, JUNE, 5, " Completed"),
        (1, JULY, -5, "canceled"),
        (1, None, None, None),
    ]
    expected = [
        (" Completed", "completed", 1, 5, JUNE),
        ("canceled", "cancelled", 1, 0, JULY),
        (None, None, 1, 0, None),
        ("shipped", None, 1, 2, JULY),
    ]
    check(
        expected, shop_orders=orders(*order_rows, (1, JULY, 2, "shipped"), (1, JULY, 3))
    )


def test_unpublished_revenue(check):
    amounts = [(1, 100), (1, -10), (1, None), (4, 30), (UNKNOWN_CUSTOMER_ID, -5)]
    order_rows = orders(
        *((customer_id, JULY, amount) for customer_id, amount in amounts)
    )
    check([("2026-07", 115, 25, -10, 100, 4)], shop_orders=order_rows)


def test_feed_delivery_lag(check):
    arrival_times = (
        "2026-08-01 23:30:00.5",
        "2026-08-02 00:30",
        "2026-08-02 00:30:00.000001",
    )
    changes = feed(
        *(
            (1, "delete", "2026-08-01 23:30", received_at, *[None] * 4)
            for received_at in arrival_times
        )
    )
    check([("2026-08-01", 3, 1, 3600, 3601, 3601)], order_changes=changes)
