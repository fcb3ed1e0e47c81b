"""A small synthetic shop dataset covering the edge cases that its key constraints allow.

The data is skewed: a third of the rows share one account, timestamp or order. Values fall on every
threshold, in the daylight saving gap, and at the limits of their types. The dump lines are
deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ordermill.schemas import TABLES
from ordermill.sources.dumps import CSV_HEADER
from tests.building import make_arrow_table

HOT_CUSTOMER = 7
CUSTOMER_IDS = [-3, 0, *range(1, 25), 2**40]
DST_GAP_TIMESTAMP = datetime(2026, 3, 29, 2, 30)

NAMES = [
    *(
        None,
        "",
        " ",
        "Guest",
        "Guest",
        "guest ",
        "Anna",
        "Ana",
        "Anne",
        "Nana",
        "a",
        "b",
    ),
    *("Łucja  Żak", "łucja żak", 'Q "x", Ltd', "Ив 🛒", "Ив 🛍", "Zoé", "Zoé"),
]
COUNTRIES = ["PL"] * 6 + ["DE", "DE", "pl", "PL ", "", "NA", "Ж", None]
STATUSES = (
    ["completed"] * 14
    + ["pending"] * 3
    + ["cancelled", "refunded", "Completed", "", None]
)
AMOUNTS = [
    *(
        None,
        "0",
        "-0.01",
        "-700",
        "0.01",
        "99.99",
        "100",
        "499.99",
        "500",
        "500",
        "500.01",
    ),
    *("600", "600", "600", "999.99", "1000", "1000", "75000"),
]
DAYS = [
    *(date(2025, 3, 31), date(2025, 6, 30), date(2025, 7, 1), date(2025, 12, 31)),
    *(
        date(2026, 1, 1),
        date(2026, 2, 27),
        date(2026, 3, 29),
        date(2026, 3, 31),
        date(2026, 4, 1),
    ),
    *(
        date(2026, 5, 31),
        date(2026, 6, 1),
        date(2026, 6, 28),
        date(2026, 6, 29),
        date(2026, 7, 1),
    ),
    *(
        date(2026, 7, 21),
        date(2026, 7, 22),
        date(2026, 7, 28),
        date(2026, 7, 29),
        date(2026, 9, 9),
    ),
]
SECONDS = [
    0,
    0,
    600,
    1200.000001,
    1800,
    3600,
    5400.000001,
    7200,
    9000,
    43200.5,
    86399.999999,
]

DUMP_LINES = [
    CSV_HEADER,
    "",
    " ",
    "1,2,Ada,PL,2026-03-29 02:30:00,completed,10.5",
    '"1","2","""Ada"", Ltd","","2024-02-29 23:59:59","","-0"',
    "007,,,,,,",
    "999999999999999999,1, Ada , PL,0001-01-01 00:00:00,x,9999999999.99",
    '1,2,"""",",",,,',
    "1,2,Ada,PL,2026-01-01 00:00:00,completed",
    "1,2,Ada,PL,2026-01-01 00:00:00,completed,1,",
    '1,2,"Ada,PL,2026-01-01 00:00:00,completed,1',
    '1,2,A"da,PL,2026-01-01 00:00:00,completed,1',
    '1,2,"Ada" ,PL,2026-01-01 00:00:00,completed,1',
    ",2,Ada,PL,never,completed,much",
    "1000000000000000000,2,Ada,PL,,completed,1",
    "1,-2,Ada,PL,,completed,1",
    "١,2,Ada,PL,,completed,1",
    "1,2,Ada,PL,2026-02-29 00:00:00,completed,much",
    "1,2,Ada,PL,2026-01-01 24:00:00,completed,1",
    "1,2,Ada,PL,2026-01-01 23:59:60,completed,1",
    "1,2,Ada,PL,2026-1-1 00:00:00,completed,1",
    "1,2,Ada,PL,2026-01-01T00:00:00,completed,1",
    "1,2,Ada,PL,0000-01-01 00:00:00,completed,1",
    *(
        f"1,2,Ada,PL,,completed,{amount}"
        for amount in ("1.", ".5", "1.234", "+1", "1e3", "1\r")
    ),
    "1,2,Ada,PL,,completed,12345678901",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp(days: list[date] = DAYS) -> datetime:
        return datetime.fromordinal(pick(days).toordinal()) + timedelta(
            seconds=pick(SECONDS)
        )

    def random_customer_id() -> int | None:
        return pick([HOT_CUSTOMER] * 14 + [None, 999, *CUSTOMER_IDS])

    def random_order_values() -> tuple:
        ordered_at = pick([None] + [DST_GAP_TIMESTAMP] * 6 + [random_timestamp()] * 13)
        amount = pick(
            [pick(AMOUNTS), pick(AMOUNTS), f"{rng.randrange(1, 150_000) / 100:.2f}"]
        )
        return random_customer_id(), ordered_at, pick(STATUSES), amount

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        repeated = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        )
        return rng.sample(repeated, len(repeated))

    accounts = {
        customer_id: (pick(NAMES), pick(COUNTRIES)) for customer_id in CUSTOMER_IDS
    }
    accounts |= {HOT_CUSTOMER: ("Market Desk", "PL"), 500: ("No Orders", "PL")}
    shop_orders = {order_id: random_order_values() for order_id in range(-5, 600)}
    shop_orders[2**62] = (3, random_timestamp(), "completed", "9999999999.99")
    shop_orders[601] = (4, datetime(2024, 11, 5), "completed", None)
    shop_orders[602] = (HOT_CUSTOMER, datetime(2024, 12, 5), "completed", "0")
    shop_orders[603] = (4, datetime(2025, 1, 5), "completed", "-20")

    def make_extract_row(order_id: int) -> tuple:
        customer_id, *rest = (
            shop_orders[order_id] if rng.random() < 0.8 else random_order_values()
        )
        return order_id, customer_id, *accounts.get(customer_id, (None, None)), *rest

    order_extracts = [
        (*row[:-1], row[-1] or pick([None, "nan"]), day)
        for day in (date(2026, 7, 1), date(2026, 7, 2), date(2026, 7, 15))
        for row in map(make_extract_row, rng.sample(range(150), 110))
    ]
    lake_orders = [
        (*row, run_at)
        for run_at in (
            "2026-06-30 23:59:59",
            "2026-07-02 23:00:00",
            "2026-07-16 00:00:00",
        )
        for row in map(make_extract_row, rng.sample(range(60, 260), 70))
        if None not in (row[1], *row[4:]) and row[4].date() not in DAYS[9:12]
    ]

    feed_days = [date(2026, 7, 29) + timedelta(days=n) for n in (0, 1, 2, 4, 8, 9)]
    order_changes = [
        (0, 602, "delete", "2026-08-01", "2026-08-01", None, None, None, None)
    ]
    for change_id in range(1, 450):
        order_id = pick([10, rng.randrange(540, 660), rng.randrange(540, 660)])
        op, changed_at = pick(
            ["insert", "update"] * 2 + ["delete", "upsert"]
        ), random_timestamp(feed_days)
        received_at = changed_at + timedelta(
            seconds=pick([0, 5, 3600, 3600.000001, 900_000])
        )
        if order_id != 602:
            order_changes.append(
                (
                    change_id,
                    order_id,
                    op,
                    changed_at,
                    received_at,
                    *random_order_values(),
                )
            )
    new_month_order = (HOT_CUSTOMER, "2027-01-01", "completed", "5")
    order_changes.append(
        (450, 700, "insert", "2026-08-01", "2026-08-01", *new_month_order)
    )

    customer_changes = [
        (
            change_id,
            random_customer_id() or 1,
            op,
            random_timestamp(),
            pick(NAMES[:5]),
            pick(["PL", "PL", "DE", None]),
        )
        for change_id, op in enumerate(
            rng.choices(["insert", "update", "update", "delete"], k=300)
        )
    ]
    chain = [100, 24, 105, 103, 101, 104, 2, 102]
    links = [
        *zip(chain, chain[1:]),
        (5, 5),
        (6, None),
        (8, 9),
        (9, 8),
        (9, 10),
        (10, 8),
        (999, 11),
    ]
    links += [(customer_id, HOT_CUSTOMER) for customer_id in (-3, 12, 13, 14)]
    export_runs = [
        (
            run_id,
            random_timestamp(DAYS[8:]),
            pick([None, 1, 7, 30, 30, 400, 2**31 - 1, 0, -3]),
            pick([None, "dev", "prod", "prod", "prod", "staging", "PROD"]),
            pick([None, False, False, True]),
            pick([None, None, [], ["PL", "PL"], ["DE", None], ["XX"], [None]]),
        )
        for run_id in range(60)
    ]
    return {
        "shop_orders": [
            (order_id, *values) for order_id, values in shop_orders.items()
        ],
        "shop_customers": [
            (customer_id, *values) for customer_id, values in accounts.items()
        ],
        "order_extracts": add_duplicates(order_extracts),
        "lake_orders": add_duplicates(lake_orders),
        "order_changes": add_duplicates(order_changes),
        "customer_changes": add_duplicates(customer_changes),
        "account_links": add_duplicates(
            [(*link, random_timestamp()) for link in links]
        ),
        "order_dump_lines": [
            (n, f"{n % 2}.csv", line) for n, line in enumerate(DUMP_LINES * 2)
        ],
        "export_runs": [*export_runs, (60, "2020-01-01", 7, "dev", False, None)],
    }


def write_tables(folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
