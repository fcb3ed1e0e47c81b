"""Tests for the export run ledger."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

import ordermill as om
from ordermill.plans.ledger import ExportLedger
from tests.building import customers, orders
from tests.comparing import collect_sorted_rows


def test_records_each_run_once_and_omits_failed_runs(spark, lake, tmp_path):
    days = ("2026-06-05", "2026-06-25", "2026-07-01")
    invalid_orders = [
        {"ordered_at": days[2], "total_amount": amount} for amount in (None, -5)
    ]
    source_df = orders(spark, *({"ordered_at": day} for day in days), *invalid_orders)
    source_df.write.parquet(f"{tmp_path}/shop_orders.parquet")
    customers(spark, {}).write.parquet(f"{tmp_path}/shop_customers.parquet")
    env = {"TABLES_URI": str(tmp_path), "LAKE_URI": lake.root}
    ledger = ExportLedger(spark, f"{tmp_path}/ledger")

    first_run = date(2026, 7, 2)
    second_run = date(2026, 7, 20)
    third_run = date(2026, 9, 1)
    for run_date in (first_run, second_run, third_run, third_run):
        ledger.run(om.ExportRequest(run_date=run_date, whole_months=False), env)
    with pytest.raises(Py4JJavaError, match="nosuchstore"):
        ledger.run(
            om.ExportRequest(run_date=first_run),
            env | {"LAKE_URI": "nosuchstore://lake"},
        )

    june_path, july_path = (lake.path_of(date(2026, month, 1)) for month in (6, 7))
    assert collect_sorted_rows(ledger.read()) == [
        (first_run, june_path, 5, 1, 0, 2),
        (first_run, july_path, 5, 1, 0, 1),
        (second_run, june_path, 4, 1, 2, 1),
        (second_run, july_path, 4, 1, 1, 1),
        (third_run, None, 0, 0, 0, 0),
    ]
