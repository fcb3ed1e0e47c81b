"""Tests for the daily export job, backfill and CLI."""

from __future__ import annotations

import logging
import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

import ordermill as om
from ordermill import cli
from ordermill.plans.backfill import backfill_history
from ordermill.schemas import CURATED, ORDERS
from tests.building import customers, list_data_files, orders
from tests.comparing import collect_sorted_rows

REQUEST = om.ExportRequest(run_date=date(2026, 7, 29))


@pytest.fixture
def variables(awkward, lake):
    return {"TABLES_URI": awkward, "LAKE_URI": lake.root}


def test_export_summarizes_all_extracted_rows_and_writes_only_eligible_rows(
    spark, lake
):
    orders_df = orders(
        spark,
        {"ordered_at": "2026-07-10"},
        {"ordered_at": "2026-06-30"},
        {"total_amount": -5},
        {"status": "pending"},
        {"customer_id": 2},
        {"ordered_at": "2026-05-31"},
    )
    customers_df = customers(spark, {}, {"country": "DE"})
    result = om.export_orders(
        orders_df, customers_df, lake, replace(REQUEST, countries=["PL"])
    )

    assert (result.outcome, result.exit_code) == (om.Outcome.WRITTEN, 0)
    assert result.partitions == [lake.path_of(date(2026, month, 1)) for month in (6, 7)]
    assert result.summary[:5] == (5, 40, 4, 1, ["DE", "PL"])
    assert result.summary.rows_ready == 2
    stored_df = lake.read(CURATED)
    assert collect_sorted_rows(stored_df, "order_id", "month") == [(1, 7), (2, 6)]
    assert stored_df.select("processed_at").dropna().distinct().count() == 1


def test_export_is_idempotent(spark, variables, lake):
    request = replace(REQUEST, processed_at=datetime(2026, 7, 29, 2, tzinfo=UTC))
    om.run_daily_export(spark, request, variables)
    first_run_rows = collect_sorted_rows(lake.read(CURATED))
    om.run_daily_export(spark, request, variables)
    assert first_run_rows and collect_sorted_rows(lake.read(CURATED)) == first_run_rows


@pytest.mark.parametrize(("whole_months", "days_left"), [(True, 30), (False, 2)])
def test_only_exact_cutoff_drops_rows_from_oldest_partition(
    spark, lake, whole_months, days_left
):
    june_orders_df = orders(
        spark, *({"ordered_at": date(2026, 6, day)} for day in range(1, 31))
    )
    for run_date in (date(2026, 7, 1), date(2026, 7, 29)):
        request = om.ExportRequest(run_date=run_date, whole_months=whole_months)
        om.export_orders(june_orders_df, customers(spark, {}), lake, request)
    assert lake.read(ORDERS).count() == days_left


@pytest.mark.parametrize(
    ("order", "dry_run", "outcome"),
    [
        ({"ordered_at": "2020-01-01"}, False, om.Outcome.NO_ORDERS),
        ({"status": "pending"}, False, om.Outcome.NONE_READY),
        ({}, True, om.Outcome.DRY_RUN),
    ],
)
def test_no_op_export_succeeds_without_writing(spark, lake, order, dry_run, outcome):
    request = replace(REQUEST, dry_run=dry_run)
    result = om.export_orders(orders(spark, order), customers(spark, {}), lake, request)
    assert (result.outcome, result.exit_code, result.partitions) == (outcome, 0, ())
    assert not Path(lake.root).exists()


@pytest.mark.parametrize(
    ("arguments", "overrides", "outcome", "exit_code"),
    [
        ({"env": "PROD"}, {}, om.Outcome.BAD_ENV, 2),
        ({"days_back": 0}, {}, om.Outcome.BAD_DAYS, 1),
        ({}, {"TABLES_URI": ""}, om.Outcome.FAILED, 1),
        ({}, {"LAKE_URI": ""}, om.Outcome.FAILED, 1),
        ({}, {"TABLES_URI": "/no/such/folder"}, om.Outcome.FAILED, 1),
        ({}, {"LAKE_URI": "nosuchstore://bucket"}, om.Outcome.FAILED, 1),
    ],
)
def test_failed_export_reports_outcome_and_exit_code(
    spark, variables, arguments, overrides, outcome, exit_code
):
    result = om.run_daily_export(
        spark, replace(REQUEST, **arguments), variables | overrides
    )
    assert (result.outcome, result.exit_code) == (outcome, exit_code)


def test_export_fails_on_missing_required_column(spark, variables, tmp_path, caplog):
    orders(spark, {}).drop("status").write.parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    result = om.run_daily_export(
        spark, REQUEST, variables | {"TABLES_URI": str(tmp_path)}
    )
    assert result.outcome == om.Outcome.FAILED
    assert "missing required columns: status" in caplog.text


def test_environment_specific_lake_uri_overrides_default(
    spark, variables, lake, tmp_path
):
    variables["LAKE_URI_PROD"] = str(tmp_path / "prod")
    om.run_daily_export(spark, replace(REQUEST, env="prod"), variables)
    assert list_data_files(tmp_path / "prod") and not Path(lake.root).exists()


def test_backfill_resumes_and_overwrites_partially_written_partition(spark, lake):
    orders_df = orders(
        spark, *({"ordered_at": date(2026, month, 9)} for month in (1, 2, 4, 5, 6))
    )
    customers_df = customers(spark, {})
    pending_months = backfill_history(
        orders_df, customers_df, lake, stop_after_months=2
    )
    assert pending_months == [date(2026, month, 1) for month in (4, 5, 6)]
    committed_files = list_data_files(lake.root)

    # Simulate files left by a run that crashed while writing the April partition.
    january_dir, april_dir = (
        Path(lake.root, lake.path_of(date(2026, month, 1))) for month in (1, 4)
    )
    shutil.copytree(january_dir, april_dir)

    assert backfill_history(orders_df, customers_df, lake, months_per_step=2) == []
    assert collect_sorted_rows(lake.read(ORDERS), *ORDERS.names) == collect_sorted_rows(
        orders_df
    )
    assert committed_files < list_data_files(lake.root)


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def shared_session(self, spark, variables, monkeypatch):
        monkeypatch.setattr(cli, "build_session", lambda settings: spark)
        for name, value in variables.items():
            monkeypatch.setenv(name, value)

    def test_export(self, lake, caplog):
        caplog.set_level(logging.INFO, "ordermill")
        args = ["export", "--days", "7", "--run-date", "2026-07-29"]
        assert cli.main([*args, "--dry-run"]) == 0
        assert "rows_ready" in caplog.text and lake.partitions() == []
        assert cli.main(args) == 0
        assert lake.partitions() == [date(2026, 7, 1), date(2026, 9, 1)]

    def test_backfill(self, lake):
        assert cli.main(["backfill", "--months", "2"]) == 0
        assert lake.partitions() == [date(2024, 12, 1), date(2025, 3, 1)]
        assert cli.main(["backfill"]) == 0
        assert lake.partitions()[-1] == date(2026, 9, 1)

    def test_failures(self, monkeypatch):
        assert cli.main(["export", "--days", "0"]) == 1
        monkeypatch.delenv("LAKE_URI")
        monkeypatch.delenv("S3_BUCKET", raising=False)
        assert cli.main(["backfill"]) == 1
        with pytest.raises(SystemExit, match="2"):
            cli.main(["export", "--env", "moon"])

    def test_query(self, spark, awkward, tmp_path, capsys):
        assert cli.main(["list"]) == 0
        assert "monthly_revenue: Revenue" in capsys.readouterr().out
        output_path = str(tmp_path / "report")
        assert (
            cli.main(
                [
                    "query",
                    "monthly_revenue",
                    "--tables",
                    awkward,
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        assert "mom_growth_pct" in spark.read.parquet(output_path).columns

    def test_query_parameters(self, awkward, capsys):
        base_args = ["query", "recent_orders", "--tables", awkward, "--set"]
        assert cli.main([*base_args, "run_date=2026-09-10", "days_back=1"]) == 0
        stdout = capsys.readouterr().out
        assert "2026-09-09" in stdout and "2026-07" not in stdout
        for invalid_param in ("days_back=many", "limit=3"):
            with pytest.raises(SystemExit, match="2"):
                cli.main([*base_args, invalid_param])
