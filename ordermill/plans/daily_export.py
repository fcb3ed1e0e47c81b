"""The daily job: extract recent orders, curate them and publish them as monthly snapshots."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.dates import month_start
from ordermill.functions.money import nan_to_null
from ordermill.functions.rules import SIZE_BANDS
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.lake.snapshots import write_monthly_snapshots
from ordermill.operators import curation
from ordermill.operators.extraction import (
    DEFAULT_DAYS_BACK,
    Orders,
    get_lookback_start,
    extract_orders_since,
)
from ordermill.operators.summary import summarize_orders
from ordermill.settings import (
    DEFAULT_ENVIRONMENT,
    ENVIRONMENTS,
    MissingSetting,
    Settings,
)
from ordermill.sources.database import DatabaseSource
from ordermill.sources.tables import ParquetSource
from ordermill.workspace import cached

log = logging.getLogger(__name__)

_AMOUNT_FILLED_COLUMN = "_amount_filled"


class Outcome(StrEnum):
    """The final status of an export run."""

    BAD_ENV = "bad_env"
    BAD_DAYS = "bad_days"
    FAILED = "failed"
    NO_ORDERS = "no_orders"
    NONE_READY = "none_ready"
    DRY_RUN = "dry_run"
    WRITTEN = "written"

    @property
    def exit_code(self) -> int:
        """The process exit code: 2 for a usage error, 1 for a failure, otherwise 0."""
        return {Outcome.BAD_ENV: 2, Outcome.BAD_DAYS: 1, Outcome.FAILED: 1}.get(self, 0)


@dataclass(frozen=True)
class ExportRequest:
    """Parameters for an export run.

    A run fully overwrites every month for which it has rows. With ``whole_months`` the lookback
    window extends to the start of its first month. Without it the cutoff is exact, and the oldest
    snapshot loses the days before the cutoff. ``run_date`` and ``processed_at`` default to now.
    """

    days_back: int = DEFAULT_DAYS_BACK
    run_date: date | None = None
    env: str = DEFAULT_ENVIRONMENT
    dry_run: bool = False
    whole_months: bool = True
    countries: Sequence[str] | None = None
    processed_at: datetime | None = None

    def first_day(self) -> date:
        """Return the earliest order date to extract."""
        start_date = get_lookback_start(self.days_back, self.run_date)
        return start_date.replace(day=1) if self.whole_months else start_date


@dataclass(frozen=True)
class ExportResult:
    """The outcome of a run, with a summary of all extracted rows and the partitions written.

    ``rows_replaced`` and ``rows_written`` hold per-partition row counts before and after the write.
    """

    outcome: Outcome
    summary: Row | None = None
    partitions: Sequence[str] = ()
    rows_replaced: Mapping[str, int] = field(default_factory=dict)
    rows_written: Mapping[str, int] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def exit_code(self) -> int:
        """The process exit code for this result."""
        return self.outcome.exit_code

    def or_raise(self) -> ExportResult:
        """Return this result if the run succeeded; otherwise raise its error."""
        if self.exit_code:
            raise self.error or ValueError(
                f"the export was refused as '{self.outcome}'"
            )
        return self


def open_source(settings: Settings) -> ParquetSource | DatabaseSource:
    """Return a Parquet source if ``TABLES_URI`` is set, otherwise the database source."""
    tables_uri = settings.get("TABLES_URI")
    return (
        ParquetSource(tables_uri)
        if tables_uri
        else DatabaseSource.from_settings(settings)
    )


def summarize_run(
    extract: DataFrame, countries: Sequence[str] | None = None
) -> DataFrame:
    """Curate and summarize an extract, counting publishable rows, filled amounts and size bands."""
    is_amount_missing = nan_to_null(extract).isNull()
    curated = curation.curate_orders(
        extract.withColumn(_AMOUNT_FILLED_COLUMN, is_amount_missing)
    )
    is_ready = curation.is_valid_completed() & curation.in_countries(countries)
    size_label = F.col("order_size_label")
    size_counts = {
        f"size_{band.lower()}": F.count_if(size_label == band) for band in SIZE_BANDS
    }
    filled_count = F.count_if(_AMOUNT_FILLED_COLUMN)
    return summarize_orders(
        curated,
        rows_ready=F.count_if(is_ready),
        amounts_filled=filled_count,
        **size_counts,
    )


def export_orders(
    orders: Orders,
    customers: DataFrame,
    lake: LakeDataset | None,
    request: ExportRequest,
) -> ExportResult:
    """Export the given tables, propagating any errors. ``lake`` may be ``None`` for a dry run."""
    extract = extract_orders_since(orders, customers, request.first_day())
    with nullcontext() if request.dry_run else cached(extract):
        summary = summarize_run(extract, request.countries).first()
        log.info("extracted: %s", summary.asDict())
        if not summary.total_rows:
            return ExportResult(Outcome.NO_ORDERS, summary)
        if not summary.rows_ready:
            return ExportResult(Outcome.NONE_READY, summary)
        if request.dry_run:
            return ExportResult(Outcome.DRY_RUN, summary)
        curated = curation.curate_orders(
            extract, request.countries, request.processed_at
        )
        return _publish(curation.valid_completed(curated), lake, summary)


def _publish(orders: DataFrame, lake: LakeDataset, summary: Row) -> ExportResult:
    new_counts = dict(
        sorted(orders.groupBy(month_start("ordered_at")).count().collect())
    )
    old_counts = dict(
        lake.read(StructType(), new_counts).groupBy(PARTITION_DATE).count().collect()
    )
    return ExportResult(
        Outcome.WRITTEN,
        summary,
        write_monthly_snapshots(orders, lake),
        rows_replaced={
            lake.path_of(month): old_counts.get(month, 0) for month in new_counts
        },
        rows_written={
            lake.path_of(month): count for month, count in new_counts.items()
        },
    )


def run_daily_export(
    spark: SparkSession,
    request: ExportRequest,
    env_vars: Mapping[str, str] = os.environ,
) -> ExportResult:
    """Resolve the source and lake from the settings and run the export.

    This is the job's entry point. Errors are logged and returned with a non-zero exit code.
    """
    log.info("starting %s", request)
    if request.env not in ENVIRONMENTS:
        log.error("env must be one of %s, got %r", ", ".join(ENVIRONMENTS), request.env)
        return ExportResult(Outcome.BAD_ENV)
    if request.days_back <= 0:
        log.error("days_back must be positive, got %d", request.days_back)
        return ExportResult(Outcome.BAD_DAYS)
    settings = Settings(request.env, env_vars)
    try:
        source = open_source(settings)
        lake = None if request.dry_run else LakeDataset(spark, settings.lake_root())
        orders = source.orders(spark, request.first_day())
        result = export_orders(orders, source.customers(spark), lake, request)
    except MissingSetting as setting_error:
        log.error("missing setting: %s", setting_error)
        return ExportResult(Outcome.FAILED, error=setting_error)
    except Exception as error:
        log.exception("the export failed")
        return ExportResult(Outcome.FAILED, error=error)
    log.info("finished as '%s'; rows written: %s", result.outcome, result.rows_written)
    return result
