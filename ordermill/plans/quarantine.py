"""Jobs that keep invalid data out of the lake and quarantine it for repair."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions import rules
from ordermill.functions.dates import is_in_dates, month_start
from ordermill.functions.money import nan_to_null
from ordermill.lake.dataset import LakeDataset
from ordermill.operators.curation import curate_orders, valid_completed
from ordermill.operators.extraction import filter_dated_orders
from ordermill.sources.dumps import parse_dump_lines
from ordermill.workspace import cached, materialize

log = logging.getLogger(__name__)

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


class MalformedLineError(ValueError):
    """Raised when strict ingestion encounters a malformed dump line."""


def ingest_dumps(
    lines: DataFrame, accepted_uri: str, quarantine_uri: str, strict: bool = False
) -> None:
    """Write dump lines as typed orders, quarantining malformed lines with their text and reason.

    Neither output path may exist yet. Both outputs keep the other columns, such as the file name.
    In strict mode a malformed line raises ``MalformedLineError`` before anything is written.
    """
    with cached(parse_dump_lines(lines)) as parsed:
        rejected = parsed.where(F.col("reject_reason").isNotNull()).drop(
            *schemas.EXTRACT_COLUMNS
        )
        accepted = parsed.where(F.col("reject_reason").isNull()).drop(
            "reject_reason", "line_text"
        )
        if strict and (line := rejected.drop("line_text").first()):
            raise MalformedLineError(f"unreadable line: {line.asDict()}")
        accepted.write.parquet(accepted_uri)
        rejected.write.parquet(quarantine_uri)


def quarantine_invalid(extract: DataFrame, uri: str) -> dict[str, int]:
    """Split orders, in one pass, into ``<uri>/verdict=valid`` and ``<uri>/verdict=quarantined``.

    ``uri`` must be a new folder. Values stay uncleaned, and ``reasons`` lists every rule that an
    order breaks. Returns the number of orders per reason.
    """
    amount = nan_to_null(schemas.require_columns(extract))
    with _use_concurrent_writers(extract.sparkSession, folders=2):
        (
            extract.withColumn("reasons", rules.failed_checks(amount))
            .withColumn(
                "verdict",
                F.when(F.col("reasons") == "", "valid").otherwise("quarantined"),
            )
            .write.partitionBy("verdict")
            .parquet(uri)
        )
    count_exprs = [
        F.count_if(F.find_in_set(F.lit(reason), "reasons") > 0).alias(reason)
        for reason in rules.order_checks(amount)
    ]
    counts = (
        read_quarantined(extract.sparkSession, uri).agg(*count_exprs).first().asDict()
    )
    log.info("quarantined orders per reason: %s", counts)
    return counts


@contextmanager
def _use_concurrent_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let tasks keep one writer open per output partition to avoid a sort."""
    previous_limit = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None)
    # Add one because Spark falls back to sorting as soon as the open writers reach the limit.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, folders + 1)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_CONCURRENT_WRITERS_KEY)
        else:
            spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_limit)


def read_quarantined(spark: SparkSession, uri: str) -> DataFrame:
    """Read the orders quarantined by ``quarantine_invalid``, with their failure reasons."""
    stored_schema = schemas.schema(
        schemas.EXTRACT, reasons=schemas.TEXT, verdict=schemas.TEXT
    )
    orders = spark.read.schema(stored_schema).parquet(uri)
    return orders.where(F.col("verdict") == "quarantined").drop("verdict")


def audit_days(extract: DataFrame, max_invalid_pct: int = 25) -> DataFrame:
    """Count total and invalid orders per day, marking days within the threshold as ``passed``."""
    is_valid = rules.is_valid(nan_to_null(schemas.require_columns(extract)))
    return (
        filter_dated_orders(extract)
        .groupBy(F.to_date("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("orders"), F.count_if(~is_valid).alias("invalid_orders")
        )
        .withColumn(
            "passed", F.col("invalid_orders") * 100 <= F.col("orders") * max_invalid_pct
        )
    )


def export_with_quality_gate(
    extract: DataFrame,
    lake: LakeDataset,
    quarantine: LakeDataset,
    max_invalid_pct: int = 25,
) -> DataFrame:
    """Publish the days that pass ``audit_days`` and quarantine all orders from failed days.

    All days are audited before anything is written. Days repaired since an earlier run are removed
    from ``quarantine``, and days that now fail are removed from the lake. Returns the audit.
    """
    audit = materialize(audit_days(extract, max_invalid_pct), "day-audit")
    months, failed_days = audit.agg(
        F.collect_set(month_start("order_date")),
        F.collect_set(F.when(~F.col("passed"), F.col("order_date"))),
    ).first()
    if failed_days:
        log.warning(
            "holding back %d days, the last on %s", len(failed_days), max(failed_days)
        )
    orders = filter_dated_orders(extract)
    is_failed_day = is_in_dates(F.to_date("ordered_at"), failed_days)
    publishable = valid_completed(curate_orders(orders.where(~is_failed_day)))
    lake.rewrite(months, publishable, month_start("ordered_at"))
    quarantine.rewrite(months, orders.where(is_failed_day), month_start("ordered_at"))
    return audit
