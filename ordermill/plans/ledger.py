"""An audit ledger of rows extracted, amounts filled and rows written per daily export run."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import files
from ordermill.lake.snapshots import write_parquet
from ordermill.plans.daily_export import ExportRequest, ExportResult, run_daily_export
from ordermill.schemas import COUNT, DATE, TEXT, schema
from ordermill.workspace import create_empty_df

_LEDGER_SCHEMA = schema(
    run_date=DATE,
    partition_path=TEXT,
    rows_extracted=COUNT,
    amounts_filled=COUNT,
    rows_replaced=COUNT,
    rows_written=COUNT,
)


@dataclass(frozen=True)
class ExportLedger:
    """An audit table at ``uri`` with one row per run date and written partition.

    A run that wrote nothing has one row with a null path. Use the ledger to detect drops in
    snapshot row counts or missing amounts in the source.
    """

    spark: SparkSession
    uri: str

    def read(self) -> DataFrame:
        """Return all ledger entries."""
        if not files.exists(self.spark, self.uri):
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.uri)

    def run(
        self, request: ExportRequest, env_vars: Mapping[str, str] = os.environ
    ) -> ExportResult:
        """Run the export and record its metrics, replacing any entries for the same run date.

        If the export or the ledger write fails, the error is raised and the ledger is unchanged.
        """
        request = replace(request, run_date=request.run_date or date.today())
        result = run_daily_export(self.spark, request, env_vars).or_raise()
        run_counts = result.summary.total_rows, result.summary.amounts_filled
        entries = []
        for path in result.partitions or [None]:
            partition_counts = result.rows_replaced.get(
                path, 0
            ), result.rows_written.get(path, 0)
            values = map(
                F.lit, (request.run_date, path, *run_counts, *partition_counts)
            )
            entries.append(F.struct(*values).cast(_LEDGER_SCHEMA))

        current_run = self.spark.range(1, numPartitions=1).select(
            F.inline(F.array(entries))
        )
        other_runs = self.read().where(F.col("run_date") != request.run_date)
        write_parquet(other_runs.union(current_run).coalesce(1), self.uri)
        return result
