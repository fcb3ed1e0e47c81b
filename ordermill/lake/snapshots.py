"""Lake writers for unpartitioned tables, monthly snapshots and daily partitions."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.dates import as_timestamp, month_start
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.schemas import TEXT, require_columns
from ordermill.workspace import materialize, release

log = logging.getLogger(__name__)


def write_parquet(df: DataFrame | None, uri: str) -> bool:
    """Overwrite ``uri`` with ``df`` and return whether anything was written.

    The write is skipped if ``df`` is ``None`` or empty. The data is fully staged in the shared
    checkpoint folder first, so computation or encoding errors are raised while the existing data is
    still intact, and ``df`` can safely be derived from ``uri`` itself. If storage fails during
    the final copy, the staged table is kept.
    """
    if df is None:
        log.warning("nothing to write; %s keeps its content", uri)
        return False
    staged_df = materialize(df, "staged")
    has_rows = not staged_df.isEmpty()
    if has_rows:
        staged_df.write.mode("overwrite").parquet(uri)
        log.info("replaced %s", uri)
    else:
        log.warning("no rows to write; %s keeps its content", uri)
    release(staged_df)
    return has_rows


def write_monthly_snapshots(
    df: DataFrame | None, dataset: LakeDataset, date_column: str = "ordered_at"
) -> list[str]:
    """Overwrite the snapshot of each month present in ``df`` and return the paths, oldest first.

    A string date column is stored as a timestamp. Rows with a null date are dropped.
    """
    return _write_partitioned(month_start, df, dataset, date_column)


def write_daily_partitions(
    df: DataFrame | None, dataset: LakeDataset, date_column: str = "ordered_at"
) -> list[str]:
    """Like ``write_monthly_snapshots``, with one partition per day."""
    return _write_partitioned(F.to_date, df, dataset, date_column)


def _write_partitioned(
    partition_func: Callable[[str], Column],
    df: DataFrame | None,
    dataset: LakeDataset,
    date_column: str,
) -> list[str]:
    if df is None or (date_column not in df.columns and df.isEmpty()):
        return []
    if require_columns(df, [date_column]).schema[date_column].dataType == TEXT:
        df = df.withColumn(date_column, as_timestamp(df, date_column))
    written = dataset.write(df, partition_func(date_column))
    log.info("wrote %d partitions of %s", len(written), dataset.uri)
    return [dataset.path_of(partition) for partition in written]


def snapshot_manifest(
    dataset: LakeDataset, schema: StructType, **measures: Column
) -> DataFrame:
    """Return each partition's path, ``row_count`` and aggregate ``measures``, oldest first."""
    return (
        dataset.read(schema)
        .groupBy(PARTITION_DATE)
        .agg(
            F.count("*").alias("row_count"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(dataset.path_column(), "row_count", *measures)
        .repartition(1)
        .sortWithinPartitions("partition_path")
    )
