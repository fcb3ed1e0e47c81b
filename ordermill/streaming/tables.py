"""Parquet tables with exactly-once micro-batch writes and data skipping on reads."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import files, schemas
from ordermill.operators.changes import get_latest_per_key
from ordermill.operators.joins import build_id_lookup, join_totals
from ordermill.streaming.ranges import RangeSet
from ordermill.workspace import create_empty_df

log = logging.getLogger(__name__)

# Batch id reserved for a table's initial data.
SEED_BATCH_ID = -1

# Parquet skips whole pages by their statistics, so a lookup costs about one page per value.
_SORTED_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1 << 21,
    "parquet.page.row.count.limit": 512,
}


class _Segment(NamedTuple):
    """A folder containing the rows written by batches ``first`` through ``last``."""

    first: int
    last: int


@dataclass(frozen=True)
class BatchTable:
    """A log-structured table of immutable segments, each written by a single batch.

    A batch depends only on earlier batches, so retrying it after a failure is idempotent. With
    ``keys``, writes are upserts. Once ``fan_in`` segments accumulate at the same level, they are
    compacted. This keeps the segment count low and rewrites each row only a logarithmic number of
    times. Seed data is never compacted.

    ``index`` names the long column that segments are sorted by, so a range read opens only the
    matching files and pages. A row may also span the interval from ``index`` to ``index_end``.
    For a given key, a newer row's interval must contain the intervals of its older rows.
    """

    spark: SparkSession
    uri: str
    schema: StructType
    keys: Sequence[str] = ()
    index: str | None = None
    index_end: str | None = None
    fan_in: int = 8

    def read(
        self,
        before: float = math.inf,
        ranges: RangeSet | None = None,
        id_lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, or the latest snapshot by default.

        ``id_lookup`` comes from ``build_id_lookup`` and restricts the result to matching ids.
        """
        segments = self._in_force(before)
        rows = self._scan(
            [path for segment in segments for path in self._paths(segment, ranges)]
        )
        if ranges is not None:
            rows = rows.where(
                ranges.condition(self.index, self.index_end or self.index)
            )
        if id_lookup is not None:
            rows = join_totals(rows, id_lookup, id_lookup.columns, "left_semi")
        if self.keys and len(segments) > 1:
            rows = get_latest_per_key(rows, self.keys, ["batch"])
        return rows.select(self.schema.names)

    def look_up(self, before: float, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``index`` value appears in the same column of ``ids``."""
        return self.read(
            before, RangeSet.around(ids, self.index), build_id_lookup(ids, self.index)
        )

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append ``rows``, or upsert them if the table has keys, and return the stored rows."""
        stored = self._write(_Segment(batch_id, batch_id), rows)
        merge_span = 1
        while (
            batch_id > SEED_BATCH_ID
            and (batch_id + 1) % (merge_span * self.fan_in) == 0
        ):
            merge_span *= self.fan_in
        if merge_span > 1:
            segments = self._in_force(batch_id + 1)
            self._merge(
                [
                    segment
                    for segment in segments
                    if segment.first > batch_id - merge_span
                ]
            )
        return stored

    def replace(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows."""
        stored = self._write(_Segment(SEED_BATCH_ID, batch_id), rows)
        self._tidy(batch_id)
        return stored

    def accumulate(self, batch_id: int, deltas: DataFrame, key: str) -> DataFrame:
        """Return the totals before this batch plus ``deltas``, per ``key``, without writing."""
        sums = [F.sum(name).alias(name) for name in deltas.columns if name != key]
        previous_totals = self.read(batch_id).select(deltas.columns)
        return previous_totals.union(deltas).groupBy(key).agg(*sums)

    def is_seeded(self) -> bool:
        """Return whether the table has any committed segments."""
        return bool(self._committed())

    def superseded(self) -> list[str]:
        """List folders no longer needed to retry the latest batch or read the previous snapshot.

        A process deletes only folders it wrote. Those from before a restart need manual cleanup.
        """
        segments = self._committed()
        latest_batch = max((s.last for s in segments), default=SEED_BATCH_ID)
        retained = self._in_force(latest_batch)
        return [
            self._folder(s)
            for s in segments
            if s.last < latest_batch and s not in retained
        ]

    def _folder(self, segment: _Segment) -> str:
        return f"{self.uri}/batches_{segment.first}_{segment.last}"

    def _committed(self) -> list[_Segment]:
        markers = files.find(self.spark, f"{self.uri}/batches_*/_COMMITTED")
        return [
            _Segment(*map(int, marker.split("/")[-2].split("_")[1:]))
            for marker in markers
        ]

    def _in_force(self, before: float) -> list[_Segment]:
        """Return the segments ending before the given batch, minus any covered by another of them."""
        segments: list[_Segment] = []
        for segment in sorted(self._committed(), key=lambda s: (s.first, -s.last)):
            if segment.last < before and (
                not segments or segment.last > segments[-1].last
            ):
                segments.append(segment)
        return segments

    def _paths(self, segment: _Segment, ranges: RangeSet | None) -> list[str]:
        folder = self._folder(segment)
        if ranges is None:
            return [folder]
        file_stats = json.loads(files.read_bytes(self.spark, f"{folder}/_COMMITTED"))
        return [
            f"{folder}/{name}"
            for name, low, high in file_stats
            if ranges.overlap(low, high)
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = schemas.schema(self.schema, batch=schemas.ID)
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, segment: _Segment, rows: DataFrame) -> DataFrame:
        """Write a segment, then its commit marker with each file's min and max index values."""
        folder = files.create_folder(self.spark, self._folder(segment))
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        typed_df = typed_df.withColumn("batch", F.lit(segment.last).cast(schemas.ID))
        if self.index:
            sorted_df = typed_df.orderBy(self.index, *(self.keys or self.schema.names))
            sorted_df.write.options(**_SORTED_WRITE_OPTIONS).parquet(
                folder, "overwrite"
            )
            by_file = self._scan([folder]).groupBy("_metadata.file_name")
            file_stats = by_file.agg(
                F.min(self.index), F.max(self.index_end or self.index)
            ).collect()
        else:
            typed_df.write.parquet(folder, "overwrite")
            file_stats = []
        files.write_text(self.spark, f"{folder}/_COMMITTED", json.dumps(file_stats))
        return self._scan([folder]).drop("batch")

    def _merge(self, segments: Sequence[_Segment]) -> None:
        if len(segments) > 1:
            rows = self._scan([self._folder(segment) for segment in segments])
            merged = (
                get_latest_per_key(rows, self.keys, ["batch"]) if self.keys else rows
            )
            self._write(_Segment(segments[0].first, segments[-1].last), merged)
            self._tidy(segments[-1].last)

    def _tidy(self, batch_id: int) -> None:
        for folder in self.superseded():
            if files.is_own(folder):
                files.delete_owned_path(self.spark, folder)
            else:
                log.warning(
                    "%s is not needed after batch %d and may be deleted",
                    folder,
                    batch_id,
                )
