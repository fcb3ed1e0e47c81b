"""Atomic publishing of monthly snapshots on storage without locks or atomic folder renames.

Each run writes its months to a separate folder, then writes a small commit record listing them.
Readers rely only on the commit records, resolving each month to the release with the latest source
data. As a result:

* a run that fails before committing has no effect on readers,
* concurrent runs need no lock, and a slow, older run never overrides a newer one,
* readers get snapshot isolation, because published files are immutable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import files, schemas
from ordermill.functions.dates import month_start
from ordermill.lake.dataset import LakeDataset
from ordermill.lake.layout import PARTITION_DATE
from ordermill.workspace import create_empty_df

_COMMIT_SCHEMA = "release_id string, months array<date>, complete_from date"


@dataclass(frozen=True)
class Release:
    """The monthly partitions written by one run. Release IDs sort by source read time.

    If ``complete_from`` is set, months from then onward with no rows are published as empty.
    """

    release_id: str
    months: Sequence[date]
    complete_from: date | None = None


@dataclass(frozen=True)
class ReleasedDataset:
    """Monthly snapshots under ``<uri>/releases``, published by records in ``<uri>/commits``."""

    spark: SparkSession
    uri: str

    def stage(
        self,
        df: DataFrame,
        as_of: datetime,
        complete_from: date | None = None,
        date_column: str = "ordered_at",
    ) -> Release:
        """Write ``df`` as an uncommitted release. ``as_of`` is the time the source was read."""
        release_id = f"{as_of.astimezone(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        written = self._files_of(release_id).write(df, month_start(date_column))
        return Release(release_id, written, complete_from)

    def commit(self, release: Release) -> None:
        """Atomically publish all months of a staged release. This operation is idempotent."""
        uri = f"{self.uri}/commits/{release.release_id}.json"
        if not files.exists(self.spark, uri):
            files.write_text(self.spark, uri, json.dumps(asdict(release), default=str))

    def current(self) -> list[Release]:
        """Return the active committed releases, each with only its non-superseded months."""
        if not files.exists(self.spark, f"{self.uri}/commits"):
            return []
        newer_releases = Window.orderBy(F.desc("release_id")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        active_df = (
            self.spark.read.json(f"{self.uri}/commits", _COMMIT_SCHEMA, mode="FAILFAST")
            .withColumn("superseded_from", F.min("complete_from").over(newer_releases))
            .withColumn("month", F.explode("months"))
            .where(F.coalesce(F.col("month") < F.col("superseded_from"), F.lit(True)))
            .groupBy("month")
            .agg(F.max("release_id").alias("release_id"))
            .groupBy("release_id")
            .agg(F.sort_array(F.collect_set("month")).alias("months"))
        )
        return [Release(*row) for row in sorted(active_df.collect())]

    def read(self, schema: StructType) -> DataFrame:
        """Read the rows published as of this call, with their partition date and ``release_id``."""
        output_schema = schemas.schema(
            schema, **{PARTITION_DATE: schemas.DATE}, release_id=schemas.TEXT
        )
        dfs = [
            self._files_of(release.release_id)
            .read(schema, release.months)
            .withColumn("release_id", F.lit(release.release_id))
            for release in self.current()
        ]
        return reduce(
            lambda acc, df: acc.union(df),
            dfs,
            create_empty_df(self.spark, output_schema),
        )

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed or in-progress releases, for a retention policy."""
        active_ids = {release.release_id for release in self.current()}
        folders = files.find(self.spark, f"{self.uri}/releases/*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in active_ids
        ]

    def _files_of(self, release_id: str) -> LakeDataset:
        return LakeDataset(self.spark, self.uri, entity=release_id, prefix="releases")
