"""A date-partitioned Parquet dataset in the data lake."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import files, schemas
from ordermill.functions import ColumnOrName
from ordermill.functions.dates import is_in_dates
from ordermill.lake import layout
from ordermill.lake.layout import PARTITION_DATE
from ordermill.workspace import create_empty_df, create_scratch_folder

log = logging.getLogger(__name__)

_RETIRED = "retired"


class StreamOwnedDatasetError(RuntimeError):
    """Raised when a batch job tries to modify a dataset managed by a streaming file sink."""


@dataclass(frozen=True)
class LakeDataset:
    """A Parquet dataset stored under ``<root>/<prefix>/<entity>``.

    Partitions are identified by date; a monthly snapshot uses the first day of its month.
    Partition lists are plain Python lists, since there is at most one partition per day.

    Nothing is ever deleted by path. Instead, a partition is retired (soft-deleted) through a small
    metadata record that hides it from reads, and ``superseded`` lists the folders the lake's owner
    can delete. Until then, tools that read the Parquet files directly still see those folders.
    """

    spark: SparkSession
    root: str
    entity: str = "orders"
    prefix: str = layout.DEFAULT_PREFIX

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        entity: str = "orders",
        prefix: str = layout.DEFAULT_PREFIX,
    ) -> LakeDataset:
        """Create an empty dataset in a new lake under the shared checkpoint folder."""
        return cls(spark, create_scratch_folder(spark, "lake"), entity, prefix)

    @property
    def name(self) -> str:
        """The dataset path relative to the lake root."""
        return layout.dataset_name(self.prefix, self.entity)

    @property
    def uri(self) -> str:
        """The full URI of the dataset."""
        return f"{self.root.rstrip('/')}/{self.name}"

    def path_of(self, partition: date) -> str:
        """Return the partition path relative to the lake root."""
        return f"{self.name}/{layout.partition_folder(partition)}"

    def path_column(self) -> Column:
        """Build the ``partition_path`` column for a DataFrame returned by ``read``."""
        path = layout.partition_path(self.prefix, self.entity, PARTITION_DATE)
        return path.alias("partition_path")

    def partitions(self) -> list[date]:
        """List the active (non-retired) partitions, oldest first."""
        return sorted(set(self._on_disk()) - self._retired())

    def retired_partitions(self) -> list[date]:
        """List the retired partitions that still exist in storage, oldest first."""
        retired = self._retired()
        return sorted(retired.intersection(self._on_disk())) if retired else []

    def superseded(self) -> list[str]:
        """List the folders of ``retired_partitions``, which the lake's owner can delete."""
        return [self.folder_of(partition) for partition in self.retired_partitions()]

    def folder_of(self, partition: date) -> str:
        """Return the full URI of a partition."""
        return f"{self.uri}/{layout.partition_folder(partition)}"

    def versions(self) -> dict[str, str]:
        """Map each partition's ISO date to a fingerprint that changes whenever it is written."""
        return {
            day.isoformat(): files.fingerprint_files(
                self.spark, f"{self.folder_of(day)}/[^._]*"
            )
            for day in self.partitions()
        }

    def schema(self, partitions: Sequence[date] | None = None) -> StructType:
        """Return the merged data schema of the given partitions (all by default).

        A column stored as ``timestamp_ntz`` in some partitions and ``timestamp`` in others resolves
        to ``timestamp``, and ``read`` interprets its timezone-naive values as UTC. Other type
        conflicts raise ``TypeError``; use ``lake.migration`` to resolve them.
        """
        partitions = self.partitions() if partitions is None else partitions
        if not partitions:
            return StructType()
        try:
            return self.read_as_stored(partitions).schema
        except Py4JJavaError as exc:
            if len(partitions) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(exc):
                raise
        mid = len(partitions) // 2
        return _merge_schemas(
            self.schema(partitions[:mid]), self.schema(partitions[mid:])
        )

    def read_as_stored(self, partitions: Sequence[date]) -> DataFrame:
        """Read the data columns of the given partitions, inferring the schema from the files."""
        stored_df = self.spark.read.parquet(
            *map(self.folder_of, partitions), mergeSchema=True
        )
        return layout.select_data_columns(stored_df)

    def read(
        self, schema: StructType, partitions: Collection[date] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) with ``schema``, adding ``PARTITION_DATE``."""
        if self._is_stream_owned():
            # Read from the dataset root so that Spark uses the sink's log of committed files.
            df = self._scan(schema, [self.uri])
            return (
                df
                if partitions is None
                else df.where(is_in_dates(PARTITION_DATE, partitions))
            )
        if (
            partitions is None
            and not self._retired()
            and files.exists(self.spark, self.uri)
        ):
            return self._scan(schema, [self.uri])
        selected = [
            day for day in self.partitions() if partitions is None or day in partitions
        ]
        return self.read_folders(schema, selected)

    def read_folders(
        self, schema: StructType, partitions: Collection[date]
    ) -> DataFrame:
        """Like ``read``, but also read retired partitions. The partition folders must exist."""
        return self._scan(
            schema, [self.folder_of(partition) for partition in partitions]
        )

    def write(self, df: DataFrame, partition_column: ColumnOrName) -> list[date]:
        """Overwrite the partitions present in ``df`` and return their dates, oldest first.

        Other partitions are unchanged, and rows with a null partition date are dropped. Existing
        files are replaced only after every task has finished, so ``df`` can safely be derived
        from this dataset.
        """
        return self.rewrite([], df, partition_column)

    def rewrite(
        self,
        stale_partitions: Collection[date],
        df: DataFrame,
        partition_column: ColumnOrName,
    ) -> list[date]:
        """Like ``write``, then atomically retire any ``stale_partitions`` that received no rows."""
        written = self.replace_files(df, partition_column)
        previously_retired = self._retired()
        retired = previously_retired.union(stale_partitions).difference(written)
        retired = retired and retired.intersection(self._on_disk())
        if retired != previously_retired:
            self.record(_RETIRED, sorted(day.isoformat() for day in retired))
        if retired - previously_retired:
            log.warning(
                "%d superseded folders of %s await deletion", len(retired), self.uri
            )
        return written

    def replace_files(
        self, df: DataFrame, partition_column: ColumnOrName
    ) -> list[date]:
        """Like ``write``, but without reactivating retired partitions."""
        self.require_writable()
        observation = Observation()
        (
            layout.rebalance_by_partition(df, partition_column)
            .observe(observation, F.collect_set(PARTITION_DATE).alias("partitions"))
            .transform(layout.to_stored)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*layout.PARTITION_COLUMNS)
            .parquet(self.uri)
        )
        return sorted(observation.get["partitions"])

    def require_writable(self) -> None:
        """Raise if a streaming sink owns the dataset, as its log would still list replaced files."""
        if self._is_stream_owned():
            raise StreamOwnedDatasetError(
                f"a stream feeds {self.uri}; change a copy of it instead"
            )

    def record(self, key: str, value: Any) -> None:
        """Commit a small JSON metadata value as the latest version for ``key``."""
        paths = self._records(key)
        version = int(paths[-1].rpartition("/")[2]) + 1 if paths else 0
        files.write_text(
            self.spark, f"{self.uri}/_records/{key}/{version:09d}", json.dumps(value)
        )

    def recorded(self, key: str) -> Any:
        """Return the latest metadata value recorded for ``key``, or ``None``."""
        paths = self._records(key)
        return json.loads(files.read_bytes(self.spark, paths[-1])) if paths else None

    def _records(self, key: str) -> list[str]:
        return files.find(self.spark, f"{self.uri}/_records/{key}/[0-9]*")

    def _retired(self) -> set[date]:
        return set(map(date.fromisoformat, self.recorded(_RETIRED) or ()))

    def _on_disk(self) -> list[date]:
        folders = files.find(self.spark, f"{self.uri}/{layout.PARTITION_GLOB}")
        return [layout.parse_partition_date(folder) for folder in folders]

    def _is_stream_owned(self) -> bool:
        return files.exists(self.spark, f"{self.uri}/_spark_metadata")

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        stored_schema = schemas.schema(
            **{
                layout.STORED_NAMES.get(field.name, field.name): field.dataType
                for field in schema
            },
            **dict.fromkeys(layout.PARTITION_COLUMNS, schemas.TEXT),
        )
        if not paths:
            return layout.from_stored(create_empty_df(self.spark, stored_schema))
        reader = self.spark.read.schema(stored_schema).option("basePath", self.uri)
        return layout.from_stored(reader.parquet(*paths))


def _merge_schemas(left: StructType, right: StructType) -> StructType:
    types = {field.name: field.dataType for field in left}
    for field in right:
        field_types = {types.setdefault(field.name, field.dataType), field.dataType}
        if field_types == {schemas.TIMESTAMP_NTZ, schemas.TIMESTAMP}:
            types[field.name] = schemas.TIMESTAMP
        elif len(field_types) > 1:
            type_names = " and ".join(
                sorted(dtype.simpleString() for dtype in field_types)
            )
            raise TypeError(
                f"{field.name} is stored as {type_names}; migrate the lake first"
            )
    return schemas.schema(**types)


def collect_distinct_dates(
    df: DataFrame, date_column: ColumnOrName = PARTITION_DATE
) -> list[date]:
    """Collect a column's distinct non-null dates, oldest first, for use as a partition list."""
    return sorted(
        value for (value,) in df.select(date_column).dropna().distinct().collect()
    )
