"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermill.streaming.tables import BatchTable
from ordermill.workspace import create_empty_df

# State never expires, so store it on disk in RocksDB rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for resumable streaming jobs with their checkpoint and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every ``interval`` (e.g. '1 minute')."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_state_store_defaults(stream.sparkSession):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""


class TableJob(StreamJob):
    """Streaming job that updates ``BatchTable`` instances on each micro-batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful query disables AQE in its own session, but skewed joins need it. A union uses
        # the session of its left operand, so this rebinds the batch to the job's session.
        self.apply(create_empty_df(self.spark, batch.schema).union(batch), batch_id)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables. Must be idempotent, as the same batch is retried after a failure."""

    def table(
        self, name: str, schema: StructType, keys: Sequence[str] = (), **index: str
    ) -> BatchTable:
        """Return a ``BatchTable`` stored under this job's directory."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, keys, **index)

    def superseded(self) -> list[str]:
        """List the superseded directories of this job's tables, which their owner may delete."""
        tables = [
            table for table in vars(self).values() if isinstance(table, BatchTable)
        ]
        return [folder for table in tables for folder in table.superseded()]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. This aggregation combines
    them before the shuffle; a row is new if all its occurrences share the same batch timestamp.
    """
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .where("_new")
        .drop("_new")
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
