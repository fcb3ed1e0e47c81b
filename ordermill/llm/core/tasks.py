"""Utilities for running NumPy code on bounded-size chunks in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ordermill
from ordermill import files
from ordermill.llm.core.ragged import Ragged, find_run_starts, slices_by_weight
from ordermill.workspace import materialize, get_checkpoint_root

Columns = Mapping[str, Any]

# Approximate size of the text chunks passed to NumPy, chosen so temporary arrays fit in CPU cache.
CHUNK_BYTES = 1 << 18

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so that tasks can import it."""
    sc = spark.sparkContext
    package_dir = Path(ordermill.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    uri = f"{get_checkpoint_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, uri, buffer.getvalue())
    sc.addPyFile(uri)
    _shipped_app_ids.add(sc.applicationId)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block, since they may hold the full corpus."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_free_shuffle(
    df: DataFrame, label: str, **writer_options: str
) -> DataFrame:
    """Materialize ``df`` and immediately clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label, **writer_options)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, so release Arrow's pooled memory for NumPy to use in the next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield batch slices with about ``limit`` bytes in ``column``, each paired with those bytes."""
    for batch in batches:
        column_bytes = Ragged.from_arrow(batch[column])
        for row_slice in slices_by_weight(column_bytes.lengths + 1, limit):
            yield batch[row_slice], column_bytes.rows(row_slice)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(find_run_starts(keys)[-1])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def make_text_udf(
    spark: SparkSession, func: Callable[[Ragged], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to UTF-8 encoded texts, treating nulls as empty.

    ``func`` returns columns with one entry per text, which become the fields of a struct.
    """
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(column: pa.Array) -> pa.Array:
        texts = Ragged.from_arrow(column)
        chunks = [
            pa.RecordBatch.from_pydict(
                func(texts.rows(row_slice)), arrow_schema
            ).to_struct_array()
            for row_slice in slices_by_weight(texts.lengths + 1, CHUNK_BYTES)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return F.arrow_udf(run, return_type)


def to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
