"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.streaming.job import StreamJob
from ordermill.workspace import create_scratch_folder, scratch_scope

_MAX_BATCH_BYTES = 256 * 1024**3


def replay(
    job: StreamJob, df: DataFrame, order_by: Column, num_chunks: int = 3
) -> DataFrame:
    """Stream all of ``df`` through ``job`` and return the job's result.

    Rows are written to a source folder in roughly equal chunks, ordered by the numeric column
    ``order_by``. The job stops after each chunk and resumes from its checkpoint for the next.
    """
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    bounds = df.select(order_by.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    chunk_col = sum(
        (F.when(order_by > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )

    spark = df.sparkSession
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", _MAX_BATCH_BYTES
    )
    with scratch_scope(spark):
        source_folder = create_scratch_folder(spark, "inbox")
        for chunk_id in range(len(bounds) + 1):
            df.where(chunk_col == chunk_id).write.mode("append").parquet(source_folder)
            job.start(reader.parquet(source_folder)).awaitTermination()
    return job.result()
