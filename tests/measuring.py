"""Test helpers for collecting Spark job and task metrics."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with a temporary event log and return the logged events."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            spark_context.applicationAttemptId(),
            jvm.java.net.URI(log_dir),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, Path(log_dir, "events").read_bytes().splitlines()))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that tasks read from files during ``action``."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    input_metrics = [metrics["Input Metrics"] for metrics in task_metrics]
    return sum(
        metrics["Records Read"] for metrics in input_metrics if metrics["Bytes Read"]
    )


def measure_peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the peak on-heap execution memory (sorting and hashing) of any task, in bytes."""
    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    ]
    return max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs started during ``action``."""
    return sum(
        event["Event"] == "SparkListenerJobStart"
        for event in capture_spark_events(spark, action)
    )
