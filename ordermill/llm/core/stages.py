"""Stage checkpointing, so that a long-running job can resume after an interruption."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordermill import files
from ordermill.llm.core.tasks import freeing_shuffles
from ordermill.workspace import scratch_scope

log = logging.getLogger(__name__)


def load_or_compute(
    spark: SparkSession, folder: str, source: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint in ``folder``, calling ``compute`` to create it if it does not exist.

    Each attempt writes Parquet to a new subfolder, then records that subfolder, its row count and
    its ``source`` in the ``finished.json`` manifest, so partial output from an interrupted attempt
    is never read. A checkpoint built from a different source raises ``ValueError``. Intermediate
    tables created by ``compute`` are released once its result is written.
    """
    manifest_path = f"{folder}/finished.json"
    if not files.exists(spark, manifest_path):
        attempt = f"attempt-{uuid.uuid4().hex}"
        with scratch_scope(spark):
            df = compute()
            with freeing_shuffles(spark):
                df.write.parquet(f"{folder}/{attempt}")
        count = spark.read.parquet(f"{folder}/{attempt}").count()
        files.write_text(
            spark,
            manifest_path,
            json.dumps(dict(table=attempt, rows=count, source=source)),
        )

    manifest = json.loads(files.read_bytes(spark, manifest_path))
    if manifest["source"] != source:
        raise ValueError(
            f"{folder} was made from {manifest['source']}, not from {source}"
        )
    log.info("%s/%s has %d rows", folder, manifest["table"], manifest["rows"])
    return spark.read.parquet(f"{folder}/{manifest['table']}")
