"""Tests for intermediate table materialization and scratch folder cleanup."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill import files
from ordermill.workspace import materialize, create_scratch_folder, scratch_scope
from tests.comparing import collect_sorted_rows


def test_materialize_writes_to_checkpoint_dir_and_avoids_recomputation(spark):
    materialized_df = materialize(
        spark.range(3).withColumn("at", F.current_timestamp()), "trial"
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.select("*")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "trial"
        )


def test_only_paths_owned_by_current_run_can_be_deleted(spark, tmp_path):
    with scratch_scope(spark):
        owned_path = create_scratch_folder(spark, "trial")
        files.create_folder(spark, str(tmp_path))
        for unowned_path in (
            str(tmp_path),
            f"{owned_path}/..",
            f"{owned_path}-neighbour",
        ):
            with pytest.raises(PermissionError):
                files.delete_owned_path(spark, unowned_path)
        assert files.exists(spark, owned_path)
    assert tmp_path.exists() and not files.exists(spark, owned_path)
