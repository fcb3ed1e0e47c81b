"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ordermill import files
from ordermill.workspace import materialize, get_checkpoint_root
from tests.llm.corpora import make_edge_case_rows, generate_text, with_clashing_columns

BENCHMARK_ITEM = generate_text(500, 30)
PASSAGE = generate_text(501, 70)


def write_tables(spark, tables_dir, rows):
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    with_clashing_columns(spark.createDataFrame(rows, schema)).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_removes_only_targeted_content(spark, plain_ids, tmp_path):
    clean_rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["ka", "br"] * 20)
    ]
    dirty_rows = [
        (100, "12 34 -- 56", "ka"),
        (101, "Съешь ещё этих мягких булок", None),
        (102, clean_rows[0][1], "ka"),
        (103, f"{clean_rows[1][1]} Gnaorm.", "br"),
        (104, f"{generate_text(104, 90)}[{PASSAGE}]", "ka"),
        (105, f"{generate_text(105, 90)}({PASSAGE})", None),
        (106, f"{generate_text(106, 900)} {BENCHMARK_ITEM}", "ka"),
    ]
    tables_dir = write_tables(spark, tmp_path, clean_rows + dirty_rows)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    schema, expected = docs.schema, {
        doc_id: text for doc_id, text, _ in clean_rows + dirty_rows
    }

    changes_per_stage = [
        {100: None, 101: None},
        {102: None, 103: None},
        {105: f"{generate_text(105, 90)}()"},
        {106: None},
    ]
    for (name, stage), changes in zip(corpus_pipeline.STAGES, changes_per_stage):
        docs = materialize(stage(spark, docs, tables_dir), name)
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert docs.schema == schema
        assert sorted(docs.select("doc_id", "text", "n_chars").collect()) == [
            (doc_id, text, len(text)) for doc_id, text in expected.items()
        ]

    tokens_by_doc = {doc_id: [] for doc_id in expected}
    for piece in (
        corpus_pipeline.pack(spark, docs, tables_dir).orderBy("start").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in expected.items()
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_filter_stage(condition):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return materialize(docs, "of-a-stage").where(condition)

        return stage

    def run_pipeline(second_condition, tables_dir):
        stages = [
            ("first", make_filter_stage("doc_id > 0")),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, tables_dir, str(tmp_path / "output"))
        return sorted(row.doc_id for row in result_df.collect())

    calls = []
    tables_dir = write_tables(
        spark, tmp_path, [(n, generate_text(n, 9), "ka") for n in range(4)]
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("assert_true(doc_id < 3, 'stopped') IS NULL", tables_dir)
    assert (
        run_pipeline("doc_id < 3", tables_dir)
        == run_pipeline("doc_id < 3", tables_dir)
        == [1, 2]
    )
    assert calls.count("doc_id > 0") == calls.count("doc_id < 3") == 1
    assert not files.find(spark, f"{get_checkpoint_root(spark)}/of-a-stage-*")
    with pytest.raises(ValueError, match="was made from"):
        run_pipeline("doc_id < 3", write_tables(spark, tmp_path / "other", []))


def test_handles_edge_case_rows(spark, tmp_path):
    tables_dir = write_tables(
        spark, tmp_path, [(*row, "ka") for row in make_edge_case_rows()]
    )
    first_pieces = corpus_pipeline.run(spark, tables_dir).where("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        [5, 5, None, 9, 10, 11]
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
