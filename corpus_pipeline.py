"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns. Rows with null or duplicate ids are treated as separate
documents, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import files
from ordermill.llm.core.stages import load_or_compute
from ordermill.llm.dedup.decontamination import remove_leaks
from ordermill.llm.dedup.near_duplicates import remove_near_duplicates
from ordermill.llm.dedup.repeats import remove_repeats
from ordermill.llm.queries import SEQUENCE_END_ID, default_tokenizer, read_corpus_table
from ordermill.llm.scoring.language_id import remove_rejected, train_language_classifier
from ordermill.llm.tokens.packing import pack_sequences, explode_pieces
from ordermill.session import build_session
from ordermill.workspace import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. A null ``lang`` alone is allowed.
    """
    return remove_rejected(docs, train_language_classifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similar on 5-word shingles)."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any repeated 200-byte span and drop documents left empty."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return remove_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, and return the pieces with their ids."""
    return explode_pieces(
        pack_sequences(docs, default_tokenizer(spark), SEQUENCE_END_ID)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage.

    If ``output`` is set, all results are kept there, and a rerun on the same unchanged tables
    resumes after the last completed stage. Otherwise results go to the shared checkpoint
    directory, and each is deleted once the next has been written.
    """
    root = output.rstrip("/") if output else create_scratch_folder(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = f"{root}/{name}"
        docs = load_or_compute(
            spark, stage_dir, sf_dir.rstrip("/"), partial(stage, spark, docs, sf_dir)
        )
        if previous_dir and not output:
            files.delete_owned_path(spark, previous_dir)
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, logging the path and size of each stage's output."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; give it again to resume"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
