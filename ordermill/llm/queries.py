"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.dedup.decontamination import find_leaks
from ordermill.llm.dedup.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
)
from ordermill.llm.dedup.repeats import RepeatConfig, find_repeats
from ordermill.llm.html.extraction import extract_main_text, train_extractor
from ordermill.llm.html.layouts import generate_synthetic_pages
from ordermill.llm.scoring.language_id import (
    identify_languages,
    train_language_classifier,
)
from ordermill.llm.scoring.language_model import score_likelihood, train_language_model
from ordermill.llm.scoring.quality import score_quality, train_quality_classifier
from ordermill.llm.tokens.packing import pack_sequences, explode_pieces
from ordermill.llm.tokens.token_files import read_token_files, write_token_files
from ordermill.llm.tokens.tokenizer import Tokenizer
from ordermill.workspace import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer.from_file(spark, Path(vocabulary_dir, VOCABULARY_FILE))


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "token-files")
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, tokenizer, FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of each document piece."""
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir), tokenizer, SEQUENCE_END_ID
    )
    return explode_pieces(sequences).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any repeated 200-byte substring and return per-document stats."""
    repeats = find_repeats(
        read_corpus_table(spark, data_dir), RepeatConfig(200, keep_first=False)
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity of four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and benchmark item ids."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_corpus_table(spark, data_dir), benchmark_items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        docs, train_language_classifier(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, training on the unlabelled corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_quality(docs, train_quality_classifier(docs))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding one of seven folds out of training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, without menus, adverts, comments or other boilerplate."""
    model = train_extractor(generate_synthetic_pages(spark))
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
