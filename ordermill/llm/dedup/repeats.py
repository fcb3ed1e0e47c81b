"""Exact substring deduplication across a corpus.

A *window* is any substring of ``min_bytes`` bytes. A single suffix array over all windows would be
many times the size of the corpus, so the work is partitioned without missing any matches:

1. Group windows into runs by anchor. A run whose anchor occurs only once cannot contain a repeated
   window, which filters out most text before any comparison.
2. Shuffle the text of the remaining runs, their *segments*, by anchor. Tasks build suffix arrays
   over complete anchor groups and use longest previous factors to find windows that occur earlier.
3. Salt skewed anchors to spread their windows across tasks. Each task resolves the duplicates in
   its shard; first occurrences go through the same steps again with a longer, and so rarer, anchor.

Hashes are used only for partitioning. Every match is found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.documents import keyed
from ordermill.llm.core.ragged import (
    Ragged,
    concat_ranges,
    find_run_starts,
    slices_by_weight,
)
from ordermill.llm.core.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
    to_numpy,
    rebatch_by_key,
)
from ordermill.llm.dedup.anchors import iter_anchor_runs
from ordermill.llm.dedup.suffix_array import longest_previous_factors
from ordermill.operators.joins import join_totals
from ordermill.workspace import release

# Small anchor groups are batched into one suffix array of about this many windows.
_WINDOWS_PER_ARRAY = 1 << 15
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for repeated substring detection.

    A byte is repeated if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in
    the input, including in the same document or at an overlapping position. With ``keep_first``,
    the other occurrence must come earlier, ordered by ``doc_id`` and then position.
    ``anchor_windows`` limits the windows a task sorts per anchor and does not affect the result.
    """

    min_bytes: int = 200
    keep_first: bool = True
    anchor_windows: int = 1 << 18

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.anchor_windows < 2:
            raise ValueError(
                "min_bytes must be at least 1, and anchor_windows at least 2"
            )


def find_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. ``spans`` lists
    the maximal ranges of repeated bytes as ``start`` and exclusive ``end``; ``kept`` is a binary
    column of the remaining bytes. Null and empty texts have zero bytes. Rows with the same id are
    separate documents, null ids sort last, and empty input produces no rows.
    """
    return _strip_repeated_spans(docs, config, whole_characters=False).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "spans",
        "kept",
    )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    Characters whose bytes are only partly repeated are kept. Documents that become empty are
    dropped; those whose text was already null or empty are returned unchanged.
    """
    is_unchanged = F.size("spans") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(
        F.col("kept").cast("string")
    )
    return (
        _strip_repeated_spans(docs, config, whole_characters=True)
        .where(is_unchanged | (F.length("kept") > 0))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _strip_repeated_spans(
    docs: DataFrame, config: RepeatConfig, whole_characters: bool
) -> DataFrame:
    keyed_docs = keyed(docs)
    content = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    texts = keyed_docs.select("key", F.lit(0).alias("start"), content.alias("bytes"))
    spans_by_doc = _find_repeated_spans(texts, config).groupBy("key")
    spans_by_doc = spans_by_doc.agg(
        F.collect_list(F.array("start", "end")).alias("found")
    )

    @F.arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
    def strip_spans(texts: pa.Array, raw_spans: pa.Array) -> pa.Array:
        spans, stripped_texts = [], []
        for text, doc_spans in zip(texts.to_pylist(), raw_spans.to_pylist()):
            spans.append(_merge_spans(text, doc_spans or [], whole_characters))
            stripped_texts.append(text and _remove_spans(text, spans[-1]))
        fields = [pa.array(spans, _SPANS_TYPE), pa.array(stripped_texts, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["spans", "kept"])

    # Only send texts with repeats to Python. Mark the UDF as nondeterministic, or a filter on its
    # result would make Spark evaluate it twice.
    result = strip_spans.asNondeterministic()(
        F.when(F.col("found").isNotNull(), content), "found"
    )
    return (
        keyed_docs.join(spans_by_doc, "key", "left")
        .select("row", result.alias("cut"))
        .select("row", "cut.spans", F.coalesce("cut.kept", content).alias("kept"))
    )


def _merge_spans(
    text: bytes, raw_spans: list[list[int]], whole_characters: bool
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(raw_spans):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    if whole_characters:
        spans = [
            (
                _align_to_char_boundary(text, start, 1),
                _align_to_char_boundary(text, end, -1),
            )
            for start, end in spans
        ]
    return [(start, end) for start, end in spans if start < end]


def _align_to_char_boundary(text: bytes, position: int, direction: int) -> int:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _find_repeated_spans(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of possibly overlapping spans covering repeated bytes."""
    slack = 2 * config.min_bytes // 3
    runs = _bucket_candidate_runs(
        _compute_anchor_runs(texts, config.min_bytes, slack, with_bytes=False), config
    )
    segments = _fetch_bytes(runs, texts, config.min_bytes)
    resolved = []
    while True:
        spans = materialize_and_free_shuffle(
            _run_search_pass(segments, config), "repeats"
        )
        release(runs)
        resolved.append(spans.where(F.col("bytes").isNull()).drop("bytes"))
        unresolved = spans.where(F.col("bytes").isNotNull()).drop("end")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved)
        slack //= 4
        runs = _bucket_candidate_runs(
            _compute_anchor_runs(unresolved, config.min_bytes, slack, with_bytes=True),
            config,
        )
        segments = runs


def _compute_anchor_runs(
    texts: DataFrame, window_size: int, slack: int, with_bytes: bool
) -> DataFrame:
    """Compute the anchor runs of text segments given as ``key``, ``start`` and ``bytes``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, content in iter_chunks(batches, "bytes", CHUNK_BYTES // 4):
            keys, starts = to_numpy(batch, "key", "start")
            for runs in iter_anchor_runs(content, window_size, slack):
                lengths = (runs.windows + window_size - 1) * with_bytes
                yield {
                    "key": keys[runs.row],
                    "start": starts[runs.row]
                    + runs.position
                    - content.offsets[runs.row],
                    "windows": runs.windows,
                    "anchor": runs.anchor,
                    "recurs": runs.recurs,
                    "bytes": _extract_segments(content.values, runs.position, lengths),
                }

    schema = (
        "key long, start int, windows int, anchor long, recurs boolean, bytes binary"
    )
    return map_partitions(texts, find_runs, schema)


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return Ragged.of_lengths(data[concat_ranges(starts, lengths)], lengths).to_arrow()


def _bucket_candidate_runs(runs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Materialize runs whose anchor occurs more than once, adding a ``bucket`` partition key."""
    runs = materialize_and_free_shuffle(runs, "runs")
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("occurrences"),
            F.ceil(F.sum("windows") / config.anchor_windows).alias("shares"),
        )
        .where(F.col("occurrences") > 1)
    )
    salt = F.pmod(F.xxhash64("key", "start", "shares"), F.col("shares"))
    bucketed_runs = join_totals(runs, repeated_anchors, "anchor").select(
        "key",
        "start",
        "windows",
        F.xxhash64("anchor", salt).alias("bucket"),
        (F.col("shares") > 1).alias("divided"),
        "bytes",
    )
    bucketed_runs = materialize_and_free_shuffle(bucketed_runs, "shared-runs")
    release(runs)
    return bucketed_runs


def _fetch_bytes(runs: DataFrame, texts: DataFrame, window_size: int) -> DataFrame:
    """Extract each run's segment. Runs are grouped by key first so each text is joined only once."""
    run = F.struct("start", "windows", "bucket", "divided")
    runs_by_doc = runs.groupBy("key").agg(F.collect_list(run).alias("runs"))

    def extract_run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, content in iter_chunks(batches, "bytes"):
            rows = batch["runs"].value_parent_indices().to_numpy()
            flat_runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            starts, window_counts = to_numpy(flat_runs, "start", "windows")
            positions = content.offsets[rows] + starts
            yield dict(zip(flat_runs.column_names, flat_runs.columns)) | {
                "key": batch["key"].take(rows),
                "bytes": _extract_segments(
                    content.values, positions, window_counts + window_size - 1
                ),
            }

    schema = (
        "key long, start int, windows int, bucket long, divided boolean, bytes binary"
    )
    return map_partitions(
        texts.drop("start").join(runs_by_doc, "key"), extract_run_bytes, schema
    )


def _run_search_pass(segments: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return repeated spans (null ``bytes``) and spans needing another pass (non-null ``bytes``)."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "bucket"):
            buckets, window_counts = to_numpy(batch, "bucket", "windows")
            bounds = np.append(find_run_starts(buckets), len(batch))
            for chunk in slices_by_weight(
                np.add.reduceat(window_counts, bounds[:-1]), _WINDOWS_PER_ARRAY
            ):
                yield from _search_segments(
                    batch[bounds[chunk.start] : bounds[chunk.stop]], config
                )

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return map_partitions(
        partitioned, search_partition, "key long, start int, end int, bytes binary"
    )


def _search_segments(batch: pa.RecordBatch, config: RepeatConfig) -> Iterator[Columns]:
    window_size = config.min_bytes
    batch = batch.sort_by([("key", "ascending"), ("start", "ascending")])
    keys, starts, window_counts, is_salted = to_numpy(
        batch, "key", "start", "windows", "divided"
    )

    # Identical segments have identical suffixes, so only the first is added to the suffix array.
    encoded = batch["bytes"].dictionary_encode()
    _, first_rows, occurrences = np.unique(
        encoded.indices, return_index=True, return_counts=True
    )
    segments = Ragged.from_arrow(encoded.dictionary)
    suffixes = Ragged.of_lengths(
        concat_ranges(segments.starts, window_counts[first_rows]),
        window_counts[first_rows],
    )
    match_lengths, sources = longest_previous_factors(
        segments.values, suffixes.values, window_size, window_size
    )

    has_earlier_match = match_lengths >= window_size
    is_repeated = has_earlier_match.copy()
    if not config.keep_first:
        is_repeated[sources[has_earlier_match]] = True
        is_repeated |= np.repeat(occurrences > 1, suffixes.lengths)

    def build_spans(
        rows: np.ndarray, offsets: np.ndarray | int, counts: np.ndarray
    ) -> Columns:
        span_starts = starts[rows] + offsets
        span_ends = span_starts + counts + window_size - 1
        return {
            "key": keys[rows],
            "start": span_starts,
            "end": span_ends,
            "bytes": pa.nulls(len(rows)),
        }

    duplicate_rows = np.delete(np.arange(len(batch)), first_rows)
    yield build_spans(duplicate_rows, 0, window_counts[duplicate_rows])
    rows, offsets, counts = _find_true_runs(suffixes.with_values(is_repeated))
    yield build_spans(first_rows[rows], offsets, counts)

    is_unresolved = ~has_earlier_match & np.repeat(
        is_salted[first_rows], suffixes.lengths
    )
    rows, offsets, counts = _find_true_runs(suffixes.with_values(is_unresolved))
    content = _extract_segments(
        segments.values, segments.offsets[rows] + offsets, counts + window_size - 1
    )
    yield {**build_spans(first_rows[rows], offsets, counts), "bytes": content}


def _find_true_runs(flags: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, offset within the row and length of each run of true values."""
    bounds = np.union1d(find_run_starts(flags.values), flags.offsets)
    is_true_run = flags.values[bounds[:-1]]
    starts = bounds[:-1][is_true_run]
    rows = np.searchsorted(flags.offsets, starts, "right") - 1
    return rows, starts - flags.offsets[rows], np.diff(bounds)[is_true_run]
