"""Pack documents into training sequences using bounded-space best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001). Each
task streams its documents into a fixed number of open windows (bins), so packing needs no sort and
runs in bounded memory. Only the windows that are still underfilled at the end are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
    rebatch_by_key,
)
from ordermill.llm.tokens.tokenizer import ENCODING_CHUNK_BYTES, Tokenizer

_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, pieces"
    " array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# A sequence ID combines a merge-pass flag bit, the partition ID and a per-task counter.
_TASK_SHIFT = 32
_MERGE_PASS_BIT = 1 << 62
# Number of tasks whose underfilled sequences are merged together.
_MERGE_FAN_IN = 8
_SEQUENCES_PER_BATCH = 256


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``capacity`` is the maximum sequence length. ``open_windows`` is the number of sequences a task
    fills at a time; higher values split fewer documents. ``max_padding`` is the maximum unused
    capacity of a closed sequence; a larger gap is filled by splitting the next document.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.open_windows < 1 or not 0 <= self.max_padding < self.capacity:
            raise ValueError(
                "packing needs an open window, and 0 <= max_padding < capacity"
            )


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are a unique ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``. ``ids`` is a
    binary column of unpadded little-endian uint32 token IDs. Each entry in ``pieces`` maps
    ``length`` tokens of document ``doc_id``, beginning at ``start``, to ``offset`` in the sequence;
    ``doc_tokens`` is the full document length including ``eos_id``.

    Every token belongs to exactly one piece. Null or empty text encodes to just the EOS token, and
    text longer than a sequence is split. Rows with a null or duplicate ``doc_id`` are packed
    normally, and empty input produces no sequences. At most one sequence per group of 8 tasks needs
    more than ``max_padding`` padding. Which documents share a sequence depends on the input
    partitioning.
    """

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch, texts in iter_chunks(batches, limit=ENCODING_CHUNK_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenizer.encode(texts, eos_id)
            ):
                yield _Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _windows_to_columns(
            _pack_best_fit(tokenize_documents(batches), config, config.open_windows), 0
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        merged = (_merge(group, config) for group in rebatch_by_key(batches, "group"))
        return _windows_to_columns(
            (window for windows in merged for window in windows), _MERGE_PASS_BIT
        )

    packed = map_partitions(
        docs.select("doc_id", "text"), pack_partition, _SEQUENCE_SCHEMA
    )
    packed = materialize_and_free_shuffle(packed, "sequences", compression="zstd")
    is_filled = F.col("n_tokens") >= config.capacity - config.max_padding
    merge_group = F.floor(F.shiftright("sequence_id", _TASK_SHIFT) / _MERGE_FAN_IN)
    underfilled = (
        packed.where(~is_filled).withColumn("group", merge_group).repartition("group")
    )
    underfilled = underfilled.sortWithinPartitions("sequence_id")
    return packed.where(is_filled).union(
        map_partitions(underfilled, merge_partition, _SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of ``ids`` and their checksum, ``ids_crc32``."""
    piece_ids = F.substring("ids", 4 * F.col("offset") + 1, 4 * F.col("length"))
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def _pack_best_fit(
    pieces: Iterable[_Piece], config: PackingConfig, max_open: int
) -> Iterator[_Window]:
    """Pack pieces by best fit, yielding windows as they close and flushing the rest at the end."""
    by_free_space = attrgetter("free")
    windows: list[_Window] = []
    for doc_id, start, doc_tokens, ids in pieces:
        while len(ids):
            best_fit_index = bisect_left(windows, len(ids), key=by_free_space)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(ids) >= config.capacity or len(windows) < max_open:
                window = _Window(config.capacity)
            elif windows[0].free <= config.max_padding:
                yield windows.pop(0)
                continue
            else:
                window = windows.pop(0)

            # Copy the slice so an open window does not keep a whole input chunk in memory.
            piece_ids = ids[: window.free].copy()
            ids = ids[window.free :]
            window.pieces.append(_Piece(doc_id, start, doc_tokens, piece_ids))
            window.free -= len(piece_ids)
            start += len(piece_ids)
            if window.free:
                insort(windows, window, key=by_free_space)
            else:
                yield window
    yield from windows


def _merge(underfilled: pa.RecordBatch, config: PackingConfig) -> Iterator[_Window]:
    """Repack underfilled sequences by best-fit decreasing, then pack the remainder sequentially."""
    sequences = zip(
        underfilled["pieces"].to_pylist(), Ragged.from_arrow(underfilled["ids"], "<u4")
    )
    pieces = [
        _Piece(
            p["doc_id"], p["start"], p["doc_tokens"], ids[p["offset"] :][: p["length"]]
        )
        for piece_metadata, ids in sequences
        for p in piece_metadata
    ]
    pieces.sort(key=lambda piece: -len(piece.ids))
    remaining_pieces: list[_Piece] = []
    for window in _pack_best_fit(pieces, config, len(underfilled)):
        if window.free <= config.max_padding:
            yield window
        else:
            remaining_pieces += window.pieces
    yield from _pack_best_fit(remaining_pieces, config, 1)


def _windows_to_columns(windows: Iterator[_Window], pass_bit: int) -> Iterator[Columns]:
    sequence_ids = count(pass_bit | TaskContext.get().partitionId() << _TASK_SHIFT)
    while batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
        token_arrays = [
            np.concatenate([piece.ids for piece in window.pieces]) for window in batch
        ]
        ids = Ragged.of_rows(token_arrays, "<u4")
        yield {
            "sequence_id": list(islice(sequence_ids, len(batch))),
            "n_tokens": ids.lengths,
            "ids": ids.to_arrow(),
            "pieces": [list(_iter_piece_metadata(window)) for window in batch],
        }


def _iter_piece_metadata(
    window: _Window,
) -> Iterator[tuple[int | None, int, int, int, int]]:
    offset = 0
    for piece in window.pieces:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)
