"""Read and write a tokenized corpus as compact binary files.

Token IDs are mapped to their corpus frequency rank, so the most common tokens fit in one byte, and
the ranks are encoded with ``stream_vbyte``. All integers are little-endian. Folder layout:

``shard-<first token offset>.svb``
    A header (``_HEADER``), one index entry per document (``_INDEX_ENTRY_DTYPE``), the control bytes
    of all documents in the shard, then their data bytes. File names sort in corpus order.
``ranks.u32``
    The rank-to-ID lookup table. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import math
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import files
from ordermill.llm.core.documents import compute_range_bounds, keyed
from ordermill.llm.core.ragged import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    slices_by_weight,
)
from ordermill.llm.core.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    get_shuffle_partitions,
    materialize_and_free_shuffle,
    to_numpy,
    rebatch_by_key,
)
from ordermill.llm.tokens import stream_vbyte
from ordermill.llm.tokens.tokenizer import ENCODING_CHUNK_BYTES, Tokenizer
from ordermill.workspace import release

_MAGIC = b"SVB1"
# Header fields: magic bytes, document count, and total token count of all preceding shards.
_HEADER = struct.Struct("<4sIQ")
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)
_RANKS_FILE = "ranks.u32"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    eos_id: int,
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens in ascending ``doc_id`` order.

    Null or empty text encodes to just the EOS token. Null document IDs sort last, and rows with
    duplicate IDs are all written. Empty input produces a folder with no shards. Documents never
    span shards: a shard holds up to ``shard_tokens`` tokens, plus the rest of its last document.

    ``folder`` must be new or empty, and on a file system accessible to both Spark and PyArrow.
    Writes are idempotent: a retried task rewrites the same files, so executor loss is safe.
    """
    spark = docs.sparkSession
    if files.find(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    [folder] = files.find(spark, files.create_folder(spark, folder))
    vocab_size = max(tokenizer.size, eos_id + 1)

    tokens = _tokenise(docs, tokenizer, eos_id, vocab_size)
    token_counts = _count_ids(tokens, vocab_size)
    rank_to_id = np.argsort(-token_counts, kind="stable")
    n_partitions = min(
        math.ceil(token_counts.sum() / shard_tokens), get_shuffle_partitions(spark)
    )
    range_bounds = compute_range_bounds(tokens, n_partitions)
    range_offsets = _compute_range_offsets(tokens, range_bounds)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for shard in _split_into_shards(batches, range_offsets, shard_tokens):
            yield {"name": [_write_shard(shard, folder)]}

    sorted_docs = (
        _compress(tokens, np.argsort(rank_to_id).astype(np.uint32), range_bounds)
        .repartitionById(len(range_bounds) + 1, "part")
        .sortWithinPartitions("key")
    )
    map_partitions(sorted_docs, write_partition, "name string").write.format(
        "noop"
    ).mode("append").save()
    files.write_bytes(
        spark, f"{folder}/{_RANKS_FILE}", rank_to_id.astype("<u4").tobytes()
    )
    release(tokens)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of
    little-endian uint32 token IDs. An incomplete folder or a corrupt shard raises an error.
    """
    if not files.exists(spark, f"{folder}/{_RANKS_FILE}"):
        raise FileNotFoundError(f"{folder} holds no finished token files")
    rank_to_id = np.frombuffer(
        files.read_bytes(spark, f"{folder}/{_RANKS_FILE}"), "<u4"
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for content in Ragged.from_arrow(batch["content"]):
                yield from _read_shard(content, rank_to_id)

    shards = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.svb")
        .select("content")
    )
    return map_partitions(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenise(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, vocab_size: int
) -> DataFrame:
    """Tokenize the documents and materialize the token IDs in the smallest dtype that fits.

    The result is read twice: once to count the IDs and once to compress them.
    """

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch, texts in iter_chunks(batches, limit=ENCODING_CHUNK_BYTES):
            ids = tokenizer.encode(texts, eos_id)
            downcast_ids = ids.with_values(
                ids.values.astype(np.min_scalar_type(vocab_size))
            )
            yield {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_tokens": ids.lengths,
                "ids": downcast_ids.to_arrow(),
            }

    texts = keyed(docs).select("key", "row.doc_id", "row.text")
    tokens = map_partitions(
        texts, tokenize_partition, "key long, doc_id long, n_tokens long, ids binary"
    )
    return materialize_and_free_shuffle(tokens, "tokens", compression="zstd")


def _count_ids(tokens: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(vocab_size, np.int64)
        for _, ids in iter_chunks(batches, "ids", ENCODING_CHUNK_BYTES):
            totals += np.bincount(
                ids.values.view(np.min_scalar_type(vocab_size)), minlength=vocab_size
            )
        yield {"slot": np.flatnonzero(totals), "total": totals[totals > 0]}

    return _sum_partial_totals(
        map_partitions(tokens.select("ids"), count_partition, "slot long, total long"),
        vocab_size,
    )


def _compute_range_offsets(tokens: DataFrame, range_bounds: np.ndarray) -> np.ndarray:
    """Return the starting token offset of each key range."""

    def assign_ranges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "slot": np.searchsorted(range_bounds, batch["key"], "right"),
                "total": batch["n_tokens"],
            }

    doc_lengths = map_partitions(
        tokens.select("key", "n_tokens"), assign_ranges, "slot long, total long"
    )
    return lengths_to_offsets(_sum_partial_totals(doc_lengths, len(range_bounds) + 1))


def _sum_partial_totals(partial_totals: DataFrame, n_slots: int) -> np.ndarray:
    summed = partial_totals.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(n_slots, np.int64)
    np.put(totals, *to_numpy(summed, "slot", "total"))
    return totals


def _compress(
    tokens: DataFrame, id_to_rank: np.ndarray, range_bounds: np.ndarray
) -> DataFrame:
    """Compress the documents before sorting to reduce shuffle size, and assign range partitions."""

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        for batch, _ in iter_chunks(batches, "ids"):
            ids = Ragged.from_arrow(batch["ids"], np.min_scalar_type(len(id_to_rank)))
            control, data = stream_vbyte.encode(
                ids.with_values(id_to_rank.take(ids.values))
            )
            yield {name: batch[name] for name in ("key", "doc_id", "n_tokens")} | {
                "part": np.searchsorted(range_bounds, batch["key"], "right"),
                "control": control.to_arrow(),
                "data": data.to_arrow(),
            }

    schema = (
        "key long, doc_id long, n_tokens long, part int, control binary, data binary"
    )
    return map_partitions(tokens, compress_partition, schema)


def _split_into_shards(
    batches: Batches, range_offsets: np.ndarray, shard_tokens: int
) -> Batches:
    """Split the sorted documents of one key range into shards and add their ``start`` offsets."""

    def with_shard_columns() -> Batches:
        tokens_seen = 0
        for batch in batches:
            local_offsets = tokens_seen + lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            tokens_seen = local_offsets[-1]
            global_offsets = (
                range_offsets[batch["part"].to_numpy()] + local_offsets[:-1]
            )
            batch = batch.append_column("start", pa.array(global_offsets))
            yield batch.append_column(
                "shard", pa.array(local_offsets[:-1] // shard_tokens)
            )

    for batch in rebatch_by_key(with_shard_columns(), "shard"):
        for start, stop in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            yield batch[start:stop]


def _write_shard(shard: pa.RecordBatch, folder: str) -> str:
    control = Ragged.from_arrow(shard["control"])
    data = Ragged.from_arrow(shard["data"])
    index = np.empty(len(shard), _INDEX_ENTRY_DTYPE)
    index["doc_id"] = shard["doc_id"].fill_null(0)
    index["no_id"] = shard["doc_id"].is_null()
    index["n_tokens"] = shard["n_tokens"]
    index["data_bytes"] = data.lengths
    shard_offset = shard["start"][0].as_py()

    file_name = f"shard-{shard_offset:018d}.svb"
    fs, path = FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))
    join_path = partial(posixpath.join, path)
    temp_path = join_path(f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(_HEADER.pack(_MAGIC, len(shard), shard_offset) + index.tobytes())
        stream.write(control.values)
        stream.write(data.values)
    fs.move(temp_path, join_path(file_name))
    return file_name


def _read_shard(content: np.ndarray, rank_to_id: np.ndarray) -> Iterator[Columns]:
    magic, n_documents, shard_offset = _HEADER.unpack_from(content)
    if magic != _MAGIC:
        raise ValueError("not a token shard")
    index = np.frombuffer(content, _INDEX_ENTRY_DTYPE, n_documents, _HEADER.size)
    doc_lengths = index["n_tokens"].astype(np.int64)
    token_offsets = shard_offset + lengths_to_offsets(doc_lengths)
    control_offsets = (
        _HEADER.size
        + index.nbytes
        + lengths_to_offsets(stream_vbyte.control_lengths(doc_lengths))
    )
    data_offsets = control_offsets[-1] + lengths_to_offsets(index["data_bytes"])
    if data_offsets[-1] != len(content):
        raise ValueError(f"the shard at token {shard_offset} has the wrong size")

    for chunk in slices_by_weight(doc_lengths, CHUNK_BYTES):
        ranks = stream_vbyte.decode(
            content[control_offsets[chunk.start] : control_offsets[chunk.stop]],
            content[data_offsets[chunk.start] : data_offsets[chunk.stop]],
            doc_lengths[chunk],
        )
        entries = index[chunk]
        yield {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy()),
            "start": token_offsets[chunk],
            "n_tokens": doc_lengths[chunk],
            "ids": ranks.with_values(rank_to_id.take(ranks.values)).to_arrow(),
        }
