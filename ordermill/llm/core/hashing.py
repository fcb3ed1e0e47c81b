"""Vectorised 64-bit hashing of bytes, words and word shingles.

The hashes are deterministic across processes and machines. They are compared in place of the
original strings, so two distinct words or shingles collide with a probability of about 2^-64.
"""

from __future__ import annotations

import string

import numpy as np

from ordermill.llm.core.ragged import Ragged, concat_ranges, find_run_starts

# SplitMix64 constants: the increment and the finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
SPACE = ord(" ")


def make_translation_table(separators: str, lower_case: bool = True) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def translate(texts: Ragged, table: bytes) -> Ragged:
    """Replace every byte with its entry in ``table``."""
    return texts.with_values(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer. Different seeds give independent results."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % (1 << 64))
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices below ``2 ** bits`` using multiplicative hashing."""
    indices = hashes * GOLDEN_RATIO_64
    indices >>= 64 - bits
    return indices.view(np.int64)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: Ragged, table: bytes = WHITESPACE_TABLE) -> Ragged:
    """Translate each text with ``table``, split it on spaces and hash each word."""
    data = translate(texts, table).values
    in_word = data != SPACE
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return Ragged(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, texts.offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks. Most words fit in a single block."""
    blocks = sliding_uint64(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = Ragged.of_lengths(
        8 * concat_ranges(np.ones_like(long_spans), tail_counts), tail_counts
    )
    num_bytes = np.minimum(
        np.repeat(lengths[long_spans], tail_counts) - tail_offsets.values, 8
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_spans], tail_counts) + tail_offsets.values]
        & _LOW_BYTE_MASKS[num_bytes]
    )
    hashes[long_spans] += tail_offsets.sums(
        mix64(mix64(tail_blocks) + tail_offsets.values.view(np.uint64))
    )
    return mix64(hashes)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive words, in text order.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    word_counts = words.lengths
    # Zero-pad each text so that shingles never cross into the next one.
    padded = Ragged.of_lengths(
        np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0),
        word_counts + width - 1,
    )
    hashes = padded.values.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += padded.values[step:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return Ragged.of_lengths(
        mix64(hashes[concat_ranges(padded.starts, shingle_counts)]), shingle_counts
    )


def distinct(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = rows.with_values(rows.values.copy())
    for row in sorted_rows:
        row.sort()
    is_first = np.zeros(len(sorted_rows.values) + 1, dtype=bool)
    is_first[find_run_starts(sorted_rows.values)] = True
    is_first[sorted_rows.offsets] = True
    return sorted_rows.keep(is_first[:-1])
