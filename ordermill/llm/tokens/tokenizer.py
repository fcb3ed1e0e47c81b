"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ordermill.llm.core.ragged import Ragged

# Larger chunks contain more repeated words, and each distinct word is looked up only once.
ENCODING_CHUNK_BYTES = 1 << 21

_MAX_CACHE_BYTES = 48 << 20

# The byte-level pre-tokenizer regex never splits a word of Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose definition is broadcast, so executors do not need a copy of the file."""

    definition: Broadcast[str]
    size: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | os.PathLike[str]) -> Tokenizer:
        """Load a ``tokenizer.json`` file from the driver's local file system."""
        definition = Path(path).read_text(encoding="utf-8")
        vocab_size = (
            max(tokenizers.Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        return cls(spark.sparkContext.broadcast(definition), vocab_size)

    def encode(self, texts: Ragged, eos_id: int) -> Ragged:
        """Encode each UTF-8 text to token IDs, appending ``eos_id`` but no other special tokens."""
        return _get_encoder(self.definition.value).encode(texts, eos_id)


class _CachingEncoder:
    """An encoder that caches token IDs per distinct word and matches the library's output.

    A byte-level tokenizer splits text with a fixed regex and encodes the parts independently, so
    pre-splitting where that regex is guaranteed to split does not change the IDs. Other tokenizer
    types receive each text unsplit.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_padding()
        self._library.no_truncation()
        added_tokens = self._library.get_added_tokens_decoder().values()
        pre_tokenizer = self._library.pre_tokenizer
        self._added = [token.content.encode() for token in added_tokens]
        self._splits_into_words = (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                _PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens
            )
        )
        self._model = self._library.model
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: Ragged, eos_id: int) -> Ragged:
        word_offsets = self._cuts(texts)
        words = Ragged(texts.values, word_offsets).to_arrow().dictionary_encode()
        eos_entry = pa.array([np.uint32(eos_id).tobytes()])
        encoded = pa.concat_arrays([self._ids_of(words.dictionary), eos_entry])
        text_bounds = np.searchsorted(word_offsets, texts.offsets)
        indices = np.insert(words.indices.to_numpy(), text_bounds[1:], len(encoded) - 1)
        ids = Ragged.from_arrow(encoded, np.uint32).take(indices)
        return Ragged(
            ids.values, ids.offsets[text_bounds + np.arange(len(text_bounds))]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._splits_into_words:
            is_ascii = data < 0x80
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
            is_non_space = is_ascii & (data > ord(" "))
            is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
            is_space = (data == ord(" ")) | (data == ord("\n"))
            is_boundary[1:-1] = (is_non_space[:-1] & is_space[1:]) | (
                is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
            )
            raw_bytes = data.tobytes()
            for token in self._added:
                position = -1
                while (position := raw_bytes.find(token, position + 1)) >= 0:
                    is_boundary[position + 1 : position + len(token)] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct words, encoding and caching any cache misses.

        The cache is two flat arrays, which use far less memory than a dict.
        """
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        new_ids = [
            array("I", self._look_up(word)).tobytes() for word in new_words.to_pylist()
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.binary())])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = words, ids
        pa.default_memory_pool().release_unused()
        return ids

    def _look_up(self, word: bytes) -> list[int]:
        """Encode one word. Plain words go directly to the model, which takes a third of the time."""
        text = word.decode(errors="replace")
        if self._splits_into_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            byte_level_text = word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the worker process's shared encoder, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)
