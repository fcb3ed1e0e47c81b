"""Ragged arrays: variable-length rows in one flat array, for vectorised text processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def slices_by_weight(weights: ArrayLike, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each weighing under ``limit`` excluding its last row."""
    offsets = lengths_to_offsets(weights)
    bounds = [*find_run_starts(offsets[:-1] // limit).tolist(), len(offsets) - 1]
    return (slice(start, end) for start, end in pairwise(bounds))


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, covering all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Ragged:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> Ragged:
        """Build a ragged array by concatenating one array per row."""
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]), list(map(len, rows))
        )

    @classmethod
    def from_arrow(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """View an Arrow string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary column holding each row's raw bytes."""
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        column = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )
        return column.cast(pa.binary())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def rows(self, row_slice: slice) -> Ragged:
        """Return a view of consecutive rows."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Ragged:
        """Return a copy of the rows at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def keep(self, mask: np.ndarray) -> Ragged:
        """Filter values with a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sums(self, data: np.ndarray, dtype: DTypeLike = None) -> np.ndarray:
        """Sum ``data``, which has one entry per value, within each row. Empty rows sum to 0."""
        nonempty_rows = np.flatnonzero(self.lengths)
        nonempty_sums = np.add.reduceat(data, self.offsets[nonempty_rows], dtype=dtype)
        totals = np.zeros((len(self), *data.shape[1:]), nonempty_sums.dtype)
        totals[nonempty_rows] = nonempty_sums
        return totals
