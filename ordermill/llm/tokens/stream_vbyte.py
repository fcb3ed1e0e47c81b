"""Byte-aligned variable-length encoding of 32-bit integers, with lengths in a separate stream.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018). Integers
are encoded in groups of four. Each control byte holds four 2-bit length codes (byte count minus
one), least significant bits first. The data stream holds each integer's low bytes, little-endian.
"""

from __future__ import annotations

import numpy as np

from ordermill.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges

_LENGTH_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
# Lookup tables by control byte: which of a group's 16 bytes are in the data stream, and how many.
_DATA_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)
_DATA_BYTE_COUNTS = _DATA_BYTE_MASKS.sum(axis=1)


def control_lengths(row_lengths: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each row of ``row_lengths`` integers."""
    return (row_lengths + 3) // 4


def encode(rows: Ragged) -> tuple[Ragged, Ragged]:
    """Encode each row into control bytes and data bytes.

    The last group of each row is zero-padded, so rows can be reordered without being decoded.
    """
    pad_positions = np.repeat(rows.offsets[1:], -rows.lengths % 4)
    values = np.insert(rows.values, pad_positions, 0).astype("<u4", copy=False)
    codes = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    control = Ragged.of_lengths(packed, control_lengths(rows.lengths))
    data = values.view(np.uint8).compress(_DATA_BYTE_MASKS.take(packed, axis=0).ravel())
    return control, Ragged.of_lengths(
        data, control.sums(_DATA_BYTE_COUNTS.take(packed))
    )


def decode(control: np.ndarray, data: np.ndarray, row_lengths: np.ndarray) -> Ragged:
    """Decode consecutive rows of ``row_lengths`` integers from the control and data streams."""
    buffer = np.zeros(16 * len(control), np.uint8)
    buffer[np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))] = data
    row_ends = 4 * lengths_to_offsets(control_lengths(row_lengths))[:-1] + row_lengths
    return Ragged.of_lengths(
        np.delete(buffer.view("<u4"), concat_ranges(row_ends, -row_lengths % 4)),
        row_lengths,
    )
