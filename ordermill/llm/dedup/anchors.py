"""Anchors (minimizers) for grouping identical text windows without emitting every window.

A window's anchor is the minimum hash of its fixed-length substrings (Roberts et al.,
"Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on the
window's content, so identical windows always share an anchor, and adjacent windows usually do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordermill.llm.core.hashing import GOLDEN_RATIO_64, sliding_uint64
from ordermill.llm.core.ragged import Ragged, concat_ranges, find_run_starts

_BLOCK_WINDOWS = 1 << 19
_MAX_RUN_WINDOWS = 1 << 10


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor.

    ``position`` is the offset of the run's first window in the flat array of all texts. A run can
    contain duplicate windows only if its anchor occurs more than once in it, flagged by ``recurs``.
    """

    row: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def iter_anchor_runs(
    texts: Ragged, window_size: int, slack: int
) -> Iterator[AnchorRuns]:
    """Yield anchor runs that cover every ``window_size``-byte window of each text exactly once.

    Anchors are computed from substrings of ``window_size - slack`` bytes. A run averages about
    ``slack / 2 + 1`` windows. When ``slack`` is 0, the anchor is a hash of the whole window.
    """
    for block_start in range(0, len(texts.values) - window_size + 1, _BLOCK_WINDOWS):
        block = texts.values[
            block_start : block_start + _BLOCK_WINDOWS + window_size - 1
        ]
        hashes = _hash_substrings(block, window_size - slack)
        anchors = _sliding_minimum(hashes, slack + 1)

        text_bounds = (
            np.concatenate([texts.offsets, texts.offsets - window_size + 1])
            - block_start
        )
        bounds = np.union1d(find_run_starts(anchors), text_bounds.clip(0, len(anchors)))
        rows = np.searchsorted(texts.offsets, block_start + bounds[:-1], "right") - 1
        within_text = block_start + bounds[:-1] + window_size <= texts.offsets[rows + 1]

        chunk_counts = within_text * -(-np.diff(bounds) // _MAX_RUN_WINDOWS)
        run_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        starts = bounds[run_ids] + _MAX_RUN_WINDOWS * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(starts + _MAX_RUN_WINDOWS, bounds[run_ids + 1])

        # An anchor recurs if it is unchanged after the minimum-hash substring leaves the window.
        min_exits = np.flatnonzero(hashes[: len(anchors) - 1] == anchors[:-1])
        recurrences = min_exits[anchors[min_exits + 1] == anchors[min_exits]]
        recurs = np.searchsorted(recurrences, ends - 1) > np.searchsorted(
            recurrences, starts
        )
        yield AnchorRuns(
            rows[run_ids],
            block_start + starts,
            ends - starts,
            anchors[starts].view(np.int64),
            recurs,
        )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    prefix_len = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - prefix_len + 1] << np.uint64(
        64 - 8 * prefix_len
    )
    for step in _doubling_steps(prefix_len, length):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
    return _mix_hashes(hashes)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes >> 29
    mixed ^= hashes
    mixed *= GOLDEN_RATIO_64
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(1, width):
        values = np.minimum(values[:-step], values[step:])
    return values
