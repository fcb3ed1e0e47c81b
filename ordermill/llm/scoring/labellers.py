"""Heuristic labelling functions that vote on text quality. None is reliable on its own."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from ordermill.llm.core.hashing import (
    SPACE,
    distinct,
    hash_shingles,
    translate,
    hash_words,
)
from ordermill.llm.core.ragged import Ragged

GOOD, ABSTAIN, BAD = 1, 0, -1

# ASCII character classes, keyed by a representative character. Other bytes count as lowercase.
_CHARACTER_CLASSES = {
    " ": string.whitespace,
    "A": string.ascii_uppercase,
    "0": string.digits,
    ".": ".?!",
    ",": ",;:'\"()-",
    "#": "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_TO_CLASS = bytes(
    ord(
        next(
            (
                name
                for name, members in _CHARACTER_CLASSES.items()
                if chr(byte) in members
            ),
            "a",
        )
    )
    for byte in range(256)
)


class LabellingFunction(NamedTuple):
    """A threshold rule on one text metric.

    Votes good at or beyond ``good`` and bad at or beyond ``bad``. Abstains between the two
    thresholds, and on texts with fewer than ``min_words`` words.
    """

    measure: str
    good: float
    bad: float
    min_words: int = 1


LABELLING_FUNCTIONS = (
    LabellingFunction("letters", good=0.9, bad=0.85, min_words=3),
    LabellingFunction("symbols", good=0.02, bad=0.06),
    LabellingFunction("capitals", good=0.2, bad=0.5, min_words=2),
    LabellingFunction("stacked_marks", good=0.05, bad=0.3),
    LabellingFunction("plain_words", good=0.65, bad=0.55, min_words=12),
    LabellingFunction("short_words", good=0.15, bad=0.05, min_words=12),
    LabellingFunction("sentences", good=0.03, bad=0.015, min_words=40),
    LabellingFunction("distinct_words", good=0.35, bad=0.2, min_words=5),
    LabellingFunction("distinct_phrases", good=0.8, bad=0.5, min_words=5),
    LabellingFunction("echoes", good=0.1, bad=0.3, min_words=5),
)


def to_character_classes(texts: Ragged) -> Ragged:
    """Replace each byte with the representative character of its class."""
    return translate(texts, _BYTE_TO_CLASS)


def apply_labelling_functions(texts: Ragged) -> np.ndarray:
    """Return the vote matrix: one row per text, one column per entry of ``LABELLING_FUNCTIONS``."""
    words = hash_words(texts)
    metrics = _compute_text_metrics(texts, words)
    votes = np.zeros((len(texts), len(LABELLING_FUNCTIONS)), np.int8)
    for column, (metric, good, bad, min_words) in zip(votes.T, LABELLING_FUNCTIONS):
        scaled_metric = (metrics[metric] - bad) / (good - bad)
        conditions = [words.lengths < min_words, scaled_metric >= 1, scaled_metric <= 0]
        column[:] = np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)
    return votes


def _compute_text_metrics(texts: Ragged, words: Ragged) -> dict[str, np.ndarray]:
    # Pad each text with spaces so patterns match at its boundaries but never across them.
    boundaries = np.repeat(texts.offsets, 2)[1:-1]
    classes = Ragged.of_lengths(
        np.insert(to_character_classes(texts).values, boundaries, SPACE),
        texts.lengths + 2,
    )
    space, upper, terminator, symbol = (classes.values == ord(name) for name in " A.#")
    letter = upper | (classes.values == ord("a"))
    punctuation = terminator | symbol

    def count_matches(*pattern: np.ndarray) -> np.ndarray:
        matches = pattern[0].copy()
        for offset, mask in enumerate(pattern[1:], 1):
            matches[:-offset] &= mask[offset:]
            matches[-offset:] = False
        return classes.sums(matches, np.int32)

    trigrams = hash_shingles(words, 3)
    n_short_words = sum(
        count_matches(space, *[letter] * length, space) for length in (1, 2, 3)
    )
    n_non_space = np.maximum(count_matches(~space), 1)
    n_words = np.maximum(words.lengths, 1)
    return {
        "letters": count_matches(letter) / n_non_space,
        "symbols": count_matches(symbol) / n_non_space,
        "capitals": count_matches(upper) / n_non_space,
        "stacked_marks": count_matches(punctuation, punctuation) / n_words,
        "plain_words": count_matches(letter, space) / n_words,
        "short_words": n_short_words / n_words,
        "sentences": count_matches(letter, terminator, space, letter) / n_words,
        "distinct_words": distinct(words).lengths / n_words,
        "distinct_phrases": distinct(trigrams).lengths
        / np.maximum(trigrams.lengths, 1),
        "echoes": np.array([np.count_nonzero(row[2:] == row[:-2]) for row in words])
        / n_words,
    }
