"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

See Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for
Training Large Scale Neural Network Language Models" (2011). Words of similar frequency are grouped
into classes of ``CLASS_SIZE``, which are grouped recursively into a tree. A word's probability is
the product of one small softmax per ancestor class, so every word has its own output but a
prediction evaluates only a few dozen. Each softmax uses the unigram distribution as its prior, so
with zero weights the model reduces to that distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ordermill.llm.core.hashing import GOLDEN_RATIO_64, buckets
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.scoring.vocabulary import END_TOKEN

# Members per class. A *slot* packs a class index (high bits) and a member index (low bits).
_MEMBER_BITS = 4
CLASS_SIZE = 1 << _MEMBER_BITS
_NO_TARGET = -1

_BATCH_TOKENS = 1 << 12
_MAX_LOGIT = 30.0
# After n updates, a weight row has a learning rate of _STEP / (n + _DAMPING).
_STEP, _DAMPING = 6.0, 80.0


class _SoftmaxBatch(NamedTuple):
    """The token position, target slot (``places``) and weight rows of each softmax in a batch."""

    tokens: np.ndarray
    places: np.ndarray
    rows: np.ndarray

    @property
    def chosen(self) -> np.ndarray:
        """Indices of the targets in a flat array with ``CLASS_SIZE`` outputs per softmax."""
        return np.arange(0, CLASS_SIZE * len(self.places), CLASS_SIZE) + (
            self.places & (CLASS_SIZE - 1)
        )


class FactoredSoftmax:
    """A hierarchical softmax output layer for one vocabulary.

    Parameters are passed in as one flat float32 vector: a row of ``CLASS_SIZE`` weights for each of
    ``2 ** bucket_bits`` buckets, followed by the update count of each row.
    """

    def __init__(self, unigram_probs: np.ndarray, bucket_bits: int) -> None:
        """``unigram_probs`` has one entry per shortlist word, then one for all other words."""
        self._bits = bucket_bits
        members, probs = build_frequency_classes(unigram_probs)
        slots = np.full(len(probs), _NO_TARGET)
        slots[members.ravel()] = np.arange(members.size)
        self._place_of_entry, self._place_of_class = np.split(slots, [-len(members)])
        self._prior = np.float32(probs[members] / probs[-len(members) :, None])

    def untrained(self) -> np.ndarray:
        """Return all-zero initial parameters, under which predictions ignore context."""
        return np.zeros((CLASS_SIZE + 1) << self._bits, np.float32)

    def log10_gains(
        self, parameters: np.ndarray, tokens: Ragged, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return each token's log10 ratio of in-context probability to unigram probability."""
        gains = np.zeros(len(word_ids))
        for batch in self._choices(tokens, word_ids):
            scores, totals = self._odds(parameters, batch)
            ratios = scores.take(batch.chosen) / (
                totals * self._prior.take(batch.places)
            )
            np.add.at(gains, batch.tokens, np.log10(ratios).astype(np.float64))
        return gains

    def learn(
        self, parameters: np.ndarray, tokens: Ragged, word_ids: np.ndarray
    ) -> None:
        """Run in-place gradient ascent on the tokens' log-likelihood, updating only their rows."""
        weights, update_counts = self._parts(parameters)
        for batch in self._choices(tokens, word_ids):
            errors, totals = self._odds(parameters, batch)
            errors.ravel()[batch.chosen] -= totals
            rows = batch.rows.ravel()
            np.add.at(update_counts, rows, np.float32(1))
            step_sizes = np.complex64(
                -_STEP / ((update_counts.take(batch.rows) + _DAMPING) * totals)
            )
            # View the weights as complex numbers to scatter-add two at a time.
            pairs = zip(
                weights.view(np.complex64).T, errors.view(np.complex64).T.copy()
            )
            for weight_pair, error_pair in pairs:
                np.add.at(weight_pair, rows, (step_sizes * error_pair).ravel())

    def _parts(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, update_counts = np.split(parameters, [CLASS_SIZE << self._bits])
        return weights.reshape(-1, CLASS_SIZE), update_counts

    def _choices(self, tokens: Ragged, word_ids: np.ndarray) -> Iterator[_SoftmaxBatch]:
        """For each batch of tokens, yield the softmaxes on their paths from leaf to root."""
        contexts = buckets(_hash_context_features(tokens), self._bits)
        for start in range(0, len(word_ids), _BATCH_TOKENS):
            slots = self._place_of_entry.take(word_ids[start : start + _BATCH_TOKENS])
            positions = np.arange(start, start + len(slots))
            levels = []
            while len(slots):
                levels.append((positions, slots))
                parent_slots = self._place_of_class.take(slots >> _MEMBER_BITS)
                active = np.flatnonzero(parent_slots != _NO_TARGET)
                positions = positions.take(active)
                slots = parent_slots.take(active)
            positions, slots = map(np.concatenate, zip(*levels))
            rows = contexts.take(positions, axis=1)
            rows += slots >> _MEMBER_BITS
            rows &= (1 << self._bits) - 1
            yield _SoftmaxBatch(positions, slots, rows)

    def _odds(
        self, parameters: np.ndarray, batch: _SoftmaxBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' unnormalised probabilities and their sum per softmax."""
        weights, _ = self._parts(parameters)
        logits = weights.take(batch.rows[0], axis=0)
        for rows in batch.rows[1:]:
            logits += weights.take(rows, axis=0)
        scores = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        scores *= self._prior.take(batch.places >> _MEMBER_BITS, axis=0)
        return scores, scores @ np.ones(CLASS_SIZE, np.float32)


def build_frequency_classes(unigram_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``CLASS_SIZE`` members of each class and the probability of every tree node.

    Nodes are numbered consecutively: words, then zero-probability padding for the rarest class,
    then classes, ending with the root. The least probable nodes are merged first, as in Huffman
    coding, which minimises the expected number of softmaxes per token.
    """
    n_classes = max(1, math.ceil((len(unigram_probs) - 1) / (CLASS_SIZE - 1)))
    probs = np.pad(
        unigram_probs, (0, n_classes * (CLASS_SIZE - 1) + 1 - len(unigram_probs))
    )
    pending, members = np.arange(len(probs)), []
    while len(pending) > 1:
        pending = pending[np.argsort(probs[pending], kind="stable")]
        # Nodes no more probable than the next class would be merged before it, so batch them.
        n_mergeable = np.searchsorted(
            probs[pending], probs[pending[:CLASS_SIZE]].sum(), "right"
        )
        merged, pending = np.split(pending, [n_mergeable - n_mergeable % CLASS_SIZE])
        members.append(merged.reshape(-1, CLASS_SIZE))
        pending = np.append(pending, len(probs) + np.arange(len(members[-1])))
        probs = np.append(probs, probs[members[-1]].sum(axis=1))
    return np.concatenate(members), probs


def _hash_context_features(tokens: Ragged) -> np.ndarray:
    """Hash the previous word (bigram), the previous two (trigram) and the word two back (skip)."""
    prev1 = np.roll(tokens.values, 1)
    prev2 = np.where(prev1 == END_TOKEN, END_TOKEN, np.roll(prev1, 1))
    return np.stack([prev1, prev2 * GOLDEN_RATIO_64 + prev1, ~prev2])
