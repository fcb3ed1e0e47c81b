"""A conditional random field on trees, with exact inference by sum-product message passing.

Every node has a binary state. Its features give a unary log potential for state 1, and a table of
pairwise log potentials couples it to its parent's state. Inference runs an upward pass from the
leaves, then a downward pass from the root. Each depth level is vectorised across all trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ordermill.llm.core.numerics import sigmoid
from ordermill.llm.core.ragged import Ragged, find_run_starts

FEATURE_BUCKETS = 1 << 16

_LEARNING_RATE = 0.3


class Forest(NamedTuple):
    """Trees as flat arrays with one entry per node. A root has depth 0 and is its own parent."""

    parents: np.ndarray
    depths: np.ndarray
    is_leaf: np.ndarray
    features: Ragged


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one weight per feature bucket and a table of pairwise log potentials.

    The table is indexed as ``coupling[child is a leaf, parent state, child state]``.
    """

    weights: np.ndarray
    coupling: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[Forest, np.ndarray]], epochs: int
    ) -> TreeModel:
        """Maximise the likelihood of each forest's labelled states using AdaGrad."""
        model = cls(np.zeros(FEATURE_BUCKETS), np.zeros((2, 2, 2)))
        parameters = model.weights, model.coupling
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for forest, states in [*batches] * epochs:
            gradients = model.gradient(forest, states)
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of state 1, given the features of its whole tree."""
        return self._beliefs(forest)[0]

    def gradient(
        self, forest: Forest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to ``weights`` and ``coupling``.

        Each gradient is the observed counts minus the expected counts.
        """
        marginals, conditionals = self._beliefs(forest)
        residuals = np.repeat(states - marginals, forest.features.lengths)
        weights_gradient = np.bincount(
            forest.features.values, residuals, FEATURE_BUCKETS
        )

        children = np.flatnonzero(forest.depths)
        parents = forest.parents[children]
        is_leaf = forest.is_leaf[children]
        expected = _to_class_probabilities(marginals[parents])[
            :, :, None
        ] * _to_class_probabilities(conditionals[children])
        coupling_gradient = np.zeros_like(self.coupling)
        np.add.at(coupling_gradient, (is_leaf, states[parents], states[children]), 1)
        np.subtract.at(coupling_gradient, is_leaf, expected)
        return weights_gradient, coupling_gradient

    def _beliefs(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities of state 1, marginal and conditional on each parent state."""
        by_depth = np.argsort(forest.depths, kind="stable")
        levels = np.split(by_depth, find_run_starts(forest.depths[by_depth])[1:])[1:]
        coupling = self.coupling[forest.is_leaf]

        # Each node's log odds given its subtree, final once its children's messages are added.
        log_odds = forest.features.sums(self.weights[forest.features.values])
        for level in reversed(levels):
            state0_scores = coupling[level, :, 0]
            state1_scores = coupling[level, :, 1] + log_odds[level, None]
            messages = np.logaddexp(state0_scores, state1_scores)
            np.add.at(log_odds, forest.parents[level], messages[:, 1] - messages[:, 0])

        conditionals = sigmoid(
            log_odds[:, None] + coupling[:, :, 1] - coupling[:, :, 0]
        )
        marginals = sigmoid(log_odds)
        for level in levels:
            parent_probabilities = _to_class_probabilities(
                marginals[forest.parents[level]]
            )
            marginals[level] = (parent_probabilities * conditionals[level]).sum(axis=1)
        return marginals, conditionals


def _to_class_probabilities(probability: np.ndarray) -> np.ndarray:
    return np.stack([1 - probability, probability], axis=-1)
