"""SuperMinHash signatures and LSH band hashes.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
Each element generates a candidate value ``rank + fraction`` for every slot, where the ranks are a
random permutation of the slots, and each slot keeps its minimum. Because an element's candidates
are negatively correlated, the fraction of matching slots estimates Jaccard similarity with as
little as half the variance of plain MinHash.
"""

from __future__ import annotations

import numpy as np

from ordermill.llm.core.hashing import mix64
from ordermill.llm.core.ragged import Ragged

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def draw_slot_candidates(
    elements: np.ndarray, rank: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's candidate value at ``rank`` and swap index in ``[rank, n_slots)``."""
    random_bits = mix64(elements, rank)
    candidates = random_bits & ((1 << _FRACTION_BITS) - 1) | rank << _FRACTION_BITS
    offsets = (random_bits >> _FRACTION_BITS) * (n_slots - rank) >> (
        64 - _FRACTION_BITS
    )
    return candidates, rank + offsets.view(np.int64)


def compute_signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` slots for each set of 64-bit hashes.

    All elements advance their Fisher-Yates shuffles in lockstep. A set stops once all its slots are
    filled, since higher-rank candidates cannot be smaller. A large set needs only one step.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners()

    candidates, swap_indices = draw_slot_candidates(elements, 0, n_slots)
    np.minimum.at(signatures.ravel(), set_indices * n_slots + swap_indices, candidates)
    is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
    elements = elements[is_active]
    set_indices = set_indices[is_active]
    swap_indices = swap_indices[is_active]

    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
    )
    offsets = np.arange(len(elements)) * n_slots
    permutations[offsets + swap_indices] = 0
    for rank in range(1, n_slots):
        if not len(elements):
            break
        candidates, swap_indices = draw_slot_candidates(elements, rank, n_slots)
        np.minimum.at(
            signatures.ravel(),
            set_indices * n_slots + permutations[offsets + swap_indices],
            candidates,
        )
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        offsets = offsets[is_active]
    return signatures


def hash_bands(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each signature in bands of ``band_rows`` slots. Different bands never match."""
    n_signatures, n_slots = signatures.shape
    slot_hashes = mix64(
        signatures ^ mix64(np.arange(n_slots, dtype=np.uint64), band_rows)
    )
    return slot_hashes.reshape(n_signatures, n_slots // band_rows, band_rows).sum(
        axis=2
    )
