"""DartMinHash signatures of weighted sets, many sets at once.

Every element owns the same darts in every set: they fall on a plane of weight and rank, one per unit
of area on average. A set catches the darts below its elements' weights. Each dart belongs to one
coordinate of the signature, and the caught dart of lowest rank gives the coordinate its value. Two
sets agree in a coordinate with the probability of their weighted Jaccard similarity. Darts are
thrown only up to the rank where all coordinates are expected to be filled, so the work for a set
follows its size plus the length of the signature, not their product.
"""

from __future__ import annotations

import numpy as np

EMPTY = np.uint64(2**64 - 1)
POISSON = np.cumsum([0.36787944117144233 / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880, 3628800)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser with two multiplications)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts [2, 1]: the owners [0, 0, 1] and the running numbers [0, 1, 0]."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _throw(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, reach: np.ndarray, length: int,
           best: np.ndarray) -> None:
    """Lower ``best`` (a row per set) to the ranks of all darts caught below ``reach`` of their set."""
    low, width = 0.0, 1.0
    with np.errstate(over="ignore"):
        while len(sets):
            # The weights from low to low + width, cut along the rank into regions of area 1.
            owner, cell = _repeated(np.ceil(reach[sets] * width).astype(np.int64))
            region = mixed(elements[owner] + mixed(cell.astype(np.uint64) + np.uint64(int(low) << 40)))
            darts = np.searchsorted(POISSON, (region >> np.uint64(11)) * 2.0**-53, side="right")
            at, number = _repeated(darts)
            dart = mixed(region[at] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            owner = owner[at]
            rank = (cell[at] + (dart >> np.uint64(32)) * 2.0**-32) / width
            caught = rank < reach[sets[owner]]
            if width > 1 or (weights < 1).any() or low:
                caught &= low + (mixed(dart) >> np.uint64(11)) * (2.0**-53 * width) < weights[owner]
            dart, owner, rank = dart[caught], owner[caught], rank[caught]
            slot = sets[owner] * length + ((dart >> np.uint64(8)) % np.uint64(length)).astype(np.int64)
            np.minimum.at(best, slot, ((rank * 2.0**36).astype(np.uint64) << np.uint64(8)) | (dart & np.uint64(255)))
            low, width = low + width, max(1.0, low + width)
            more = weights > low
            sets, elements, weights = sets[more], elements[more], weights[more]


def signatures(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, count: int, length: int) -> np.ndarray:
    """``count`` x ``length`` bytes. ``sets`` numbers the set of each element, ascending; the elements
    are 64-bit hashes with weights above 0. An element that comes twice counts with its larger
    weight. Sets without elements get zeros."""
    best = np.full(count * length, EMPTY)
    total = np.bincount(sets, weights, count)
    reach = length * (np.log(length) + 2) / np.maximum(total, 1e-300)
    while len(sets):
        _throw(sets, elements, weights, reach, length, best)
        open_sets = (best.reshape(count, length) == EMPTY).any(axis=1)
        left = open_sets[sets]
        if not left.any():
            break
        # Some coordinates saw no dart: go on with the distinct elements of those sets, and further up.
        order = np.lexsort((-weights[left], elements[left], sets[left]))
        sets, elements, weights = sets[left][order], elements[left][order], weights[left][order]
        first = np.append(True, (np.diff(sets) != 0) | (elements[1:] != elements[:-1]))
        sets, elements, weights = sets[first], elements[first], weights[first]
        distinct = np.bincount(sets, weights, count)
        reach = np.maximum(2 * reach, length * (np.log(length) + 2) / np.maximum(distinct, 1e-300))
    best[best == EMPTY] = 0
    return (best & np.uint64(255)).astype(np.uint8).reshape(count, length)
