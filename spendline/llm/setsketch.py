"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).

Each register stores the minimum of one exponentially distributed hash over a set, quantized to a power of ``BASE``
and clipped to a byte. The sketch of a union is the element-wise maximum of the input sketches, and the probability
that two sets have an equal register is at least their Jaccard similarity.
"""

from functools import cache

import numpy as np

from spendline.llm.words import splitmix64

# With this base and rate, one byte covers cardinalities from one to hundreds of millions.
BASE = 1.1
RATE = 20.0
_MAX_LEVEL = 255

_CHUNK_SIZE = 512
_SIMILARITY_STEPS = 64


@cache
def _multipliers(registers: int) -> np.ndarray:
    return splitmix64(np.arange(1, registers + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def build_sketch(hashes: np.ndarray, registers: int) -> np.ndarray:
    """Build a sketch from a set of uniform 64-bit hashes. An empty set yields all-zero registers."""
    multipliers = _multipliers(registers)
    seeds = hashes.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(registers, 2**32 - 1, np.uint32)
    for start in range(0, len(seeds), _CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (seeds[start : start + _CHUNK_SIZE, None] * multipliers).min(axis=0),
            out=min_hashes,
        )
    exponential = -np.log1p(min_hashes * -(2.0**-32)) / RATE
    return np.clip(1 - np.log(exponential) / np.log(BASE), 0, _MAX_LEVEL).astype(
        np.uint8
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that one set's register is greater, given the fraction of the union unique to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)


def joint_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of non-empty sets by maximum likelihood, given one sketch per row.

    The counts of greater, smaller and equal registers are multinomial, with probabilities determined by the similarity
    and the two cardinalities. Using all three counts is more precise than counting equal registers alone.
    """
    n_greater = (left > right).sum(axis=1)[:, None]
    n_less = (left < right).sum(axis=1)[:, None]
    n_equal = left.shape[1] - n_greater - n_less
    u = (left_sizes / (left_sizes + right_sizes))[:, None]
    v = 1 - u
    grid = (
        np.minimum(u / v, v / u)
        * (np.arange(_SIMILARITY_STEPS) + 0.5)
        / _SIMILARITY_STEPS
    )
    p_greater = _exceedance_probability(u - v * grid)
    p_less = _exceedance_probability(v - u * grid)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + n_equal * np.log1p(-p_greater - p_less)
    )
    return grid[np.arange(len(grid)), log_likelihood.argmax(axis=1)]
