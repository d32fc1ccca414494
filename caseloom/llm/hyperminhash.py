"""HyperMinHash sketches (Yu and Weber, 2017): a minimum hash per bucket, compressed to 16 bits."""

import math

import numpy as np

from caseloom.llm.arrays import HASH_MULTIPLIER, mix64

BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")
_MANTISSA_BITS, _VALUE_BITS = 10, 48
_EMPTY_SENTINEL = np.iinfo(np.uint64).max
# The paper's register collision probability for disjoint sets of equal size, in units of mantissa precision.
_COLLISION_CONSTANT = 0.169919


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Return the registers for a non-empty set: the leading zero count and mantissa of each bucket's minimum hash.

    Small sets would leave buckets empty, so the sketch is densified by rehashing the elements in rounds. Each round
    only fills buckets that all earlier rounds missed. The probability that two sets match in a given bucket then
    equals their Jaccard similarity, regardless of their sizes.
    """
    minima = np.full(BUCKETS, _EMPTY_SENTINEL, np.uint64)
    rounds = np.arange(math.ceil(7 * BUCKETS / len(hashes)), dtype=np.uint64)[:, None]
    while minima.max() == _EMPTY_SENTINEL:
        round_hashes = mix64(hashes + rounds * HASH_MULTIPLIER)
        ranks = rounds << _VALUE_BITS | round_hashes >> 64 - _VALUE_BITS
        np.minimum.at(
            minima, (round_hashes & BUCKETS - 1).view(np.int64).ravel(), ranks.ravel()
        )
        rounds = rounds + len(rounds)
    fraction, exponent = np.frexp(minima & (1 << _VALUE_BITS) - 1 | 1)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    return ((_VALUE_BITS - exponent) << _MANTISSA_BITS | mantissa).astype(
        REGISTER_DTYPE
    )


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to each of the others, correcting for collisions caused by compression."""
    ratio = size / other_sizes
    collision_prob = (
        _COLLISION_CONSTANT * 2.0**-_MANTISSA_BITS * 4 * ratio / (1 + ratio) ** 2
    )
    return ((other_registers == registers).sum(1) / BUCKETS - collision_prob) / (
        1 - collision_prob
    )


def choose_lsh_bands(similarity: float, false_negative_rate: float) -> tuple[int, int]:
    """Return the largest band width, and its band count, that meets ``false_negative_rate`` at this similarity."""
    if similarity >= 1:
        return BUCKETS, 1
    for width in range(BUCKETS, 0, -1):
        if (1 - similarity**width) ** (BUCKETS // width) <= false_negative_rate:
            return width, math.ceil(
                math.log(false_negative_rate) / math.log1p(-(similarity**width))
            )
    raise ValueError(
        f"{BUCKETS} registers cannot find pairs of similarity {similarity} that reliably"
    )


def lowest_estimate(similarity: float, false_negative_rate: float) -> float:
    """Return a threshold that estimates at this similarity fall below with probability at most ``false_negative_rate``."""
    tail_prob = 0.0
    for num_matches in range(BUCKETS + 1):
        tail_prob += (
            math.comb(BUCKETS, num_matches)
            * similarity**num_matches
            * (1 - similarity) ** (BUCKETS - num_matches)
        )
        if tail_prob > false_negative_rate:
            break
    return (num_matches - 1) / BUCKETS
