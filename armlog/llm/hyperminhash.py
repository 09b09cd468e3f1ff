"""HyperMinHash sketches for sets of 64-bit hashes, based on Yu and Weber (2017).

The top bits of a hash determine its bucket. Each bucket has a 16-bit register that encodes its
minimum hash as the number of leading zeros in the remaining bits and the ten bits after the first
set bit. The register of an empty bucket is 0.
"""

import numpy as np

from armlog.llm.ragged import Ragged
from armlog.llm.words import mix64

N_BUCKETS = 256
REGISTER_TYPE = np.dtype("<u2")

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
# Upper bound on the probability that two sets at the similarity threshold share no LSH band.
_MAX_FALSE_NEGATIVE_RATE = 1e-8
# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
_MARGIN_STANDARD_ERRORS = 6
# For each bucket, the order in which to probe all buckets for a value during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(N_BUCKETS**2)).reshape(N_BUCKETS, N_BUCKETS), axis=1
)


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    register_indices = hash_sets.rows * N_BUCKETS + (
        hash_sets.values >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    # A float64 represents 53 bits exactly, so frexp yields the exponent and mantissa we need.
    leading_bits = ((hash_sets.values[min_indices] << _BUCKET_BITS) >> 11) | 1
    fraction, exponent = np.frexp(leading_bits.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int64)
    registers = np.zeros(len(hash_sets) * N_BUCKETS, REGISTER_TYPE)
    registers[register_indices[min_indices]] = (
        54 - exponent
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), N_BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that satisfy the false negative bound at ``threshold``."""
    widths = range(1, 17)
    valid_widths = [
        n
        for n in widths
        if (1 - threshold**n) ** (N_BUCKETS // n) <= _MAX_FALSE_NEGATIVE_RATE
    ]
    if not 0 < threshold <= 1 or not valid_widths:
        raise ValueError(
            f"the sketches cannot find all pairs with a similarity of {threshold}"
        )
    return max(valid_widths)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` registers to a 64-bit LSH key. Sets must be non-empty."""
    n_bands = N_BUCKETS // band_width
    bands = _densify(registers)[:, : n_bands * band_width].reshape(
        len(registers), n_bands, band_width
    )
    keys = mix64(np.arange(n_bands))
    for position in range(band_width):
        keys = mix64(keys ^ bands[:, :, position])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's estimated Jaccard similarity and number of occupied buckets.

    Distinct hashes can produce equal registers, so the expected collision count is subtracted.
    """
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_equal = n_occupied - np.count_nonzero(left != right, axis=-1)
    corrected = n_equal - expected_collisions(left_sizes, right_sizes)
    return np.maximum(corrected, 0) / np.maximum(n_occupied, 1), n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed. For each leading-zero count, the product of the
    two densities is integrated and multiplied by the width of one mantissa step in that interval.
    """
    left_rate = left_sizes / N_BUCKETS
    right_rate = right_sizes / N_BUCKETS
    edges = 0.5 ** np.arange(33)
    mass = np.diff(np.exp(-np.multiply.outer(left_rate + right_rate, edges)), axis=-1)
    return (
        N_BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (mass @ edges[1:])
        / 2**_MANTISSA_BITS
    )


def may_reach_threshold(
    estimates: np.ndarray, n_occupied: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the estimates whose true similarity could be at least ``threshold``."""
    standard_error = np.sqrt(threshold * (1 - threshold) / n_occupied)
    return (
        estimates
        >= threshold - _MARGIN_STANDARD_ERRORS * standard_error - 1 / n_occupied
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one probed, so LSH works for small sets."""
    flat_registers = registers.ravel()
    densified = flat_registers.astype(np.uint64)
    empty_indices = np.flatnonzero(flat_registers == 0)
    n_probed = 0
    while len(empty_indices) and n_probed < N_BUCKETS:
        buckets = empty_indices % N_BUCKETS
        probed_buckets = _DENSIFICATION_ORDER[buckets, n_probed : 2 * n_probed + 1]
        probed_values = flat_registers[
            (empty_indices - buckets)[:, None] + probed_buckets
        ]
        first_hit = np.arange(len(empty_indices)), (probed_values > 0).argmax(axis=1)
        densified[empty_indices] = (
            probed_buckets[first_hit] + 1
        ) << 16 | probed_values[first_hit]
        empty_indices = empty_indices[probed_values[first_hit] == 0]
        n_probed = 2 * n_probed + 1
    return densified.reshape(registers.shape)
