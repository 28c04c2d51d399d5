"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash in a 16-bit register with a
floating-point layout: six bits encode the leading-zero count, and ten hold the bits after the first set bit. A zero
register marks an empty bucket.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.arrays import run_start_mask, lengths_to_segment_ids
from starloom.llm.words import mix64, sequence_hashes, split_words

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_VALUE_BITS = 53

N_BUCKETS = 2**_BUCKET_BITS
REGISTER_DTYPE = "uint16"


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words = split_words(texts, lower_case=True)
    word_hashes = words.hashes()
    shingles = sequence_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            shingle_sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes[start:end])] * (end > start),
                    np.uint64,
                )
            )
    return shingle_sets


def compute_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one sketch (a row of registers) for each sorted set of hashes."""
    hashes, rows = np.concatenate(shingle_sets), lengths_to_segment_ids(
        np.array([len(hashes) for hashes in shingle_sets])
    )
    buckets = (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
    is_min = run_start_mask(rows, buckets)
    values = (hashes[is_min] << np.uint64(_BUCKET_BITS)) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(shingle_sets), N_BUCKETS), REGISTER_DTYPE)
    registers[rows[is_min], buckets[is_min]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << _MANTISSA_BITS | mantissas
    return registers


def band_keys(registers: np.ndarray, band_registers: int) -> np.ndarray:
    """Hash each band of consecutive registers to an LSH key. Similar sets share a key with high probability."""
    n_bands = N_BUCKETS // band_registers
    bands = _densify(registers)[:, : n_bands * band_registers].reshape(
        len(registers), n_bands, band_registers
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for register_index in range(band_registers):
        keys = mix64(keys + bands[:, :, register_index])
    return keys.view(np.int64)


def estimate_jaccard(
    left_sketches: np.ndarray,
    right_sketches: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's collision-corrected Jaccard estimate and its number of non-empty buckets."""
    n_nonempty = ((left_sketches | right_sketches) != 0).sum(axis=1)
    n_matches = ((left_sketches == right_sketches) & (left_sketches != 0)).sum(axis=1)
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / n_nonempty, n_nonempty


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. For each leading-zero count, the probability that
    both minima share a mantissa is the width of one mantissa step times the integral of the product of their densities.
    """
    left_rates = left_sizes[:, None] / N_BUCKETS
    right_rates = right_sizes[:, None] / N_BUCKETS
    total_rates = left_rates + right_rates
    lower_bounds = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    integrals = (
        left_rates
        * right_rates
        / total_rates
        * (
            np.exp(-total_rates * lower_bounds)
            - np.exp(-2 * total_rates * lower_bounds)
        )
    )
    return N_BUCKETS * (integrals * lower_bounds).sum(axis=1) / 2**_MANTISSA_BITS


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets so that LSH banding works for short texts.

    Each empty bucket copies the first non-empty bucket in its own fixed pseudorandom probe order.
    """
    sort_keys = mix64(mix64(np.arange(N_BUCKETS**2, dtype=np.uint64)))
    densified, (rows, buckets) = registers.copy(), np.nonzero(registers == 0)
    for source_buckets in np.argsort(sort_keys.reshape(N_BUCKETS, N_BUCKETS), axis=0):
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified
