"""Deterministic pseudorandom numbers derived from a seed and each row's keys.

Unlike ``rand()``, the values are stable across repartitioning and task retries. ``salt`` keeps the values of
different steps independent when they share a seed.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a seeded 64-bit hash of ``keys``. It is collision-free for a single ``bigint`` key."""
    return F.xxhash64(F.lit(zlib.crc32(f"{salt}:{seed}".encode())), *keys)


def seeded_uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) * 2.0**-53
