"""Deterministic random values derived from row keys.

`rand()` depends on partitioning, so a retried task can produce different values. Hashing the seed, a salt and
the key gives the same value under any partitioning, and different salts give independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import column

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return 64 pseudorandom bits as a signed long."""
    return F.xxhash64(F.xxhash64(F.lit(f"{seed}|{salt}"), *map(column, keys)))


def uniform(seed: int, salt: str, *keys: str | Column) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)
