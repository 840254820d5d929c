"""Deterministic pseudorandom values derived from a seed and row key, independent of order, partitioning and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """Return a uniform 64-bit hash. It is bijective in its last integer argument, so distinct row ids never collide."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """Return a double uniformly distributed on [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(2**53)
