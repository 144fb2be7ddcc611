"""Repeatable pseudo-random draws keyed by data, independent of partitioning.

Spark's seeded samplers depend on how rows fall into partitions.  These draws
depend only on a salt, a seed and a key value, so the same input gives the
same sample on any cluster layout.  The bucket is the first 32 bits of the
MD5 digest of ``'<salt>:<seed>:<key>'``, which any SQL engine can reproduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def draw_bits(salt: str, seed: int, key: Column) -> Column:
    """A 32-bit unsigned integer (as bigint) drawn from the key."""
    text = F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform_draw(salt: str, seed: int, key: Column) -> Column:
    """A draw in [0, 1) that is uniform over keys and fixed per key."""
    return draw_bits(salt, seed, key) / F.lit(_TWO_32)


def row_hash(seed: int, *columns: Column) -> Column:
    """A 64-bit hash of whole rows (xxhash64), salted by ``seed``."""
    return F.xxhash64(F.lit(seed), *columns)
