"""Seeded, partition-independent hashing for splits and samples.

Random splits in Spark depend on how rows are partitioned. These helpers
derive a 32-bit unsigned integer from the MD5 of ``"<seed>:<key>"`` so the
same row always lands on the same side, whatever the partitioning or row
order, and any SQL engine with ``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def seeded_hash(seed, *keys) -> Column:
    """First 8 hex digits of md5('seed:k1:k2...') as an unsigned 32-bit long."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    text = F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def hash_below(seed, fraction: float, *keys) -> Column:
    """True when the seeded hash falls in the lowest ``fraction`` of the range."""
    return seeded_hash(seed, *keys) < F.lit(fraction * TWO_POW_32)


def hash_side(seed, fraction: float, *keys, first: str = "train", second: str = "test") -> Column:
    """Label each row ``first`` or ``second`` by the seeded hash."""
    return F.when(hash_below(seed, fraction, *keys), F.lit(first)).otherwise(F.lit(second))
