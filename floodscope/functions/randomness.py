"""Repeatable randomness keyed by a row identity.

``randn(seed)`` depends on how rows fall into partitions, so the same reading
could move between runs.  Here every draw is a hash of (seed, tag, key):
equal keys draw equal values on any partitioning.  The uniform is built from
the first 32 bits of an MD5 digest, which DuckDB and Spark compute alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def keyed_uniform(key: str | Column, seed: int, tag: str) -> Column:
    """Uniform draw in (0, 1): (h + 0.5) / 2^32, h the first 8 hex digits of
    md5('<seed>:<tag>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), k.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + 0.5) / F.lit(_TWO_32)


def keyed_normal_pair(key: str | Column, seed: int) -> tuple[Column, Column]:
    """Two independent standard normal draws (Box-Muller)."""
    u1 = keyed_uniform(key, seed, "u1")
    u2 = keyed_uniform(key, seed, "u2")
    r = F.sqrt(F.lit(-2.0) * F.log(u1))
    a = F.lit(2.0 * math.pi) * u2
    return r * F.cos(a), r * F.sin(a)


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
