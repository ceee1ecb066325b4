"""Reproducible pseudo-random draws that depend only on a seed and a key.

``rand(seed)`` depends on partitioning, so a rerun on a different cluster layout gives other
draws. Hashing the key instead gives the same value wherever and however often a row is
processed. The first 8 hex digits of ``md5('<seed>:<key>')`` form an unsigned 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 4294967296  # 2**32, the range of hash32


def hash32(key: Column, seed: int) -> Column:
    """Unsigned 32-bit integer (as bigint) from md5 of ``'<seed>:<key>'``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(key: Column, seed: int) -> Column:
    """A value in [0, 1) fixed by seed and key, one of 2**52."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(float(2**52))
