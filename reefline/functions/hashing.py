"""Seeded, partition-independent randomness.

``rand(seed)`` depends on how rows are partitioned, so a retried task or a
different cluster size would give other draws.  Instead every random choice is
a hash of the seed, a purpose tag and the row's key:

    draw_hash(seed, tag, key) = first 15 hex digits of md5("<seed>:<tag>:<key>")

read as a 60-bit non-negative integer.  Give each purpose its own tag so that
draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = float(1 << HASH_BITS)


def draw_hash(seed: int, tag: str, *keys: Column | str) -> Column:
    """60-bit hash of ``"<seed>:<tag>:<key1>:<key2>..."`` as a bigint."""
    parts = [F.lit(str(seed)), F.lit(tag)]
    parts += [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1) from ``draw_hash``."""
    return draw_hash(seed, tag, *keys) / F.lit(HASH_RANGE)


def hash_bucket(hash_col: Column, bits: int = 12) -> Column:
    """Top ``bits`` bits of a 60-bit hash: a coarse, order-preserving bucket."""
    return F.shiftright(hash_col, HASH_BITS - bits)
