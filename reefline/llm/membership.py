"""A filter of fixed size that tells whether a row may belong to a set of keys.

Later passes over the texts need few of them.  Which ones is a table that grows
with the corpus and so can't be sent to every worker.  Its keys are hashed to
positions of a bitmap instead, which takes 8 MB at any size.  A false hit costs
some needless work in the next exact step; a key of the set is never missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def slots_for(keys: int) -> int:
    """A power of two that keeps a bitmap of this many keys sparse, up to 128 MB."""
    return 1 << min(max((32 * keys).bit_length(), 20), 30)


def slot_of(*keys: Column | str, slots: int = SLOTS) -> Column:
    """The bitmap position of a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots))


def slot_bitmap(slots: DataFrame, size: int = SLOTS) -> np.ndarray:
    """The bitmap of the positions below ``size`` in the only column of ``slots``."""
    slot = F.col(slots.columns[0]) + 1  # these functions count parts and positions from 1
    parts = slots.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros(size // 8, np.uint8)
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        bitmap[start:start + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def may_contain(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """A boolean for each position: False means surely not in the set."""
    return (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)


def may_be_in(keys: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be in the only column of ``keys``: rows that surely aren't can stay where they are."""
    size = slots_for(keys.count())
    bitmap = slot_bitmap(keys.select(slot_of(keys.columns[0], slots=size)), size)

    @F.pandas_udf("boolean")
    def found(slots: pd.Series) -> pd.Series:
        return pd.Series(may_contain(bitmap, slots.to_numpy()))

    return found(slot_of(column, slots=size))
