"""Embeddings as exact integer vectors, for results that don't depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def floored_vectors(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down, plus ``offset``.

    Rows without a finite vector are left out; other columns are not read.
    """
    return embeddings.filter(is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long") + F.lit(offset)).alias("vector"))


def column_sums(size: int, vector: str = "vector") -> list[Column]:
    """One sum for each of the ``size`` components of a vector column, named ``s0``, ``s1``, ..."""
    return [F.sum(F.get(vector, F.lit(i))).alias(f"s{i}") for i in range(size)]
