"""Exact row numbers and running totals that stay parallel under skew.

A window partitioned only by a low-cardinality key (a label, a split, one hot
training run) sends all of that key's rows to one task.  These helpers add a
*bucket*: a coarse value that never decreases along the requested order (for
example the top bits of a hash when ordering by that hash).  Rows are numbered
inside ``(group, bucket)``, which spreads a hot group over many tasks, and each
bucket is shifted by the sizes of the buckets before it.  The per-bucket
offsets come from a small table of counts (groups x buckets rows), computed
with map-side partial aggregation.  The result equals a plain
``row_number()`` / running ``sum`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_RN = "__rn"


def dense_index(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                bucket: Column, index_col: str = "index", totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Add ``index_col`` = 0..n-1 within each ``by`` group, in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group, and
    ``order`` must be a total order of the group's rows (end it with a key).
    ``totals`` adds sums over the whole group, given as aggregates of its rows;
    they come with the buckets' offsets, so no row is sent by its group alone.
    A NULL bucket counts as -1.  The bucket column is not nullable, so the
    optimizer adds no filter to one branch only, and both branches reuse the
    input's last shuffle.
    """
    by = list(by)
    b = df.withColumn(_BUCKET, F.coalesce(bucket.cast("long"), F.lit(-1).cast("long")))
    totals = totals or {}
    counts = b.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias("__n"), *[c.alias(name) for name, c in totals.items()])
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, _BUCKET,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
                            *[F.sum(name).over(Window.partitionBy(*by)).alias(name) for name in totals])
    within = Window.partitionBy(*by, _BUCKET).orderBy(*order)
    ranked = b.withColumn(_RN, F.row_number().over(within))
    return (ranked.join(offsets, [*by, _BUCKET])
            .withColumn(index_col, (F.col("__offset") + F.col(_RN) - 1).cast("bigint"))
            .drop(_BUCKET, _RN, "__offset"))


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                   bucket: Column, sums: Mapping[str, str], totals: Mapping[str, str] | None = None) -> DataFrame:
    """Inclusive running sums of columns along ``order`` within ``by`` groups.

    ``sums`` maps an output column to the input column it accumulates, and
    ``totals`` one to the running sum whose end it shows, the group's total.
    ``bucket`` must be non-decreasing along ``order``; ``order`` must be total.
    """
    by = list(by)
    b = df.withColumn(_BUCKET, F.coalesce(bucket.cast("long"), F.lit(-1).cast("long")))
    parts = b.groupBy(*by, _BUCKET).agg(*[F.sum(src).alias(f"__t_{out}") for out, src in sums.items()])
    totals = totals or {}
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*by, _BUCKET, *[
        F.coalesce(F.sum(f"__t_{out}").over(before), F.lit(0)).alias(f"__o_{out}") for out in sums], *[
        F.sum(f"__t_{out}").over(Window.partitionBy(*by)).alias(name) for name, out in totals.items()])
    within = Window.partitionBy(*by, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = b.select("*", *[F.sum(src).over(within).alias(f"__r_{out}") for out, src in sums.items()])
    joined = running.join(offsets, [*by, _BUCKET])
    return joined.select(
        *df.columns, *[(F.col(f"__o_{out}") + F.col(f"__r_{out}")).alias(out) for out in sums], *totals)
