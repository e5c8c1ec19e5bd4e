"""Exact stratified splits, pairing and seeded draws, independent of partitioning.

Randomness comes from ``functions.hashing.draw_hash`` of the row key, and exact
positions from the bucketed ``ranking.dense_index``, so that:

- each label sends exactly ``ceil(val_fraction * n)`` rows to ``Val``;
- reruns give the same rows on any cluster size or partitioning;
- no label, split or other low-cardinality group is ranked inside one task.

Only per-label and per-(label, split) counts reach the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions.hashing import draw_hash, hash_bucket
from reefline.operators.ranking import dense_index

log = logging.getLogger(__name__)

SEED = 42
VAL_FRACTION = 0.2
TRAIN, VAL = "Train", "Val"


# Rows a ranking bucket should hold at most; the number of hash buckets grows
# with the largest group so that no window task sorts more than about this many.
ROWS_PER_BUCKET = 1 << 20


def bucket_bits(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash-bucket bits so that buckets of the largest group stay small (8 to 24 bits)."""
    need = max(1, -(-largest_group // rows_per_bucket))
    return min(24, max(8, math.ceil(math.log2(need)) + 4))


class SplitError(ValueError):
    """A stratum is too small to split, or a class is missing."""


def lookup(keys: Column | list[Column], mapping: Mapping, default=None) -> Column:
    """CASE expression mapping a (tuple of) key value(s) to a literal."""
    expr = None
    for k, v in mapping.items():
        if isinstance(keys, list):
            cond = F.lit(True)
            for c, kv in zip(keys, k):
                cond = cond & (c == F.lit(kv))
        else:
            cond = keys == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def label_counts(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Rows per label (a tiny aggregate collected to the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}


def split_sizes(counts: Mapping[int, int], val_fraction: float = VAL_FRACTION) -> dict[tuple, int]:
    """Rows per (label, split) that ``stratified_split`` produces from label counts."""
    sizes = {}
    for label, n in counts.items():
        k = math.ceil(val_fraction * n)
        sizes[(label, VAL)], sizes[(label, TRAIN)] = k, n - k
    return {key: v for key, v in sizes.items() if v > 0}


def stratified_split(df: DataFrame, key: str, tag: str, label_col: str = "label",
                     val_fraction: float = VAL_FRACTION, seed: int = SEED,
                     min_rows: int = 2, counts: Mapping[int, int] | None = None,
                     expected: Sequence[int] = ()) -> DataFrame:
    """Add ``split`` and ``pool_index`` (0-based position within its (label, split)).

    Within each label, rows are ordered by ``(draw_hash(seed, tag, key), key)``;
    the first ``ceil(val_fraction * n)`` are Val.  Raises ``SplitError`` when a
    label has fewer than ``min_rows`` rows, and so for ``expected`` labels
    without any.  ``counts`` (rows per label) may be
    passed when already known, saving one aggregation.
    """
    counts = dict(counts) if counts is not None else label_counts(df, label_col)
    counts = {label: 0 for label in expected} | counts
    small = {k: v for k, v in counts.items() if v < min_rows}
    if small:
        raise SplitError(f"labels with fewer than {min_rows} rows cannot be split: {small}")
    n_val = {k: math.ceil(val_fraction * v) for k, v in counts.items()}
    hashed = df.withColumn("__h", draw_hash(seed, tag, key))
    bits = bucket_bits(max(counts.values(), default=0))
    indexed = dense_index(hashed, [label_col], ["__h", key], hash_bucket(F.col("__h"), bits), "__idx")
    k = lookup(F.col(label_col), n_val, 0)
    return (indexed
            .withColumn("split", F.when(F.col("__idx") < k, F.lit(VAL)).otherwise(F.lit(TRAIN)))
            .withColumn("pool_index", F.when(F.col("__idx") < k, F.col("__idx"))
                        .otherwise(F.col("__idx") - k))
            .drop("__h", "__idx"))


def assign_folds(df: DataFrame, key: str, tag: str, folds: int, label_col: str = "label", seed: int = SEED) -> DataFrame:
    """Add a random ``fold`` (from 0), of equal size per label up to one row, and ``pool_index``.

    ``pool_index`` is the 0-based position within a label and fold, as
    ``pair_by_draw`` needs.  Fails when a label has fewer rows than folds.
    """
    counts = label_counts(df, label_col)
    small = {k: v for k, v in counts.items() if v < folds}
    if small:
        raise SplitError(f"labels with fewer than {folds} rows cannot be divided into {folds} folds: {small}")
    hashed = df.withColumn("__h", draw_hash(seed, tag, key))
    bits = bucket_bits(max(counts.values(), default=0))
    indexed = dense_index(hashed, [label_col], ["__h", key], hash_bucket(F.col("__h"), bits), "__idx")
    return (indexed.withColumn("fold", F.pmod("__idx", F.lit(folds)).cast("int"))
            .withColumn("pool_index", F.floor(F.col("__idx") / folds).cast("long")).drop("__h", "__idx"))


def with_split(df: DataFrame, split: DataFrame, key: str, tag: str, label_col: str = "label",
               seed: int = SEED) -> DataFrame:
    """Add the ``split`` column of a ``stratified_split`` to wide rows without moving them.

    ``split`` is the split of the rows' ``key`` and label alone.  A label's Val
    rows are those up to some draw, so one limit per label tells each row's side.
    """
    draw = F.struct(draw_hash(seed, tag, key).alias("draw"), F.col(key).alias("key"))
    limits = split.where(F.col("split") == VAL).groupBy(label_col).agg(F.max(draw).alias("limit")).collect()
    side = F.lit(TRAIN)
    for row in limits:
        limit = F.struct(F.lit(row["limit"]["draw"]).alias("draw"), F.lit(row["limit"]["key"]).alias("key"))
        side = F.when((F.col(label_col) == row[label_col]) & (draw <= limit), F.lit(VAL)).otherwise(side)
    return df.withColumn("split", side)


def pool_sizes(split_df: DataFrame, label_col: str = "label") -> dict[tuple, int]:
    """Rows per (label, split) of a split table."""
    return {(r[0], r[1]): r[2] for r in split_df.groupBy(label_col, "split").count().collect()}


def pair_by_draw(items: DataFrame, pool: DataFrame, item_key: str, pool_key: str,
                 tag: str = "pair", seed: int = SEED, label_col: str = "label",
                 sizes: Mapping[tuple, int] | None = None,
                 item_strata: set | None = None) -> tuple[DataFrame, int]:
    """Give each item one pool row of the same (label, split), drawn with replacement.

    The item draws position ``draw_hash(seed, tag, item_key) % pool_size`` and
    is equi-joined to the pool row with that ``pool_index``; the join key
    includes the position, so no (label, split) group becomes a hot key.
    Returns the pairs and the number of items whose pool is empty.  Pool
    ``sizes`` and the items' (label, split) ``item_strata`` may be passed when
    known; then items are counted only if some stratum has no pool.
    """
    sizes = dict(sizes) if sizes is not None else pool_sizes(pool, label_col)
    keys = [F.col(label_col), F.col("split")]
    size = lookup(keys, sizes, None)
    drawn = items.withColumn("__size", size)
    if item_strata is not None and set(item_strata) <= set(sizes):
        unpaired = 0
    else:
        unpaired = drawn.where(F.col("__size").isNull()).count()
    if unpaired:
        log.warning("%d items have no pool row of their label and split", unpaired)
    positioned = (drawn.where(F.col("__size").isNotNull())
                  .withColumn("pool_index", F.pmod(draw_hash(seed, tag, item_key), F.col("__size")))
                  .drop("__size"))
    pool_cols = [c for c in pool.columns if c not in (label_col, "split", "pool_index")]
    return positioned.join(pool.select(label_col, "split", "pool_index", *pool_cols),
                           [label_col, "split", "pool_index"]), unpaired


def draw_per_label(pool: DataFrame, key: str, n: int, seed: int = SEED, tag: str = "draw",
                   label_col: str = "label") -> DataFrame:
    """Exactly ``n`` draws with replacement per non-empty label: (label, draw, key)."""
    counts = label_counts(pool, label_col)
    hashed = pool.withColumn("__h", draw_hash(seed, f"{tag}_order", key))
    bits = bucket_bits(max(counts.values(), default=0))
    indexed = dense_index(hashed, [label_col], ["__h", key], hash_bucket(F.col("__h"), bits), "__idx")
    spark = pool.sparkSession
    draws = None
    for label in sorted(counts):
        part = spark.range(n).select(F.lit(label).alias(label_col), F.col("id").cast("int").alias("draw"))
        draws = part if draws is None else draws.unionByName(part)
    if draws is None:
        return indexed.select(label_col, F.lit(0).alias("draw"), key).limit(0)
    sizes = lookup(F.col(label_col), counts, None)
    positioned = draws.withColumn("__idx", F.pmod(draw_hash(seed, tag, label_col, "draw"), sizes))
    return positioned.join(indexed.select(label_col, "__idx", key), [label_col, "__idx"]) \
        .select(label_col, "draw", key)


def shuffle_positions(df: DataFrame, key: str, epochs: list[int], seed: int = SEED,
                      tag: str = "shuffle", bits: int = 12) -> DataFrame:
    """One row per (key, epoch) with a random ``position`` 0..n-1 per epoch.

    ``bits`` sets the number of ranking buckets per epoch (see ``bucket_bits``).
    """
    per_epoch = df.select(key, F.explode(F.array(*[F.lit(e) for e in epochs])).alias("epoch"))
    hashed = per_epoch.withColumn("__h", draw_hash(seed, tag, "epoch", key))
    return dense_index(hashed, ["epoch"], ["__h", key], hash_bucket(F.col("__h"), bits), "position") \
        .drop("__h")


def assign_batches(df: DataFrame, order_col: str = "position", by: str = "split",
                   batch_size: int = 32, bucket_width: int = 1 << 14) -> DataFrame:
    """Renumber rows 0..n-1 within ``by`` in ``order_col`` order; batch = position // size."""
    renumbered = dense_index(df.withColumnRenamed(order_col, "__order"), [by], ["__order"],
                             F.floor(F.col("__order") / F.lit(bucket_width)), order_col)
    return renumbered.drop("__order").withColumn(
        "batch", F.floor(F.col(order_col) / F.lit(batch_size)).cast("int"))
