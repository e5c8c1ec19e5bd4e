"""Train/Val leakage: the same photo or reading content on both sides of a split.

The dataset splits photos and readings by id, so no id can be in both splits.
The same *content* can still be: a photo copied under another file name or
into the other class folder, or a reading re-entered under a new id.  Such
copies let the validation score measure memorisation instead of
generalisation, so a written dataset is audited by content.

Every item gets a content key (SHA-256 of the photo bytes; of the site, day
and measurements of a reading).  One aggregation by key counts the key's
items per split; it combines map-side, so a key shared by a large part of the
data (blank photos, a logger stuck on one value) is collapsed before the
shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.operators.splits import TRAIN, VAL

PHOTO = "photo"
READING = "reading"

# Columns that identify one physical reading, whatever its id.
READING_CONTENT_COLUMNS = ("site_name", "obs_date", "sst", "ph", "lat", "lon", "heatwave")


def photo_items(dataset: DataFrame, photos: DataFrame) -> DataFrame:
    """``kind, item_id, split, content_key`` of each dataset photo.

    ``photos`` has ``file_id`` and the file's ``content`` bytes.
    """
    keyed = photos.select("file_id", F.sha2(F.col("content"), 256).alias("content_key"))
    return (dataset.select(F.col("file_id").alias("item_id"), "split").distinct()
            .join(keyed.withColumnRenamed("file_id", "item_id"), "item_id")
            .select(F.lit(PHOTO).alias("kind"), "item_id", "split", "content_key"))


def reading_items(dataset: DataFrame, clean: DataFrame) -> DataFrame:
    """``kind, item_id, split, content_key`` of each distinct reading of the dataset.

    A reading drawn many times counts once per split it is drawn in.
    """
    content = F.to_json(F.struct(*[F.col(c) for c in READING_CONTENT_COLUMNS]))
    keyed = clean.select(F.col("reading_id").alias("item_id"), F.sha2(content, 256).alias("content_key"))
    return (dataset.select(F.col("reading_id").alias("item_id"), "split").distinct()
            .join(keyed, "item_id")
            .select(F.lit(READING).alias("kind"), "item_id", "split", "content_key"))


def content_split_counts(items: DataFrame) -> DataFrame:
    """Per ``(kind, content_key)``: items in Train and in Val."""
    return items.groupBy("kind", "content_key").agg(
        F.count_if(F.col("split") == TRAIN).alias("n_train"),
        F.count_if(F.col("split") == VAL).alias("n_val"))


def shared_contents(items: DataFrame) -> DataFrame:
    """Content keys with items in both splits, and how many on each side."""
    counts = content_split_counts(items)
    return counts.where((F.col("n_train") > 0) & (F.col("n_val") > 0))


def leakage_summary(items: DataFrame) -> DataFrame:
    """Per kind and split: items, distinct contents, and those shared with the other split.

    Always four rows (photo and reading, Train and Val), with zeros where a
    side has no items.
    """
    counts = content_split_counts(items)
    shared = (F.col("n_train") > 0) & (F.col("n_val") > 0)
    per_side = counts.select(
        "kind", shared.alias("shared"),
        F.explode(F.array(F.struct(F.lit(TRAIN).alias("split"), F.col("n_train").alias("n")),
                          F.struct(F.lit(VAL).alias("split"), F.col("n_val").alias("n")))).alias("side"))
    per_side = per_side.select("kind", "shared", "side.split", "side.n").where(F.col("n") > 0)
    summary = per_side.groupBy("kind", "split").agg(
        F.sum("n").alias("n_items"),
        F.count(F.lit(1)).alias("n_contents"),
        F.coalesce(F.sum(F.when(F.col("shared"), F.col("n"))), F.lit(0)).alias("n_items_shared"),
        F.count_if(F.col("shared")).alias("n_contents_shared"))
    spark = items.sparkSession
    grid = spark.createDataFrame([(k, s) for k in (PHOTO, READING) for s in (TRAIN, VAL)],
                                 "kind string, split string")
    zero = F.lit(0).cast("bigint")
    # ``summary`` has at most one row per (kind, split): four rows, safe to broadcast.
    return (grid.join(F.broadcast(summary), ["kind", "split"], "left")
            .select("kind", "split",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ("n_items", "n_contents", "n_items_shared", "n_contents_shared")]))
