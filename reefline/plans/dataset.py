"""Building the paired image + reading dataset, and the jobs that use it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import images as I
from reefline.operators import readings as R
from reefline.operators import splits as S
from reefline.plans.readings import write_clean_and_quarantine
from reefline.session import new_run_dir
from reefline.sources import dataset_io
from reefline.sources.files import read_decoded_image_tree, read_readings_csv
from reefline.sources.tables import read_table

log = logging.getLogger(__name__)

CLASSES = (0, 1)
CLASS_NAMES = {0: "healthy", 1: "bleached"}

# Reference SQL (DuckDB dialect) of listing the photo tree, over coral_images.
LIST_IMAGES_SQL = """
SELECT file_id, path, file_name,
       CASE folder WHEN 'healthy_corals' THEN 0 ELSE 1 END AS label
FROM coral_images
WHERE folder IN ('healthy_corals', 'bleached_corals')
  AND (suffix(file_name, '.jpg') OR suffix(file_name, '.png') OR suffix(file_name, '.jpeg'))
"""


class ClassPresenceError(RuntimeError):
    """A class has no usable readings or no usable images."""


@dataclass(frozen=True)
class BuildOutputs:
    """Locations written by one dataset build."""
    run_dir: str
    clean_readings: str
    quarantine_readings: str
    decoded_images: str
    dataset: str
    splits: str
    counts: str


def decode_listed_images(spark: SparkSession, files: DataFrame, out_dir: str) -> str:
    """Decode the listed photos once and write them (pixels and errors) as a table."""
    path = f"{out_dir}/decoded_images"
    I.decode_images(I.list_images(files)).write.parquet(path)
    return path


def class_presence(readings: DataFrame, images: DataFrame) -> DataFrame:
    """Two rows (labels 0 and 1): usable readings, usable images and ok."""
    spark = readings.sparkSession
    labels = spark.createDataFrame([(c,) for c in CLASSES], "label int")
    r = readings.groupBy("label").agg(F.count(F.lit(1)).alias("n_readings"))
    i = images.groupBy("label").agg(F.count(F.lit(1)).alias("n_images"))
    return (labels.join(r, "label", "left").join(i, "label", "left")
            .select("label", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
                    F.coalesce("n_images", F.lit(0)).alias("n_images"))
            .withColumn("ok", (F.col("n_readings") >= 1) & (F.col("n_images") >= 1)))


def require_classes(presence_rows) -> None:
    """Fail naming each class without readings or images."""
    bad = [f"class {r['label']} ({CLASS_NAMES.get(r['label'], r['label'])}): "
           f"{r['n_readings']} readings, {r['n_images']} images"
           for r in presence_rows if not r["ok"]]
    if bad:
        raise ClassPresenceError("cannot build the dataset; missing data for " + "; ".join(bad))


def split_readings(clean: DataFrame, seed: int = S.SEED, counts=None) -> DataFrame:
    return S.stratified_split(clean, "reading_id", "split_readings", seed=seed, counts=counts, expected=(0, 1))


def split_images(decoded: DataFrame, seed: int = S.SEED, counts=None) -> DataFrame:
    return S.stratified_split(decoded, "file_id", "split_images", seed=seed, counts=counts, expected=(0, 1))


def pair_images(image_split: DataFrame, reading_split: DataFrame, seed: int = S.SEED,
                reading_counts=None, image_counts=None) -> tuple[DataFrame, int]:
    """Each split image with one reading of its label and split (with replacement)."""
    pool = reading_split.select("label", "split", "pool_index", "reading_id", "sst", "ph", "lat",
                                "lon", "month", "heatwave")
    items = image_split.select("file_id", "path", "label", "split")
    sizes = S.split_sizes(reading_counts) if reading_counts is not None else None
    strata = set(S.split_sizes(image_counts)) if image_counts is not None else None
    return S.pair_by_draw(items, pool, "file_id", "reading_id", tag="pair", seed=seed,
                          sizes=sizes, item_strata=strata)


def build_dataset_tables(spark: SparkSession, data_dir: str, seed: int = S.SEED,
                         out_dir: str | None = None) -> BuildOutputs:
    """Clean, list, decode, check, split, pair and write the dataset.

    Intermediate tables (clean readings, decoded photos) are written once and
    read back, which cuts the lineage before the splits and the pairing.
    """
    out = out_dir or new_run_dir(spark, "dataset")
    decoded_path = decode_listed_images(spark, read_table(spark, data_dir, "coral_images"), out)
    return build_from_tables(spark, read_table(spark, data_dir, "ocean_readings"), decoded_path, out, seed)


def build_from_frames(spark: SparkSession, raw_readings: DataFrame, decoded_photos: DataFrame,
                      out_dir: str | None = None, seed: int = S.SEED) -> BuildOutputs:
    """Build the dataset from a raw readings table and already decoded photos.

    ``decoded_photos`` has ``file_id, path, label, height, width, pixels,
    decode_error`` (for example from ``sources.files.read_decoded_image_tree``
    for a folder of JPEG photos); it is written once to the run folder.
    """
    out = out_dir or new_run_dir(spark, "dataset")
    decoded_path = f"{out}/decoded_images"
    decoded_photos.select("file_id", "path", "label", "height", "width", "pixels",
                          "decode_error").write.parquet(decoded_path)
    return build_from_tables(spark, raw_readings, decoded_path, out, seed)


def build_from_tables(spark: SparkSession, raw_readings: DataFrame, decoded_path: str, out: str,
                      seed: int = S.SEED) -> BuildOutputs:
    """Shared part of the build once the decoded photos are written."""
    clean_path, quarantine_path = write_clean_and_quarantine(raw_readings, out)
    clean = spark.read.parquet(clean_path)
    decoded_all = spark.read.parquet(decoded_path)
    decoded = I.decoded_only(decoded_all).select("file_id", "path", "label")
    n_bad = decoded_all.where(F.col("decode_error").isNotNull()).count()
    if n_bad:
        log.warning("%d listed photos do not decode; see %s", n_bad, decoded_path)
    presence = class_presence(clean, decoded).collect()
    require_classes(presence)
    reading_counts = {r["label"]: r["n_readings"] for r in presence}
    image_counts = {r["label"]: r["n_images"] for r in presence}
    pairs, unpaired = pair_images(split_images(decoded, seed, image_counts),
                                  split_readings(clean, seed, reading_counts), seed,
                                  reading_counts, image_counts)
    whole, splits = dataset_io.write_dataset(pairs, out)
    if unpaired:
        log.warning("%d photos have no reading of their label and split", unpaired)
    counts = f"{out}/counts"
    count_rows(spark.read.schema(dataset_io.DATASET_SCHEMA).parquet(whole)).write.parquet(counts)
    return BuildOutputs(out, clean_path, quarantine_path, decoded_path, whole, splits, counts)


def count_rows(rows: DataFrame) -> DataFrame:
    """Rows in total (``split`` is null), in Train and in Val, with the class mix of each."""
    return rows.rollup("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 0).alias("n_healthy"),
        F.count_if(F.col("label") == 1).alias("n_bleached"))


def build_from_files(spark: SparkSession, readings_csv: str, photo_root: str, out_dir: str | None = None,
                     seed: int = S.SEED) -> BuildOutputs:
    """Build the dataset straight from a survey's files.

    ``readings_csv`` is a CSV file or a folder of them, and ``photo_root``
    holds the class folders.  Rows depend on the content of the lines and on
    folder and name of the photos alone, not on how the files are cut or read.
    """
    return build_from_frames(spark, read_readings_csv(spark, readings_csv),
                             read_decoded_image_tree(spark, photo_root), out_dir, seed)


def read_dataset(spark: SparkSession, outputs: BuildOutputs) -> DataFrame:
    return spark.read.schema(dataset_io.DATASET_SCHEMA).parquet(outputs.dataset)


def dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, build_dataset_tables(spark, data_dir))


# ---------------------------------------------------------------- jobs

def dataset_from_files(spark: SparkSession, readings_csv: str, photo_root: str) -> DataFrame:
    """The paired training set of a survey's files, one row per photo by ``folder`` and ``file_name``."""
    place = F.split("path", "/")
    return read_dataset(spark, build_from_files(spark, readings_csv, photo_root)).select(
        F.element_at(place, -2).alias("folder"), F.element_at(place, -1).alias("file_name"),
        "sst", "ph", "lat", "lon", "month", "heatwave", "label", "split")


def build_multimodal_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired training set: one row per decodable photo with a reading of its
    class and split; written whole and per split to a fresh run folder."""
    return dataset_rows(spark, data_dir)


def check_class_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings and photos per class; fails naming an empty class after
    writing the counts."""
    out = new_run_dir(spark, "class_presence")
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    decoded = I.decoded_only(I.decode_images(I.list_images(read_table(spark, data_dir, "coral_images"))))
    class_presence(clean, decoded).write.parquet(f"{out}/presence")
    result = spark.read.parquet(f"{out}/presence")
    require_classes(result.collect())
    return result


def list_coral_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of the two class folders with an accepted suffix, labelled."""
    return I.list_images(read_table(spark, data_dir, "coral_images")).select(
        "file_id", "path", "file_name", "label")


def stratified_split_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings split 80/20 within each label (exact, seeded)."""
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    return split_readings(clean).select("reading_id", "label", "split")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "decoded")
    path = decode_listed_images(spark, read_table(spark, data_dir, "coral_images"), out)
    return I.decoded_only(spark.read.parquet(path))


def stratified_split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable photos split 80/20 within each label (exact, seeded)."""
    return split_images(_decoded(spark, data_dir).select("file_id", "path", "label")) \
        .select("file_id", "label", "split")


def pair_images_with_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split photo with one reading drawn from its label and split."""
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    images = split_images(_decoded(spark, data_dir).select("file_id", "path", "label"))
    pairs, _ = pair_images(images, split_readings(clean))
    return pairs.select("file_id", "label", "split", "reading_id")


def draw_readings_per_label(spark: SparkSession, data_dir: str, n: int = 5000,
                            seed: int = S.SEED) -> DataFrame:
    """Exactly ``n`` readings per label drawn with replacement."""
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    return S.draw_per_label(clean.select("reading_id", "label"), "reading_id", n, seed)


def shuffle_dataset_rows(spark: SparkSession, data_dir: str, epochs=(0, 1, 2),
                         seed: int = S.SEED) -> DataFrame:
    """A seeded random position 0..n-1 of every dataset row, per epoch."""
    return S.shuffle_positions(dataset_rows(spark, data_dir), "file_id", list(epochs), seed) \
        .select("file_id", "epoch", "position")


def assign_batches(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Consecutive batches of 32 within each split, in epoch-0 shuffled order."""
    rows = dataset_rows(spark, data_dir)
    positions = S.shuffle_positions(rows, "file_id", [0]).drop("epoch")
    ordered = rows.select("file_id", "split").join(positions, "file_id")
    return S.assign_batches(ordered, batch_size=batch_size).select("file_id", "split", "position", "batch")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dataset in total, in Train and in Val, with the class mix."""
    return spark.read.parquet(build_dataset_tables(spark, data_dir).counts)


def write_dataset_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset whole and per split (twice: the second run replaces the
    first), then read back the Train and Val outputs."""
    outputs = build_dataset_tables(spark, data_dir)
    rows = read_dataset(spark, outputs)
    target = new_run_dir(spark, "dataset_copy")
    dataset_io.write_dataset(rows, target)
    _, splits = dataset_io.write_dataset(rows, target)
    return dataset_io.load_split(spark, splits, S.TRAIN).unionByName(
        dataset_io.load_split(spark, splits, S.VAL))


def load_saved_split(spark: SparkSession, data_dir: str, split: str = S.VAL) -> DataFrame:
    """One saved split read back with the dataset schema."""
    outputs = build_dataset_tables(spark, data_dir)
    return dataset_io.load_split(spark, outputs.splits, split)
