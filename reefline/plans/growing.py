"""A training set that grows with each load of photos and readings.

The set is stored as tables with one folder for each load: ``readings``, with every
clean reading's split and its place in the pool that photos draw from, and
``dataset``, the paired rows.  ``loads`` lists the loads that are complete.  A load
only adds rows.  What an earlier load put into Train or Val stays there, and photos
keep their reading, so scores of models trained before and after stay comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import images as I
from reefline.operators import splits as S
from reefline.operators.readings import clean_readings
from reefline.plans.dataset import class_presence, decode_listed_images, require_classes
from reefline.session import new_run_dir
from reefline.sources.dataset_io import DATASET_COLUMNS, conform
from reefline.sources.files import path_exists
from reefline.sources.tables import read_table

POOL_COLUMNS = ("reading_id", "sst", "ph", "lat", "lon", "month", "heatwave", "label", "split", "pool_index")


class NoDatasetError(FileNotFoundError):
    """No stored training set at the given location."""


def _earlier(spark: SparkSession, store: str, table: str, load: int) -> DataFrame | None:
    """The rows of a stored table from loads before ``load``."""
    if load == 1 or not path_exists(spark, f"{store}/{table}"):
        return None
    return spark.read.parquet(f"{store}/{table}").where(F.col("load") < load)


def _loads(spark: SparkSession, store: str) -> int:
    return spark.read.parquet(f"{store}/loads").count() if path_exists(spark, f"{store}/loads") else 0


def read_grown(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the stored set, each with the number of its ``load``."""
    rows = _earlier(spark, store, "dataset", _loads(spark, store) + 1)
    if rows is None:
        raise NoDatasetError(f"no training set at {store}")
    return rows.select(*DATASET_COLUMNS, F.col("load").cast("int").alias("load"))


def _new(items: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    return items if stored is None else items.join(stored.select(key), key, "left_anti")


def _split(items: DataFrame, key: str, tag: str, first: bool, counts: dict[int, int], seed: int) -> DataFrame:
    return S.stratified_split(items, key, tag, seed=seed, counts=counts, min_rows=2 if first else 1,
                              expected=(0, 1) if first else ())


def add_load(spark: SparkSession, store: str, clean: DataFrame, photos: DataFrame, seed: int = S.SEED) -> int | None:
    """Add the readings and photos that the set at ``store`` doesn't hold yet; returns the load's number.

    ``clean`` are clean readings and ``photos`` decodable photos (``file_id, path,
    label``).  Of each label's new rows exactly 20%, rounded up, go to Val, and a
    new photo draws among all readings of its label and split, old and new.  The
    first load needs both classes, as any dataset build; a later one may lack a
    label, or readings, or photos.  Without anything new nothing is written, and
    the result is None.  A load that failed midway can simply be added again.
    """
    load = _loads(spark, store) + 1
    known = _earlier(spark, store, "readings", load)
    clean = _new(clean, known, "reading_id")
    photos = _new(photos, _earlier(spark, store, "dataset", load), "file_id")
    presence = class_presence(clean, photos).collect()
    if load == 1:
        require_classes(presence)
    n_readings = {r["label"]: r["n_readings"] for r in presence if r["n_readings"]}
    n_photos = {r["label"]: r["n_images"] for r in presence if r["n_images"]}
    if not n_readings and not n_photos:
        return None
    pool = known
    if n_readings:
        before = S.lookup([F.col("label"), F.col("split")], {} if known is None else S.pool_sizes(known), 0)
        _split(clean, "reading_id", "split_readings", load == 1, n_readings, seed) \
            .withColumn("pool_index", F.col("pool_index") + before).select(*POOL_COLUMNS) \
            .write.mode("overwrite").parquet(f"{store}/readings/load={load}")
        added = spark.read.parquet(f"{store}/readings/load={load}")
        pool = added if known is None else known.select(*POOL_COLUMNS).unionByName(added)
    if n_photos:
        items = _split(photos, "file_id", "split_images", load == 1, n_photos, seed).select("file_id", "path", "label", "split")
        pairs, unpaired = S.pair_by_draw(items, pool.select(*POOL_COLUMNS), "file_id", "reading_id", seed=seed)
        if unpaired:
            raise S.SplitError(f"{unpaired} new photos have no reading of their label and split")
        conform(pairs).write.mode("overwrite").parquet(f"{store}/dataset/load={load}")
    spark.createDataFrame([(load, sum(n_readings.values()), sum(n_photos.values()))],
                          "load int, n_readings long, n_photos long").coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return load


def extend_multimodal_dataset(spark: SparkSession, data_dir: str, cut: str = "2024-01-01 00:00:00") -> DataFrame:
    """The training set of all that arrived before ``cut`` (UTC), grown by what came later."""
    store = f"{new_run_dir(spark, 'grown_dataset')}/store"
    readings = read_table(spark, data_dir, "ocean_readings")
    photos = spark.read.parquet(decode_listed_images(spark, read_table(spark, data_dir, "coral_images"), store))
    times = read_table(spark, data_dir, "coral_images").select("file_id", "modified_at")
    photos = I.decoded_only(photos).select("file_id", "path", "label").join(times, "file_id")
    moment = F.to_timestamp(F.lit(f"{cut}+00:00"))
    for early in (True, False):
        add_load(spark, store, clean_readings(readings.where((F.col("loaded_at") < moment) == early)),
                 photos.where((F.col("modified_at") < moment) == early).drop("modified_at"))
    return read_grown(spark, store)
