import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reefline.plans import dataset as D
from reefline.sources import dataset_io


@pytest.fixture(scope="module")
def built(spark, sf001):
    return D.build_dataset_tables(spark, sf001)


def test_dataset_laws(spark, sf001, built):
    rows = D.read_dataset(spark, built)
    decoded = spark.read.parquet(built.decoded_images).where(F.col("decode_error").isNull())
    assert rows.count() == decoded.count() == rows.select("file_id").distinct().count()
    both = rows.groupBy("reading_id").agg(F.countDistinct("split").alias("k")).where("k > 1")
    assert both.count() == 0
    for label in (0, 1):
        m = decoded.where(F.col("label") == label).count()
        assert rows.where((F.col("label") == label) & (F.col("split") == "Val")).count() == math.ceil(0.2 * m)
    clean = spark.read.parquet(built.clean_readings)
    mismatched = rows.join(clean.select("reading_id", F.col("sst").alias("c_sst"), F.col("label").alias("c_label")),
                           "reading_id").where((F.col("sst") != F.col("c_sst")) | (F.col("label") != F.col("c_label")))
    assert mismatched.count() == 0
    again = D.read_dataset(spark, D.build_dataset_tables(spark, sf001))
    assert sorted(rows.collect()) == sorted(again.collect())


def test_saved_splits_round_trip(spark, built, tmp_path):
    rows = D.read_dataset(spark, built)
    for split in ("Train", "Val"):
        loaded = dataset_io.load_split(spark, built.splits, split)
        assert sorted(loaded.collect()) == sorted(rows.where(F.col("split") == split).collect())
        file = next(Path(dataset_io.split_location(built.splits, split).removeprefix("file:")).glob("*.parquet"))
        assert set(pq.ParquetFile(file).read(["split"])["split"].to_pylist()) == {split}  # told by each file alone
    with pytest.raises(FileNotFoundError, match="Test"):
        dataset_io.load_split(spark, built.splits, "Test")
    target = str(tmp_path / "copy")
    dataset_io.write_dataset(rows, target)
    dataset_io.write_dataset(rows, target)
    assert spark.read.parquet(f"{target}/dataset").count() == rows.count()


def test_class_presence_fails_naming_the_class(spark):
    readings = spark.createDataFrame([(1, 0), (2, 0)], "reading_id long, label int")
    images = spark.createDataFrame([(1, 0), (2, 1)], "file_id long, label int")
    rows = D.class_presence(readings, images).collect()
    assert {r.label: r.ok for r in rows} == {0: True, 1: False}
    with pytest.raises(D.ClassPresenceError, match="class 1"):
        D.require_classes(rows)


def test_list_images_matches_sql(spark, sf001):
    from tests.oracle import assert_matches_sql
    assert_matches_sql(D.list_coral_images(spark, sf001), D.LIST_IMAGES_SQL, sf001)


def test_csv_splits_round_trip(spark, built, tmp_path):
    rows = D.read_dataset(spark, built)
    _, splits = dataset_io.write_dataset(rows, str(tmp_path / "csv"), fmt="csv")
    back = dataset_io.load_split(spark, splits, "Train", fmt="csv").unionByName(
        dataset_io.load_split(spark, splits, "Val", fmt="csv"))
    assert sorted(back.collect()) == sorted(rows.collect())
