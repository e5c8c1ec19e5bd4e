"""Declared schemas of the survey tables and a reader for them.

Every table is read with its schema declared, so that a job never depends on
inference and a stream can read the same files.  Parquet column pruning and
filter pushdown apply as usual: select the columns a job needs right after the
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OCEAN_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("obs_date", T.StringType()),
    T.StructField("sst_c", T.DoubleType()),
    T.StructField("ph", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("marine_heatwave", T.BooleanType()),
    T.StructField("bleaching_severity", T.StringType()),
    T.StructField("remarks", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CORAL_IMAGES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

REQUEST_IMAGE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("image", REQUEST_IMAGE),
    T.StructField("sst_c", T.DoubleType()),
    T.StructField("ph", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("marine_heatwave", T.BooleanType()),
])

SCORED_SAMPLES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logit_healthy", T.DoubleType()),
    T.StructField("logit_bleached", T.DoubleType()),
])

TRAINING_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_acc", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

FUSION_PARAMS = T.StructType([
    T.StructField("tensor", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ocean_readings": OCEAN_READINGS,
    "coral_images": CORAL_IMAGES,
    "scoring_requests": SCORING_REQUESTS,
    "scored_samples": SCORED_SAMPLES,
    "training_history": TRAINING_HISTORY,
    "fusion_params": FUSION_PARAMS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
