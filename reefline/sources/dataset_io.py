"""Writing and reading the built dataset and its Train / Val splits."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATASET_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("sst", T.DoubleType()),
    T.StructField("ph", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("heatwave", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType()),
])
DATASET_COLUMNS = tuple(DATASET_SCHEMA.fieldNames())


def conform(df: DataFrame) -> DataFrame:
    """Select the dataset columns in order with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DATASET_SCHEMA.fields])


_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").format(fmt)
    return writer.options(**_CSV_OPTIONS) if fmt == "csv" else writer


def _reader(spark: SparkSession, schema: T.StructType, fmt: str):
    reader = spark.read.schema(schema).format(fmt)
    return reader.options(**_CSV_OPTIONS) if fmt == "csv" else reader


def write_dataset(df: DataFrame, out_dir: str, fmt: str = "parquet") -> tuple[str, str]:
    """Write the whole dataset and, separately, one folder per split.

    ``fmt`` is ``parquet`` or ``csv`` (with a header row).  Both outputs
    replace whatever was at ``out_dir/dataset`` and ``out_dir/splits`` before,
    so running twice leaves the content of one run.  Returns the two locations.
    """
    whole, splits = f"{out_dir}/dataset", f"{out_dir}/splits"
    rows = conform(df)
    _writer(rows, fmt).save(whole)
    written = _reader(rows.sparkSession, DATASET_SCHEMA, fmt).load(whole)
    # The folders are named by a copy of the column, so that each file still holds its split.
    _writer(written.withColumn("part", F.col("split")), fmt).partitionBy("part").save(splits)
    return whole, splits


def split_location(splits_dir: str, split: str) -> str:
    return f"{splits_dir}/part={split}"


def load_split(spark: SparkSession, splits_dir: str, split: str, fmt: str = "parquet") -> DataFrame:
    """Read one saved split with the dataset's schema; fail naming a missing one."""
    location = split_location(splits_dir, split)
    try:
        rows = _reader(spark, DATASET_SCHEMA, fmt).load(location)
        rows.limit(0).collect()
    except AnalysisException as err:
        raise FileNotFoundError(f"saved split {split!r} not found at {location}") from err
    return rows
