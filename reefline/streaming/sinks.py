"""Micro-batch table sinks and readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.sources.files import path_exists

BATCH_COLUMN = "batch_id"


def write_batch_once(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``table/batch_id=<id>`` exactly once.

    A committed batch (its ``_SUCCESS`` marker exists) is not written again; an
    uncommitted attempt left by a failure is replaced.
    """
    target = f"{table}/{BATCH_COLUMN}={batch_id}"
    if path_exists(df.sparkSession, f"{target}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(target)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch_once`` with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of an append-only batch table."""
    return read_batches(spark, table, schema).drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Rows of an update table: per key, the row of the latest batch."""
    rows = read_batches(spark, table, schema)
    latest = F.max_by(F.struct(*[c for c in schema.fieldNames() if c not in keys]), BATCH_COLUMN)
    return rows.groupBy(*keys).agg(latest.alias("__row")).select(*keys, "__row.*")


def source_glob(data_dir: str, name: str) -> str:
    """Glob naming table ``name`` in ``data_dir``, whether it is one file or a folder.

    A file stream source needs a folder or a glob; a glob also matches a
    single Parquet file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
