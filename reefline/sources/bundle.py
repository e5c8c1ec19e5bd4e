"""Model bundles: parameters and the statistics they were trained with, together.

A bundle is a folder with two Parquet tables: ``params`` in the long layout
``(tensor, i, j, value)`` (weights as output i, input j; the scaling
statistics are tensors too), and ``meta`` with ``(key, value)`` strings such
as the image encoder the model expects.  Saving and loading are plain Spark
writes and reads, so a bundle can live on any shared file system.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.sources.tables import FUSION_PARAMS


class BundleNotFoundError(FileNotFoundError):
    """No bundle at the given location."""


def save_bundle(params: DataFrame, location: str, meta: Mapping[str, str] | None = None) -> str:
    """Write a bundle to ``location`` (which must not exist yet)."""
    spark = params.sparkSession
    params.select(*[F.col(f.name).cast(f.dataType) for f in FUSION_PARAMS.fields]) \
        .write.parquet(f"{location}/params")
    rows = sorted((meta or {}).items())
    spark.createDataFrame(rows, "key string, value string").coalesce(1).write.parquet(f"{location}/meta")
    return location


def load_bundle(spark: SparkSession, location: str) -> tuple[DataFrame, dict[str, str]]:
    """Read a bundle back: its parameter table and its metadata."""
    try:
        meta = {r["key"]: r["value"] for r in spark.read.parquet(f"{location}/meta").collect()}
        params = spark.read.schema(FUSION_PARAMS).parquet(f"{location}/params")
    except AnalysisException as err:
        raise BundleNotFoundError(f"no model bundle at {location}") from err
    return params, meta


def save_threshold(threshold: DataFrame, location: str) -> None:
    """Add a calibrated decision threshold (one row, ``threshold``) to a bundle."""
    threshold.select(F.col("threshold").cast("double"), F.current_timestamp().alias("calibrated_at")) \
        .write.mode("append").parquet(f"{location}/thresholds")


def load_threshold(spark: SparkSession, location: str) -> float:
    """The threshold that a bundle was last calibrated to."""
    try:
        row = spark.read.parquet(f"{location}/thresholds").orderBy(F.desc("calibrated_at")).first()
    except AnalysisException as err:
        raise BundleNotFoundError(f"no calibrated threshold in the model bundle at {location}") from err
    return row["threshold"]
