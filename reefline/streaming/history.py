"""Streaming reconciliation of the trainer's per-epoch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.operators.history import HISTORY_VALUES
from reefline.session import new_run_dir
from reefline.sources.tables import TRAINING_HISTORY
from reefline.streaming.sinks import read_latest, source_glob, write_batch_once

RECONCILED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("epoch", T.IntegerType()),
    T.StructField("lr", T.DoubleType()), T.StructField("train_loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()), T.StructField("train_acc", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("versions", T.IntegerType()),
])


def start_history_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream that upserts one row per (run_id, epoch).

    Exact copies are dropped by (run_id, epoch, logged_at); the aggregation
    state keeps, per key, the write with the latest ``logged_at`` and the
    number of distinct writes.  Each micro-batch emits the keys it changed.
    """
    reader = spark.readStream.schema(TRAINING_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = (reader.parquet(source)
               .dropDuplicates(["run_id", "epoch", "logged_at"])
               .groupBy("run_id", "epoch")
               .agg(F.max(F.struct("logged_at", *HISTORY_VALUES)).alias("latest"),
                    F.count(F.lit(1)).cast("int").alias("versions"))
               .select("run_id", "epoch", *[F.col(f"latest.{c}").alias(c) for c in HISTORY_VALUES],
                       F.col("latest.logged_at").alias("logged_at"), "versions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def reconciled_table(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, RECONCILED_SCHEMA, ["run_id", "epoch"])


def stream_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciled training log maintained from the log read as a stream."""
    run = new_run_dir(spark, "stream_training_history")
    query = start_history_stream(spark, source_glob(data_dir, "training_history"),
                                 f"{run}/history", f"{run}/checkpoint")
    query.awaitTermination()
    return reconciled_table(spark, f"{run}/history")
