"""Running validation accuracy and loss per training run, from a stream of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.functions import scores as S
from reefline.operators.metrics import usable_samples
from reefline.session import new_run_dir
from reefline.sources.tables import SCORED_SAMPLES
from reefline.streaming.sinks import read_latest, source_glob, write_batch_once

CLASS_TOTALS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("label", T.IntegerType()),
    T.StructField("n_c", T.LongType()), T.StructField("correct_c", T.LongType()),
    T.StructField("nll_c", T.DoubleType()),
])


def start_accuracy_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream keeping per (run, label) counts, correct counts and summed loss.

    Each score_id is counted once (deduplicated in the checkpointed state);
    per-class totals are enough to recompute accuracy and the class-weighted
    loss of a run at any time.
    """
    reader = spark.readStream.schema(SCORED_SAMPLES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lh, lb = F.col("logit_healthy"), F.col("logit_bleached")
    totals = (usable_samples(reader.parquet(source)).dropDuplicates(["score_id"])
              .groupBy("run_id", "label")
              .agg(F.count(F.lit(1)).alias("n_c"),
                   F.count_if(S.argmax_class(lh, lb) == F.col("label")).alias("correct_c"),
                   F.sum(S.class_nll(lh, lb, F.col("label"))).alias("nll_c")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_accuracy(class_totals: DataFrame) -> DataFrame:
    """Per run: n, n_correct, accuracy (percent) and class-weighted loss."""
    runs = class_totals.groupBy("run_id").agg(F.sum("n_c").alias("n"), F.sum("correct_c").alias("n_correct"))
    weighted = class_totals.join(runs, "run_id").groupBy("run_id").agg(
        (F.sum(F.col("n") / F.col("n_c") * F.col("nll_c"))
         / F.sum(F.col("n") / F.col("n_c") * F.col("n_c"))).alias("loss"))
    return (runs.join(weighted, "run_id")
            .select("run_id", F.col("n").cast("bigint").alias("n"),
                    F.col("n_correct").cast("bigint").alias("n_correct"),
                    (F.lit(100.0) * F.col("n_correct") / F.col("n")).alias("accuracy"), "loss"))


def stream_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run accuracy and loss kept current from scored samples read as a stream."""
    run = new_run_dir(spark, "stream_run_accuracy")
    query = start_accuracy_stream(spark, source_glob(data_dir, "scored_samples"),
                                  f"{run}/totals", f"{run}/checkpoint")
    query.awaitTermination()
    return run_accuracy(read_latest(spark, f"{run}/totals", CLASS_TOTALS_SCHEMA, ["run_id", "label"]))
