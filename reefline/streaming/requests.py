"""Streaming triage and scoring of prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.operators import network as N
from reefline.operators import requests as Q
from reefline.plans.scoring import predict_requests
from reefline.session import new_run_dir
from reefline.sources.tables import SCORING_REQUESTS, read_table
from reefline.streaming.sinks import read_appended, source_glob, write_batch_once

TRIAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("features", T.ArrayType(T.FloatType())),
])
PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("insight", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
])


def distinct_request_stream(spark, source, max_files_per_trigger):
    reader = spark.readStream.schema(SCORING_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # No watermark: a late or repeated delivery is still recognised by request_id.
    return reader.parquet(source).dropDuplicates(["request_id"])


def start_triage_stream(spark: SparkSession, source: str, out: str, checkpoint: str, arrays,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream tagging each distinct request and scaling features of ready ones.

    The file sink's own log makes the output exactly-once across restarts.
    """
    tagged = Q.with_features(distinct_request_stream(spark, source, max_files_per_trigger),
                             N.env_stats(arrays)).select("request_id", "received_at", "status", "features")
    writer = tagged.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", out).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def triage_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and scaled features of each distinct request, from a request stream."""
    arrays = N.collect_params(read_table(spark, data_dir, "fusion_params"))
    run = new_run_dir(spark, "triage_requests")
    query = start_triage_stream(spark, source_glob(data_dir, "scoring_requests"), f"{run}/triage",
                                f"{run}/checkpoint", arrays)
    query.awaitTermination()
    return spark.read.schema(TRIAGE_SCHEMA).parquet(f"{run}/triage")


def start_prediction_stream(spark: SparkSession, source: str, table: str, checkpoint: str, arrays,
                            encoder: str | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream answering each distinct request as the batch job does."""
    requests = distinct_request_stream(spark, source, max_files_per_trigger)
    stats = N.env_stats(arrays)
    params = N.broadcast_params(spark, arrays)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(predict_requests(batch, params, encoder, stats), table, batch_id)

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def predict_bleaching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving answers of requests read as a stream; equal to the batch job's."""
    arrays = N.collect_params(read_table(spark, data_dir, "fusion_params"))
    run = new_run_dir(spark, "predict_stream")
    query = start_prediction_stream(spark, source_glob(data_dir, "scoring_requests"),
                                    f"{run}/predictions", f"{run}/checkpoint", arrays)
    query.awaitTermination()
    return read_appended(spark, f"{run}/predictions", PREDICTION_SCHEMA)
