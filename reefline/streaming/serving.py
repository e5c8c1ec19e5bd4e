"""Serving a saved model to arriving requests, at its calibrated threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.operators import images as I
from reefline.operators import requests as Q
from reefline.operators import training as TR
from reefline.plans.training import load_head, saved_encoder
from reefline.session import new_run_dir
from reefline.sources.bundle import load_threshold
from reefline.streaming.requests import distinct_request_stream
from reefline.streaming.sinks import read_appended, write_batch_once

SERVED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("bleached", T.BooleanType()),
])


@dataclass(frozen=True)
class ServedModel:
    """A model read from its bundle once, with the threshold it decides at."""
    head: TR.HeadModel
    stats: dict[str, tuple[float, float]]
    encoder: str | None
    threshold: float


def load_served_model(spark: SparkSession, bundle: str, threshold: float | None = None) -> ServedModel:
    """The model at ``bundle``, deciding at ``threshold`` or else at its last calibrated one.

    Fails naming the location when there is no bundle, or no threshold for it.
    """
    head, stats, meta = load_head(spark, bundle)
    return ServedModel(head, stats, saved_encoder(meta),
                       load_threshold(spark, bundle) if threshold is None else float(threshold))


def serve(requests: DataFrame, model: ServedModel) -> DataFrame:
    """``request_id, status, score, threshold, bleached`` of distinct requests, in one narrow pass.

    Requests that are not ready, and ready ones whose image has no pixels, get
    neither score nor decision.
    """
    image = F.when(F.col("status") == Q.READY, F.col("image"))
    staged = Q.with_features(requests, model.stats).select(
        "request_id", "status", "features", *[image[c].alias(c) for c in ("height", "width", "channels", "data")])
    embedded = I.transform_images(staged, I.EVAL_STEPS, output="embedding", keep=("request_id", "status", "features"),
                                  encoder=model.encoder, raw_input=True)
    x = F.concat(F.col("embedding").cast("array<double>"), F.col("features").cast("array<double>"))
    scored = embedded.select("request_id", "status", F.when(F.col("embedding").isNotNull(), TR.score(x, model.head)).alias("score"))
    return scored.withColumn("threshold", F.lit(model.threshold)).withColumn("bleached", F.col("score") >= model.threshold)


def start_serving(spark: SparkSession, source: str, table: str, checkpoint: str, model: ServedModel,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Answer each distinct request of a stream of files once, into ``table``.

    The stream's state holds the ids of requests seen and nothing else.  After
    a stop, the same ``checkpoint`` goes on without losing or repeating any.
    """
    requests = distinct_request_stream(spark, source, max_files_per_trigger)
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch_once(serve(batch, model), table, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def serve_saved_model(spark: SparkSession, source: str, bundle: str, threshold: float | None = None) -> DataFrame:
    """Answers of the model saved at ``bundle`` to all requests now in ``source``."""
    run = new_run_dir(spark, "served_requests")
    start_serving(spark, source, f"{run}/answers", f"{run}/checkpoint",
                  load_served_model(spark, bundle, threshold)).awaitTermination()
    return read_appended(spark, f"{run}/answers", SERVED_SCHEMA)
