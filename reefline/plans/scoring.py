"""Serving jobs: validating requests and scoring them with the stored network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.operators import images as I
from reefline.operators import network as N
from reefline.operators import requests as Q
from reefline.operators.features import scaled_features
from reefline.session import new_run_dir
from reefline.sources.bundle import load_bundle, save_bundle
from reefline.sources.tables import read_table

# Reference SQL (DuckDB dialect).
VALIDATE_REQUESTS_SQL = """
WITH d AS (SELECT request_id, count(*)::INTEGER AS copies, any_value(image) AS image,
                  any_value(sst_c) AS sst_c, any_value(ph) AS ph, any_value(latitude) AS latitude,
                  any_value(longitude) AS longitude, any_value(month) AS month,
                  any_value(marine_heatwave) AS marine_heatwave
           FROM scoring_requests GROUP BY request_id)
SELECT request_id, copies,
  CASE WHEN image IS NULL THEN 'missing_image'
       WHEN coalesce(sst_c IS NULL OR isnan(sst_c) OR ph IS NULL OR isnan(ph)
            OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
            OR month IS NULL OR month NOT BETWEEN 1 AND 12 OR marine_heatwave IS NULL
            OR image.channels IS NULL OR image.channels NOT IN (1, 3, 4)
            OR image.data IS NULL OR image.height IS NULL OR image.width IS NULL
            OR octet_length(image.data) <> image.height::BIGINT * image.width * image.channels, TRUE)
       THEN 'invalid_input' ELSE 'ready' END AS status
FROM d
"""

PARAMETER_CHECKSUMS_SQL = """
SELECT tensor, (max(i) + 1)::INTEGER AS n_rows, (max(j) + 1)::INTEGER AS n_cols,
       count(*) AS n_values, sum(value) AS value_sum, sum(abs(value)) AS abs_sum
FROM fusion_params GROUP BY tensor
"""


def _ready_rows(requests_log: DataFrame) -> DataFrame:
    """Delivered rows of ready requests, spread by ``request_id`` over the cores
    when the log has fewer splits than cores (``requests_log`` is a file scan).

    Deduplication by all columns is then satisfied by that partitioning, so
    request images are shuffled at most once and their scoring runs on every
    core.  Copies are exact, so readiness can be decided per delivered row.
    """
    return I.spread_for_python(requests_log.where(Q.request_status() == Q.READY), "request_id")


def _network(spark: SparkSession, data_dir: str):
    return N.collect_params(read_table(spark, data_dir, "fusion_params"))


def validate_fusion_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and sanity of every tensor the network needs; fails when any is bad."""
    report = N.validate_params(read_table(spark, data_dir, "fusion_params"))
    rows = report.collect()
    N.require_valid(rows)
    return report


def parameter_checksums(params: DataFrame) -> DataFrame:
    """Per tensor: shape, number of values, sum and absolute sum."""
    return params.groupBy("tensor").agg(
        (F.max("i") + 1).cast("int").alias("n_rows"), (F.max("j") + 1).cast("int").alias("n_cols"),
        F.count(F.lit(1)).alias("n_values"), F.sum("value").alias("value_sum"),
        F.sum(F.abs("value")).alias("abs_sum"))


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored network as a bundle, reload it, and report per-tensor checksums."""
    location = f"{new_run_dir(spark, 'bundle')}/network"
    save_bundle(read_table(spark, data_dir, "fusion_params"), location, {"kind": "fusion_network"})
    params, _ = load_bundle(spark, location)
    return parameter_checksums(params)


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request once: copies delivered and whether it can be scored."""
    return Q.validate(read_table(spark, data_dir, "scoring_requests"))


def ready_requests_with_features(spark: SparkSession, data_dir: str, arrays=None) -> DataFrame:
    arrays = arrays if arrays is not None else _network(spark, data_dir)
    ready = _ready_rows(read_table(spark, data_dir, "scoring_requests"))
    return Q.with_features(Q.distinct_requests(ready), N.env_stats(arrays))


def tabular_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-value sensor embedding of each ready request, from the stored network.

    Readiness is decided on each delivered row (copies are exact), so only
    the sensor columns of ready rows are deduplicated; image bytes are read
    for the check but never shuffled.
    """
    arrays = _network(spark, data_dir)
    feats = scaled_features(N.env_stats(arrays), flag="heatwave", columns=Q.REQUEST_FEATURE_COLUMNS)
    ready = (read_table(spark, data_dir, "scoring_requests").where(Q.request_status() == Q.READY)
             .select("request_id", *Q.REQUEST_FEATURE_COLUMNS.values()).distinct()
             .select("request_id", feats.alias("features")))
    return N.tabular_embedding(ready, arrays).select("request_id", "env_embedding")


def score_requests(requests: DataFrame, arrays, encoder: str | None = None) -> DataFrame:
    """Logits and score of ready requests: image encoder + sensor branch + fusion head.

    ``requests`` holds ready rows with ``features`` and the raw ``image`` struct.
    """
    flat = requests.select("*", F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                           F.col("image.channels").alias("channels"), F.col("image.data").alias("data"))
    keep = [c for c in requests.columns if c != "image"]
    embedded = I.transform_images(flat, I.EVAL_STEPS, output="embedding", keep=keep,
                                  encoder=encoder, raw_input=True)
    params = N.broadcast_params(requests.sparkSession, arrays) if isinstance(arrays, dict) else arrays
    return N.network_scores(embedded.withColumnRenamed("embedding", "image_embedding"), params)


def fusion_head_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and bleaching score of each ready request from the stored fusion layers."""
    arrays = _network(spark, data_dir)
    ready = ready_requests_with_features(spark, data_dir, arrays).select("request_id", "features", "image")
    return score_requests(ready, arrays).select("request_id", "logit_healthy", "logit_bleached", "score")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving status and reason codes beside each ready request's score."""
    arrays = _network(spark, data_dir)
    ready = ready_requests_with_features(spark, data_dir, arrays).select(
        "request_id", "features", "image", "sst_c", "ph", "marine_heatwave")
    return Q.explain(score_requests(ready, arrays))


def answers(scored: DataFrame) -> DataFrame:
    """Serving answers from requests with ``status``, ``p_healthy`` and ``score``.

    A request with a score gets a class-probability map, the serving status
    and reason codes; any other keeps its request status alone.
    """
    score = F.col("score")

    def if_scored(value: Column) -> Column:
        return F.when(score.isNotNull(), value)

    return scored.select(
        "request_id", "received_at", "status", "score",
        if_scored(S.class_probability_map(F.col("p_healthy"), score)).alias("probabilities"),
        if_scored(S.insight_status(score)).alias("insight"),
        if_scored(S.insight_reasons(score, F.col("sst_c"), F.col("ph"), F.col("marine_heatwave"))).alias("reasons"))


READY_COLUMNS = ("request_id", "received_at", "status", "features", "image", "sst_c", "ph",
                 "marine_heatwave")


def staged_requests(requests: DataFrame, stats: dict) -> DataFrame:
    """Requests with their status and scaled features; only ready ones keep their image."""
    staged = Q.with_features(requests, stats)
    return staged.withColumn("image", F.when(F.col("status") == Q.READY, F.col("image"))).select(*READY_COLUMNS)


def predict_requests(requests: DataFrame, arrays, encoder: str | None = None,
                     stats: dict | None = None) -> DataFrame:
    """Serving answer for every distinct request, scored by the stored network.

    All requests go through one narrow pass, so each is read once.  Those that
    aren't ready, or whose image has no pixels, get no score.
    """
    return answers(score_requests(staged_requests(requests, stats or N.env_stats(arrays)), arrays, encoder))


def predict_request_log(requests_log: DataFrame, arrays, encoder: str | None = None,
                        stats: dict | None = None) -> DataFrame:
    """Serving answer for every distinct request of a delivery log (copies exact).

    Equal to ``predict_requests`` on the deduplicated log, but only ready
    requests carry their images through deduplication; the others are listed
    from their ids, receipt times and statuses alone.
    """
    ready = Q.with_features(Q.distinct_requests(_ready_rows(requests_log)),
                            stats or N.env_stats(arrays)).select(*READY_COLUMNS)
    answered = answers(score_requests(ready, arrays, encoder))
    others = (requests_log.select("request_id", "received_at", Q.request_status().alias("status"))
              .where(F.col("status") != Q.READY).distinct())
    return answered.unionByName(others, allowMissingColumns=True)


def predict_bleaching_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a table of requests with probabilities and an explanation per request."""
    arrays = _network(spark, data_dir)
    return predict_request_log(read_table(spark, data_dir, "scoring_requests"), arrays)
