"""Prediction requests: deduplication, validation, features and explanations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.operators.features import scaled_features

READY, MISSING_IMAGE, INVALID_INPUT = "ready", "missing_image", "invalid_input"
REQUEST_VALUES = ("sent_at", "received_at", "image", "sst_c", "ph", "latitude", "longitude",
                  "month", "marine_heatwave")
# Request columns holding each model feature, in model-input order.
REQUEST_FEATURE_COLUMNS = {"sst": "sst_c", "ph": "ph", "lat": "latitude", "lon": "longitude",
                           "month": "month", "heatwave": "marine_heatwave"}
VALID_CHANNELS = (1, 3, 4)


def distinct_requests(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per request_id (repeats are exact copies); ``copies`` when asked.

    Grouping by every column keeps the aggregation a map-side-combined hash
    aggregation (no per-column ``first``).
    """
    if with_copies:
        return raw.groupBy("request_id", *REQUEST_VALUES).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return raw.select("request_id", *REQUEST_VALUES).distinct()


def _bad_double(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def request_status(image: Column | None = None) -> Column:
    """``missing_image``, ``invalid_input`` or ``ready`` for one request row."""
    image = F.col("image") if image is None else image
    bad_inputs = (_bad_double(F.col("sst_c")) | _bad_double(F.col("ph"))
                  | _bad_double(F.col("latitude")) | _bad_double(F.col("longitude"))
                  | F.col("month").isNull() | ~F.col("month").between(1, 12)
                  | F.col("marine_heatwave").isNull())
    h, w, c, data = image["height"], image["width"], image["channels"], image["data"]
    expected = h.cast("long") * w.cast("long") * c.cast("long")
    bad_image = (c.isNull() | ~c.isin(*VALID_CHANNELS) | data.isNull() | h.isNull() | w.isNull()
                 | (F.octet_length(data).cast("long") != expected))
    return (F.when(image.isNull(), F.lit(MISSING_IMAGE))
            .when(F.coalesce(bad_inputs | bad_image, F.lit(True)), F.lit(INVALID_INPUT))
            .otherwise(F.lit(READY)))


def validate(raw: DataFrame) -> DataFrame:
    """Per distinct request: times delivered and status.

    The status is computed on each delivered row, before grouping: copies are
    exact, so every copy has the same status, and the shuffle carries request
    ids and statuses only, never the image bytes.
    """
    return (raw.select("request_id", request_status().alias("status"))
            .groupBy("request_id", "status").agg(F.count(F.lit(1)).cast("int").alias("copies"))
            .select("request_id", "copies", "status"))


# A request received more than this many seconds after it was sent is late.
LATE_AFTER_SECONDS = 60.0


def delay_seconds() -> Column:
    """Seconds between a request's ``sent_at`` and ``received_at``."""
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / F.lit(1e6)


def intake_profile(raw: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per day of receipt: deliveries, distinct requests, repeats, status mix and lateness.

    Like ``validate``, each row is reduced to small values first (day, status,
    delay), so neither aggregation shuffles image bytes; both combine map-side,
    so a request delivered many times or a busy day stays cheap.
    """
    per_request = (raw.select("request_id", F.to_date("received_at").alias("day"),
                              request_status().alias("status"), delay_seconds().alias("delay"))
                   .groupBy("request_id", "day", "status", "delay")
                   .agg(F.count(F.lit(1)).alias("copies")))
    status = F.col("status")
    return per_request.groupBy("day").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated"),
        F.count_if(status == READY).alias("ready"),
        F.count_if(status == MISSING_IMAGE).alias("missing_image"),
        F.count_if(status == INVALID_INPUT).alias("invalid_input"),
        F.count_if(F.col("delay") > F.lit(late_after)).alias("late"),
        F.max("delay").alias("max_delay_seconds"))


def with_features(requests: DataFrame, stats: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Add ``status`` and, for ready rows only, the six scaled model features."""
    feats = scaled_features(stats, flag="heatwave", columns=REQUEST_FEATURE_COLUMNS)
    status = request_status()
    return (requests.withColumn("status", status)
            .withColumn("features", F.when(F.col("status") == READY, feats)))


def explain(scored: DataFrame) -> DataFrame:
    """Serving status and reason codes beside each score."""
    score = F.col("score")
    return scored.select(
        "request_id", "score", S.insight_status(score).alias("status"),
        S.insight_reasons(score, F.col("sst_c"), F.col("ph"), F.col("marine_heatwave")).alias("reasons"))
