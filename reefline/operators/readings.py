"""Cleaning, labelling and quarantine of raw ocean readings.

A raw reading can be delivered more than once, always as an exact copy.  All
jobs first reduce the delivery log to one row per ``reading_id``
(``distinct_readings``); that aggregation is combined map-side, so even a
reading copied millions of times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.functions.dates import observation_date
from reefline.functions.text import normalize_severity, severity_label

# Sentinel the loggers write for "no SST value".
SST_SENTINEL = -99.0

# Quarantine reasons, in the order they are checked; the first that applies wins.
REJECT_REASONS = ("bad_date", "missing_sst", "missing_ph", "missing_position", "missing_heatwave")

CLEAN_COLUMNS = ("reading_id", "site_name", "obs_date", "month", "sst", "ph", "lat", "lon",
                 "heatwave", "severity", "label")
QUARANTINE_COLUMNS = ("reading_id", "reason", "raw_obs_date")

CLEAN_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("site_name", T.StringType()),
    T.StructField("obs_date", T.DateType()), T.StructField("month", T.IntegerType()),
    T.StructField("sst", T.DoubleType()), T.StructField("ph", T.DoubleType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("heatwave", T.IntegerType()), T.StructField("severity", T.StringType()),
    T.StructField("label", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("raw_obs_date", T.StringType()),
])

_RAW_VALUE_COLUMNS = ("site_name", "obs_date", "sst_c", "ph", "latitude", "longitude",
                      "marine_heatwave", "bleaching_severity")


def distinct_readings(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per ``reading_id``; ``copies`` counts its deliveries when asked.

    Deliveries of one reading are exact copies, so grouping by all value
    columns yields one row per reading_id.  With only grouping keys (and a
    count), the aggregation runs as a hash aggregation with map-side
    combining; NaN values group together.
    """
    if with_copies:
        return raw.groupBy("reading_id", *_RAW_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return raw.select("reading_id", *_RAW_VALUE_COLUMNS).distinct()


def _missing_double(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def reject_reason(obs_day: Column) -> Column:
    """First failing rule of a distinct reading, NULL when every field is usable."""
    sst = F.col("sst_c")
    return (F.when(obs_day.isNull(), F.lit("bad_date"))
            .when(_missing_double(sst) | (sst == F.lit(SST_SENTINEL)), F.lit("missing_sst"))
            .when(_missing_double(F.col("ph")), F.lit("missing_ph"))
            .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing_position"))
            .when(F.col("marine_heatwave").isNull(), F.lit("missing_heatwave")))


def classify_readings(distinct: DataFrame) -> DataFrame:
    """Typed, cleaned columns of each distinct reading plus its ``reason``.

    ``reason`` is NULL for a clean reading.  Extra input columns (such as
    ``copies``) are kept.
    """
    obs_day = observation_date(F.col("obs_date"))
    severity = normalize_severity(F.col("bleaching_severity"))
    return (distinct
            .withColumn("obs_day", obs_day)
            .withColumn("reason", reject_reason(F.col("obs_day")))
            .withColumn("severity", severity)
            .withColumn("label", severity_label(F.col("severity"))))


def clean_rows(classified: DataFrame) -> DataFrame:
    """Clean readings with the table's column names and types."""
    return (classified.where(F.col("reason").isNull())
            .select("reading_id", "site_name",
                    F.col("obs_day").alias("obs_date"),
                    F.month("obs_day").alias("month"),
                    F.col("sst_c").alias("sst"), "ph",
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                    F.col("marine_heatwave").cast("int").alias("heatwave"),
                    "severity", "label"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected readings with the first reason they fail and the raw date."""
    return (classified.where(F.col("reason").isNotNull())
            .select("reading_id", "reason", F.col("obs_date").alias("raw_obs_date")))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Raw delivery log -> one clean, typed, labelled row per usable reading."""
    return clean_rows(classify_readings(distinct_readings(raw)))


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Raw delivery log -> one row per rejected reading with its reason."""
    return quarantine_rows(classify_readings(distinct_readings(raw)))


def severity_by_reading(raw: DataFrame) -> DataFrame:
    """Raw and cleaned severity of each distinct reading."""
    return (raw.select("reading_id", F.col("bleaching_severity").alias("raw")).distinct()
            .select("reading_id", "raw", normalize_severity(F.col("raw")).alias("severity")))


def severity_label_counts(raw: DataFrame) -> DataFrame:
    """Distinct readings per cleaned severity and the label it maps to."""
    return (severity_by_reading(raw)
            .groupBy("severity").agg(F.count(F.lit(1)).alias("n_readings"))
            .select("severity", severity_label(F.col("severity")).alias("label"), "n_readings"))


def observation_months(raw: DataFrame) -> DataFrame:
    """Validity and month of each distinct reading's typed date."""
    day = observation_date(F.col("obs_date"))
    return (raw.select("reading_id", "obs_date").distinct()
            .select("reading_id", day.isNotNull().alias("valid"), F.month(day).alias("month")))


def site_quality(raw: DataFrame) -> DataFrame:
    """Per site: delivered rows, distinct readings, clean, quarantined, bleached.

    One shuffle by ``reading_id`` (deduplication and copy counts), then a
    map-side-combined aggregation by site, which keeps a hot site cheap.
    """
    classified = classify_readings(distinct_readings(raw, with_copies=True))
    clean = F.col("reason").isNull()
    return (classified.groupBy("site_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(clean).alias("clean"),
        F.count_if(~clean).alias("quarantined"),
        F.count_if(clean & (F.col("label") == 1)).alias("bleached")))
