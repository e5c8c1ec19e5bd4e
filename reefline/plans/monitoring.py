"""Data-quality reports that help decide whether the model inputs can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.operators import drift
from reefline.operators import leakage as L
from reefline.operators import metrics as M
from reefline.operators import readings as R
from reefline.operators import requests as Q
from reefline.operators import sites
from reefline.operators.features import RAW_FEATURES
from reefline.plans import dataset as D
from reefline.plans.readings import DISTINCT_READINGS_SQL
from reefline.sources.tables import read_table

# A photo is flagged when it was scored at least this often and the runs'
# argmax predictions agree with its folder label less than half the time.
MIN_SCORES_FOR_FLAG = 3
AGREEMENT_FLAG_BELOW = 0.5

# Reference SQL (DuckDB dialect) of the weekly heat stress of each site.
SITE_HEAT_STRESS_SQL = DISTINCT_READINGS_SQL + """
, r AS (SELECT site_name, date_trunc('week', obs_day)::DATE AS week_start, month(obs_day) AS month, sst_c, label
        FROM c WHERE reason IS NULL),
b AS (SELECT site_name, max(mean) AS baseline
      FROM (SELECT site_name, month, avg(sst_c) AS mean FROM r GROUP BY ALL) GROUP BY site_name),
w AS (SELECT site_name, week_start, count(*) AS n_readings, count(*) FILTER (WHERE label = 1) AS n_bleached,
             avg(sst_c) AS mean_sst
      FROM r GROUP BY ALL)
SELECT w.*, baseline,
       sum(CASE WHEN mean_sst - baseline >= 0.999999 THEN mean_sst - baseline ELSE 0 END) OVER (
         PARTITION BY site_name ORDER BY week_start
         RANGE BETWEEN INTERVAL 77 DAYS PRECEDING AND CURRENT ROW) AS heating_weeks
FROM w JOIN b USING (site_name)
"""

# Reference SQL of the distance between the readings' and the ready requests' sensor values.
REQUEST_INPUT_DRIFT_SQL = DISTINCT_READINGS_SQL + """
, q AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
v AS (
  SELECT true AS is_reading, unnest([
    {'feature': 'sst', 'value': sst_c}, {'feature': 'ph', 'value': ph}, {'feature': 'lat', 'value': latitude},
    {'feature': 'lon', 'value': longitude}, {'feature': 'month', 'value': month(obs_day)::DOUBLE},
    {'feature': 'heatwave', 'value': marine_heatwave::INTEGER::DOUBLE}], recursive := true)
  FROM c WHERE reason IS NULL
  UNION ALL
  SELECT false, unnest([
    {'feature': 'sst', 'value': sst_c}, {'feature': 'ph', 'value': ph}, {'feature': 'lat', 'value': latitude},
    {'feature': 'lon', 'value': longitude}, {'feature': 'month', 'value': month::DOUBLE},
    {'feature': 'heatwave', 'value': marine_heatwave::INTEGER::DOUBLE}], recursive := true)
  FROM q WHERE NOT coalesce(image IS NULL OR sst_c IS NULL OR isnan(sst_c) OR ph IS NULL OR isnan(ph)
    OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
    OR month IS NULL OR month NOT BETWEEN 1 AND 12 OR marine_heatwave IS NULL
    OR image.channels IS NULL OR image.channels NOT IN (1, 3, 4) OR image.data IS NULL OR image.height IS NULL
    OR image.width IS NULL OR octet_length(image.data) <> image.height::BIGINT * image.width * image.channels, TRUE)),
t AS (
  SELECT feature, count(*) FILTER (WHERE is_reading) OVER (PARTITION BY feature) AS n_readings,
         count(*) FILTER (WHERE NOT is_reading) OVER (PARTITION BY feature) AS n_requests,
         count(*) FILTER (WHERE is_reading) OVER (PARTITION BY feature ORDER BY value) AS readings,
         count(*) FILTER (WHERE NOT is_reading) OVER (PARTITION BY feature ORDER BY value) AS requests
  FROM v WHERE NOT isnan(value))
SELECT feature, any_value(n_readings) AS n_readings, any_value(n_requests) AS n_requests,
       max(abs(readings / n_readings - requests / n_requests)) AS distance
FROM t GROUP BY feature
"""

# Reference SQL (DuckDB dialect) of the daily request intake profile.
REQUEST_INTAKE_PROFILE_SQL = """
WITH r AS (
  SELECT request_id, (received_at AT TIME ZONE 'UTC')::DATE AS day,
         (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay,
         CASE WHEN image IS NULL THEN 'missing_image'
              WHEN coalesce(sst_c IS NULL OR isnan(sst_c) OR ph IS NULL OR isnan(ph)
                   OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
                   OR month IS NULL OR month NOT BETWEEN 1 AND 12 OR marine_heatwave IS NULL
                   OR image.channels IS NULL OR image.channels NOT IN (1, 3, 4)
                   OR image.data IS NULL OR image.height IS NULL OR image.width IS NULL
                   OR octet_length(image.data) <> image.height::BIGINT * image.width * image.channels,
                   TRUE)
              THEN 'invalid_input' ELSE 'ready' END AS status
  FROM scoring_requests),
p AS (SELECT request_id, day, status, delay, count(*) AS copies FROM r
      GROUP BY request_id, day, status, delay)
SELECT day, sum(copies)::BIGINT AS deliveries, count(*) AS requests,
       sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (WHERE status = 'ready') AS ready,
       count(*) FILTER (WHERE status = 'missing_image') AS missing_image,
       count(*) FILTER (WHERE status = 'invalid_input') AS invalid_input,
       count(*) FILTER (WHERE delay > 60) AS late,
       max(delay) AS max_delay_seconds
FROM p GROUP BY day
"""

MONTHLY_READING_PROFILE_SQL = DISTINCT_READINGS_SQL + """
SELECT CAST(month(obs_day) AS INTEGER) AS month, count(*) AS n_readings,
       avg(sst_c) AS mean_sst, avg(ph) AS mean_ph,
       avg(CASE WHEN marine_heatwave THEN 1.0 ELSE 0.0 END) AS heatwave_share,
       avg(label::DOUBLE) AS bleached_share
FROM c WHERE reason IS NULL GROUP BY month(obs_day)
"""

FILE_LABEL_AGREEMENT_SQL = """
WITH u AS (
  SELECT *, CASE WHEN logit_bleached > logit_healthy THEN 1 ELSE 0 END AS predicted
  FROM scored_samples
  WHERE logit_healthy IS NOT NULL AND logit_bleached IS NOT NULL
    AND NOT isnan(logit_healthy) AND NOT isnan(logit_bleached)),
f AS (SELECT file_id, min(label) AS label, count(*) AS n_scores, count(DISTINCT run_id) AS n_runs,
             count(*) FILTER (WHERE predicted = 1) AS bleached_votes,
             avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS agreement
      FROM u GROUP BY file_id)
SELECT *, n_scores >= 3 AND agreement < 0.5 AS suspect FROM f
"""


def monthly_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation month: clean readings, mean SST and pH, heatwave and bleached shares.

    Shows the seasonality that the month feature is meant to carry.
    """
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    return clean.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("sst").alias("mean_sst"), F.avg("ph").alias("mean_ph"),
        F.avg(F.col("heatwave").cast("double")).alias("heatwave_share"),
        F.avg(F.col("label").cast("double")).alias("bleached_share"))


def file_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored photo: how often the runs' argmax agrees with its folder label.

    Photos that many runs call the other class are likely mislabelled; they
    are flagged ``suspect``.
    """
    usable = M.usable_samples(read_table(spark, data_dir, "scored_samples"))
    predicted = S.argmax_class(F.col("logit_healthy"), F.col("logit_bleached"))
    per_file = usable.withColumn("predicted", predicted).groupBy("file_id").agg(
        F.min("label").alias("label"), F.count(F.lit(1)).alias("n_scores"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if(F.col("predicted") == 1).alias("bleached_votes"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("agreement"))
    return per_file.withColumn(
        "suspect", (F.col("n_scores") >= MIN_SCORES_FOR_FLAG) & (F.col("agreement") < AGREEMENT_FLAG_BELOW))


def dataset_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, then count per kind and split the photos and readings
    whose content also occurs in the other split.

    Ids never cross splits by construction; this checks content: identical
    photo bytes under two file names, or one reading entered under two ids.
    Any ``n_items_shared`` above zero means the Val score is partly measured on
    data the model trained on.
    """
    outputs = D.build_dataset_tables(spark, data_dir)
    rows = D.read_dataset(spark, outputs)
    photos = read_table(spark, data_dir, "coral_images").select("file_id", "content")
    clean = spark.read.parquet(outputs.clean_readings)
    items = L.photo_items(rows, photos).unionByName(L.reading_items(rows, clean))
    return L.leakage_summary(items)


def request_intake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of receipt: requests delivered, repeated, their status mix and lateness.

    Watches the scoring service's intake: a rise in repeated deliveries, in
    requests without a usable image or inputs, or in requests arriving more
    than a minute after they were sent points at a failing client or network.
    """
    return Q.intake_profile(read_table(spark, data_dir, "scoring_requests"))


def site_heat_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree heating weeks of each reef site, week by week, beside the bleaching seen there.

    Corals bleach after weeks of water warmer than the warmest month they are
    used to; this shows where such heat has been building up.
    """
    return sites.heat_stress(R.clean_readings(read_table(spark, data_dir, "ocean_readings")))


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor input: how far scored requests have drifted from the readings learned from.

    A model is only trusted on inputs like those it learned from; a distance
    that rises towards 1 says that requests now come from other waters or
    seasons, or in other units.
    """
    clean = R.clean_readings(read_table(spark, data_dir, "ocean_readings"))
    ready = (read_table(spark, data_dir, "scoring_requests").where(Q.request_status() == Q.READY)
             .select("request_id", *Q.REQUEST_FEATURE_COLUMNS.values()).distinct())
    return drift.distribution_distances(clean, ready, RAW_FEATURES, other_columns=Q.REQUEST_FEATURE_COLUMNS) \
        .withColumnsRenamed({"n_one": "n_readings", "n_other": "n_requests"})
