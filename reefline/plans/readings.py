"""Jobs over the ocean-readings delivery log: cleaning, quarantine, quality."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import readings as ops
from reefline.session import new_run_dir
from reefline.sources.files import path_exists
from reefline.sources.tables import read_table

# Reference SQL (DuckDB dialect) of the cleaning rules, over a view named
# ocean_readings.  ``DISTINCT_READINGS_SQL`` is shared by the statements below.
DISTINCT_READINGS_SQL = r"""
WITH d AS (SELECT DISTINCT ON (reading_id) * FROM ocean_readings),
s AS (
  SELECT d.*,
    CASE WHEN regexp_full_match(obs_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_cast(substr(obs_date, 1, 10) AS DATE) END AS obs_day,
    CASE WHEN bleaching_severity IS NULL OR bleaching_severity IN ('', '#N/A', '#N/A N/A',
           '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
           'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'None'
         ELSE array_to_string(list_transform(
           regexp_extract_all(regexp_replace(bleaching_severity,
             '^[\t\n\x0B\f\r\x85\p{Z}]+|[\t\n\x0B\f\r\x85\p{Z}]+$', '', 'g'), '\p{L}+|\P{L}+'),
           lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END),
           '') END AS severity
  FROM d),
c AS (
  SELECT s.*,
    CASE WHEN obs_day IS NULL THEN 'bad_date'
         WHEN sst_c IS NULL OR isnan(sst_c) OR sst_c = -99.0 THEN 'missing_sst'
         WHEN ph IS NULL OR isnan(ph) THEN 'missing_ph'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_position'
         WHEN marine_heatwave IS NULL THEN 'missing_heatwave' END AS reason,
    CASE WHEN severity = 'None' THEN 0 ELSE 1 END AS label
  FROM s)
"""

CLEAN_READINGS_SQL = DISTINCT_READINGS_SQL + """
SELECT reading_id, site_name, obs_day AS obs_date, CAST(month(obs_day) AS INTEGER) AS month,
       sst_c AS sst, ph, latitude AS lat, longitude AS lon,
       CAST(marine_heatwave AS INTEGER) AS heatwave, severity, label
FROM c WHERE reason IS NULL
"""

QUARANTINE_READINGS_SQL = DISTINCT_READINGS_SQL + """
SELECT reading_id, reason, obs_date AS raw_obs_date FROM c WHERE reason IS NOT NULL
"""

SEVERITY_BY_READING_SQL = DISTINCT_READINGS_SQL + """
SELECT reading_id, bleaching_severity AS raw, severity FROM c
"""

SEVERITY_LABEL_COUNTS_SQL = DISTINCT_READINGS_SQL + """
SELECT severity, CASE WHEN severity = 'None' THEN 0 ELSE 1 END AS label, count(*) AS n_readings
FROM c GROUP BY severity
"""

OBSERVATION_MONTHS_SQL = DISTINCT_READINGS_SQL + """
SELECT reading_id, obs_day IS NOT NULL AS valid, CAST(month(obs_day) AS INTEGER) AS month FROM c
"""

SITE_QUALITY_SQL = DISTINCT_READINGS_SQL + """
, copies AS (SELECT reading_id, count(*) AS n FROM ocean_readings GROUP BY reading_id)
SELECT site_name, sum(copies.n)::BIGINT AS rows, count(*) AS readings,
       count(*) FILTER (WHERE reason IS NULL) AS clean,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       count(*) FILTER (WHERE reason IS NULL AND label = 1) AS bleached
FROM c JOIN copies USING (reading_id) GROUP BY site_name
"""


def write_clean_and_quarantine(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Clean a delivery log and write the clean and quarantine tables.

    The classified readings are persisted so that both tables come from one
    deduplicating shuffle.  Returns the two table locations.
    """
    classified = ops.classify_readings(ops.distinct_readings(raw)).persist(
        StorageLevel.MEMORY_AND_DISK)
    clean_path, quarantine_path = f"{out_dir}/clean_readings", f"{out_dir}/quarantine_readings"
    try:
        ops.clean_rows(classified).write.parquet(clean_path)
        ops.quarantine_rows(classified).write.parquet(quarantine_path)
    finally:
        classified.unpersist()
    return clean_path, quarantine_path


def clean_ocean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings table: one valid, typed, labelled row per reading.

    Writes the clean and the quarantine table to a fresh run folder and
    returns the clean table as written.
    """
    raw = read_table(spark, data_dir, "ocean_readings")
    clean_path, _ = write_clean_and_quarantine(raw, new_run_dir(spark, "clean_readings"))
    return spark.read.parquet(clean_path)


def quarantine_ocean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected reading once, with the first rule it fails."""
    return ops.quarantined_readings(read_table(spark, data_dir, "ocean_readings"))


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned bleaching severity of each distinct reading."""
    return ops.severity_by_reading(read_table(spark, data_dir, "ocean_readings"))


def severity_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per cleaned severity, with the class label it maps to."""
    return ops.severity_label_counts(read_table(spark, data_dir, "ocean_readings"))


def parse_observation_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each reading's typed date is valid, and its month."""
    return ops.observation_months(read_table(spark, data_dir, "ocean_readings"))


def site_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reef site: delivered, distinct, clean, quarantined and bleached readings."""
    return ops.site_quality(read_table(spark, data_dir, "ocean_readings"))


def merge_load(load: DataFrame, table_dir: str) -> None:
    """Merge one load of raw readings into the clean and quarantine tables.

    Insert-only upsert keyed by reading_id: readings already in either table
    are left as they are, new valid readings are appended to ``clean`` and
    new rejects to ``quarantine``.  Merging the same load again adds nothing.
    """
    spark = load.sparkSession
    clean_path, quarantine_path = f"{table_dir}/clean", f"{table_dir}/quarantine"
    known = None
    for path, schema in ((clean_path, ops.CLEAN_SCHEMA), (quarantine_path, ops.QUARANTINE_SCHEMA)):
        if path_exists(spark, path):
            keys = spark.read.schema(schema).parquet(path).select("reading_id")
            known = keys if known is None else known.unionByName(keys)
    classified = ops.classify_readings(ops.distinct_readings(load))
    if known is not None:
        classified = classified.join(known, "reading_id", "left_anti")
    new = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ops.clean_rows(new).write.mode("append").parquet(clean_path)
        ops.quarantine_rows(new).write.mode("append").parquet(quarantine_path)
    finally:
        new.unpersist()


def merge_clean_readings(spark: SparkSession, data_dir: str, n_loads: int = 4) -> DataFrame:
    """Merge the readings log into the clean table in successive loads.

    Loads are contiguous ranges of ``loaded_at`` years (at most ``n_loads``),
    merged in time order.  A row without ``loaded_at`` belongs to no load and
    fails the job.  Returns the clean table after all loads.
    """
    raw = read_table(spark, data_dir, "ocean_readings")
    table_dir = f"{new_run_dir(spark, 'merged_readings')}/tables"
    found = {r[0] for r in raw.select(F.year("loaded_at")).distinct().collect()}
    if None in found:
        raise ValueError("ocean_readings holds rows without loaded_at, which belong to no load")
    years = sorted(found)
    size = max(1, -(-len(years) // n_loads))
    ranges = [(years[i], years[min(i + size, len(years)) - 1]) for i in range(0, len(years), size)]
    for first, last in ranges:
        start, end = f"{first}-01-01 00:00:00", f"{last + 1}-01-01 00:00:00"
        load = raw.where((F.col("loaded_at") >= F.to_timestamp(F.lit(start)))
                         & (F.col("loaded_at") < F.to_timestamp(F.lit(end))))
        merge_load(load, table_dir)
    return spark.read.schema(ops.CLEAN_SCHEMA).parquet(f"{table_dir}/clean")
