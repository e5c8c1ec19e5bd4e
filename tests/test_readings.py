import pytest

from reefline.plans import readings as jobs

CASES = [
    (jobs.clean_ocean_readings, jobs.CLEAN_READINGS_SQL),
    (jobs.quarantine_ocean_readings, jobs.QUARANTINE_READINGS_SQL),
    (jobs.normalize_severity, jobs.SEVERITY_BY_READING_SQL),
    (jobs.severity_to_label, jobs.SEVERITY_LABEL_COUNTS_SQL),
    (jobs.parse_observation_month, jobs.OBSERVATION_MONTHS_SQL),
    (jobs.site_reading_quality, jobs.SITE_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_readings_match_reference_sql(spark, request, which, job, sql):
    from tests.oracle import assert_matches_sql
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_clean_and_quarantine_partition_all_readings(spark, odd):
    from pyspark.sql import functions as F
    from reefline.sources.tables import read_table
    raw = read_table(spark, odd, "ocean_readings")
    clean = jobs.clean_ocean_readings(spark, odd).select("reading_id")
    bad = jobs.quarantine_ocean_readings(spark, odd).select("reading_id")
    assert clean.join(bad, "reading_id").count() == 0
    assert clean.union(bad).count() == raw.select("reading_id").distinct().count()
    quality = jobs.site_reading_quality(spark, odd)
    assert quality.where(F.col("clean") + F.col("quarantined") != F.col("readings")).count() == 0


def test_merge_is_order_free_and_idempotent(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from reefline.operators.readings import CLEAN_SCHEMA, clean_readings
    from reefline.sources.tables import read_table
    raw = read_table(spark, odd, "ocean_readings")
    loads = [raw.where(F.col("reading_id") % 3 == k) for k in (2, 0, 1)]
    table = str(tmp_path / "tables")
    for load in loads + [loads[0], raw]:
        jobs.merge_load(load, table)
    merged = spark.read.schema(CLEAN_SCHEMA).parquet(f"{table}/clean")
    assert sorted(merged.collect()) == sorted(clean_readings(raw).collect())
    quarantined = spark.read.parquet(f"{table}/quarantine")
    assert quarantined.count() == quarantined.select("reading_id").distinct().count()
