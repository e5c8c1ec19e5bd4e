"""Streams over a table split into several files, stopped and restarted midway,
must end with exactly the batch jobs' rows."""

import pytest
from pyspark.sql import functions as F

from reefline.operators import history as H
from reefline.operators import metrics as M
from reefline.operators import readings as R
from reefline.sources.tables import read_table
from reefline.streaming import accuracy, history, quality, readings
from reefline.streaming.sinks import read_latest


def _split_files(spark, data_dir, name, folder, parts=4):
    """Write the table's rows, in their order, as ``parts`` files (same rows, more files)."""
    df = read_table(spark, data_dir, name).withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    paths = []
    for k in range(parts):
        path = f"{folder}/src_{k}"
        df.where(F.col("__i") % parts == k).drop("__i").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths, n


def _run_in_two_halves(spark, tmp_path, data_dir, name, start):
    tmp_path.mkdir(parents=True, exist_ok=True)
    paths, _ = _split_files(spark, data_dir, name, str(tmp_path / "parts"))
    live = tmp_path / "live"
    live.mkdir()
    import shutil
    for p in paths[:2]:
        shutil.copytree(p, live / p.rsplit("/", 1)[1])
    start(str(live), str(tmp_path / "cp")).awaitTermination()
    for p in paths[2:]:
        shutil.copytree(p, live / p.rsplit("/", 1)[1])
    start(str(live), str(tmp_path / "cp")).awaitTermination()


def test_clean_readings_stream_equals_batch(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    _run_in_two_halves(spark, tmp_path, odd, "ocean_readings",
                       lambda src, cp: readings.start_clean_readings_stream(
                           spark, f"{src}/*", out, cp, max_files_per_trigger=1))
    raw = read_table(spark, odd, "ocean_readings")
    assert sorted(readings.clean_table(spark, out).collect()) == sorted(R.clean_readings(raw).collect())
    assert sorted(readings.quarantine_table(spark, out).collect()) == sorted(R.quarantined_readings(raw).collect())


def test_history_stream_equals_batch(spark, odd, tmp_path):
    table = str(tmp_path / "history")
    _run_in_two_halves(spark, tmp_path, odd, "training_history",
                       lambda src, cp: history.start_history_stream(spark, f"{src}/*", table, cp,
                                                                    max_files_per_trigger=1))
    want = H.reconcile(read_table(spark, odd, "training_history"))
    got = history.reconciled_table(spark, table).select(*want.columns)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_accuracy_stream_equals_batch(spark, sf001, tmp_path):
    table = str(tmp_path / "totals")
    _run_in_two_halves(spark, tmp_path, sf001, "scored_samples",
                       lambda src, cp: accuracy.start_accuracy_stream(spark, f"{src}/*", table, cp,
                                                                      max_files_per_trigger=1))
    samples = read_table(spark, sf001, "scored_samples")
    acc = {r.run_id: r for r in M.accuracy_by_run(M.argmax_predictions(samples)).collect()}
    loss = {r.run_id: r.loss for r in M.weighted_cross_entropy(samples).collect()}
    got = accuracy.run_accuracy(read_latest(spark, table, accuracy.CLASS_TOTALS_SCHEMA,
                                                     ["run_id", "label"])).collect()
    assert {r.run_id for r in got} == set(acc)
    for r in got:
        assert (r.n, r.n_correct) == (acc[r.run_id].n, acc[r.run_id].n_correct)
        assert r.loss == pytest.approx(loss[r.run_id], rel=1e-9)


def test_site_quality_stream_equals_batch(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    _run_in_two_halves(spark, tmp_path, odd, "ocean_readings",
                       lambda src, cp: quality.start_site_quality_streams(
                           spark, f"{src}/*", out, cp, max_files_per_trigger=1))
    want = R.site_quality(read_table(spark, odd, "ocean_readings"))
    got = quality.site_quality_table(spark, out).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect())
