"""Property checks over small random inputs that include ties and one-sided runs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reefline.operators import metrics as M
from reefline.operators import splits as S

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=2, max_value=60), min_size=1, max_size=4), st.integers(0, 10_000))
def test_split_sizes_and_partitioning(spark, sizes, seed):
    rows = [(i, label) for label, n in enumerate(sizes) for i in range(label * 1000, label * 1000 + n)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = {r.id: r.split for r in S.stratified_split(df, "id", "p", seed=seed).collect()}
    b = {r.id: r.split for r in S.stratified_split(df.repartition(3), "id", "p", seed=seed).collect()}
    assert a == b and len(a) == len(rows)
    for label, n in enumerate(sizes):
        val = sum(1 for i in range(label * 1000, label * 1000 + n) if a[i] == "Val")
        assert val == math.ceil(0.2 * n)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-30, 30), st.integers(-30, 30), st.integers(0, 1)),
                min_size=1, max_size=40))
def test_calibration_counts_sum_to_rows(spark, rows):
    data = [(i, f"run{r}", i, y, lh / 10, lb / 10) for i, (r, lh, lb, y) in enumerate(rows)]
    df = spark.createDataFrame(data, "score_id long, run_id string, file_id long, label int, "
                                     "logit_healthy double, logit_bleached double")
    report = M.calibrate_and_report(M.softmax_scores(df)).collect()
    sizes = {}
    for r in rows:
        sizes[f"run{r[0]}"] = sizes.get(f"run{r[0]}", 0) + 1
    assert {r.run_id: r.tn + r.fp + r.fn + r.tp for r in report} == sizes
    cells = M.confusion_cells(M.calibrate_and_report(M.softmax_scores(df)))
    assert cells.count() == 4 * len(sizes)
    curve = M.precision_recall_curve(M.softmax_scores(df)).collect()
    best = {}
    for c in curve:
        key = (-c.f1, c.threshold)
        if c.run_id not in best or key < best[c.run_id]:
            best[c.run_id] = key
    assert {r.run_id: r.threshold for r in report} == {k: v[1] for k, v in best.items()}


@SETTINGS
@given(st.lists(st.floats(20, 35), min_size=3, max_size=20), st.lists(st.floats(0, 100), min_size=1, max_size=5))
def test_train_statistics_ignore_val_rows(spark, train_sst, val_sst):
    from reefline.operators.features import feature_stats
    rows = [(v, "Train") for v in train_sst] + [(v, "Val") for v in val_sst]
    df = spark.createDataFrame(rows, "sst double, split string")
    stats = feature_stats(df.where(F.col("split") == "Train"), ["sst"]).first()
    assert stats.n == len(train_sst)
    mean = sum(train_sst) / len(train_sst)
    assert abs(stats.mean - mean) <= 1e-9 * max(1, abs(mean))
