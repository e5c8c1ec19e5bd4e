import numpy as np
import pytest
from pyspark.sql import functions as F

from reefline.operators import features as FE
from reefline.plans import dataset as D


@pytest.fixture(scope="module")
def built(spark, sf001):
    return D.build_dataset_tables(spark, sf001)


def test_vector_moments_match_numpy(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(50, 5))
    df = spark.createDataFrame([(row.tolist(),) for row in data], "v array<double>")
    got = FE.vector_moments(df, "v").orderBy("dimension").collect()
    assert [r.mean for r in got] == pytest.approx(data.mean(axis=0).tolist())
    assert [r.var for r in got] == pytest.approx(data.var(axis=0).tolist())


def test_fused_normalization_applies_train_moments(spark):
    rng = np.random.default_rng(4)
    train = rng.normal(3.0, 2.0, size=(40, 4))
    df = spark.createDataFrame([(row.tolist(),) for row in train], "v array<double>")
    moments = FE.vector_moments(df, "v")
    out = np.array([r.v for r in FE.apply_vector_normalization(df, "v", moments, scale=[1, 2, 1, 1],
                                                                shift=[0, 0, 5, 0]).collect()])
    want = (train - train.mean(axis=0)) / np.sqrt(train.var(axis=0) + 1e-5) * [1, 2, 1, 1] + [0, 0, 5, 0]
    assert np.allclose(out, want)


def test_epoch_totals_match_numpy(spark):
    from reefline.operators import training as TR
    rng = np.random.default_rng(3)
    n, dim = 300, 7
    x = rng.normal(size=(n, dim))
    x[0] = 50.0  # odd rows: a huge input and a zero-weight row
    y = rng.integers(0, 2, n).astype(float)
    wt = np.where(y == 1, 1.7, 0.6)
    wt[1] = 0.0
    train = rng.random(n) < 0.8
    df = spark.createDataFrame(
        [(x[i].tolist(), float(y[i]), bool(train[i]), float(wt[i])) for i in range(n)],
        "xs array<double>, y double, is_train boolean, wt double").withColumn("model", F.lit(3)).repartition(5)
    w, b = rng.normal(size=dim), 0.3
    got = TR._epoch_totals(df, {3: (w, b)})[3]
    z = x @ w + b
    p = 1 / (1 + np.exp(-z))
    nll = np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z)))
    r = wt * (p - y)
    for flag in (True, False):
        m = train == flag
        want = {"w_sum": wt[m].sum(), "loss_sum": (wt * nll)[m].sum(), "g_b": r[m].sum(),
                "correct": int(((z > 0) == (y == 1))[m].sum()), "n": int(m.sum())}
        for k, v in want.items():
            assert got[flag][k] == pytest.approx(v, rel=1e-9, abs=1e-9), (flag, k)
        assert got[flag]["g"] == pytest.approx(r[m] @ x[m], rel=1e-9, abs=1e-9)
