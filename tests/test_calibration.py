"""Fitted temperatures against a fine search in numpy."""

import numpy as np
import pytest

from reefline.operators.calibration import fit_temperatures

SCHEMA = "run_id string, label int, logit_healthy double, logit_bleached double"


def mean_loss(rows, temperature):
    lead = np.array([(b - h) * (1 if label == 1 else -1) for _, label, h, b in rows]) / temperature
    return np.logaddexp(0, -lead).mean()


def test_temperatures_equal_a_fine_search(spark):
    rng = np.random.default_rng(7)
    runs = {}
    for name, scale in (("sharp", 5.0), ("flat", 0.2), ("fair", 1.0)):
        truth = rng.normal(0, 2, 400)
        runs[name] = [(name, int(rng.random() < 1 / (1 + np.exp(-t))), 100.0, 100 + round(float(t) * scale, 1)) for t in truth]
    runs["right"] = [("right", 1, 0.0, 0.1), ("right", 0, 300.0, 0.0)]
    runs["wrong"] = [("wrong", 0, 0.0, 0.1), ("wrong", 1, 300.0, 0.0)]
    runs["tied"] = [("tied", k % 2, 4.0, 4.0) for k in range(3)]
    runs["odd"] = [("odd", 1, 0.0, 400.0), ("odd", 1, 400.0, 0.0), ("odd", 0, 0.0, 1.0)]
    rows = [r for some in runs.values() for r in some]
    unusable = [("fair", 1, None, 1.0), ("fair", 1, float("nan"), 1.0), ("empty", 1, None, None)]
    found = {r.run_id: r for r in fit_temperatures(spark.createDataFrame(rows + unusable, SCHEMA).repartition(5)).collect()}
    assert found.keys() == runs.keys()
    grid = 1 / np.linspace(1 / 20, 20, 20001)
    for name, some in runs.items():
        r = found[name]
        assert r.n == len(some)
        assert r.loss_before == pytest.approx(mean_loss(some, 1))
        assert r.loss_after == pytest.approx(mean_loss(some, r.temperature))
        assert r.loss_after <= min(mean_loss(some, t) for t in grid) + 1e-9 and r.loss_after <= r.loss_before + 1e-12
    assert (found["right"].temperature, found["wrong"].temperature, found["tied"].temperature) == pytest.approx((0.05, 20, 1))
    assert found["sharp"].temperature > 2 and found["flat"].temperature < 0.5
    assert fit_temperatures(spark.createDataFrame([], SCHEMA)).count() == 0
