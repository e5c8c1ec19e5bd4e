import math

import pytest
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.functions.dates import observation_date
from reefline.functions.text import normalize_severity, severity_label


def test_severity_cleaning_fixture(spark):
    cases = [(None, "None", 0), ("", "None", 0), ("None", "None", 0), ("NA", "None", 0),
             ("null", "None", 0), ("n/a", "None", 0), (" none ", "None", 0), ("\tNONE\n", "None", 0),
             (" low ", "Low", 1), ("very-high", "Very-High", 1), ("  ", "", 1),
             ("MEDIUM ", "Medium", 1), ("very  high", "Very  High", 1), (" SEVERE\n", "Severe", 1),
             ("N/a", "N/A", 1), (" mild ", "Mild", 1)]
    df = spark.createDataFrame([(c[0],) for c in cases], "raw string")
    got = df.select("raw", normalize_severity(F.col("raw")).alias("s")) \
        .select("raw", "s", severity_label(F.col("s")).alias("label")).collect()
    assert [(r.s, r.label) for r in got] == [(c[1], c[2]) for c in cases]


def test_observation_date_rules(spark):
    cases = {"2020-02-29": "2020-02-29", "2021-02-29": None, "2019-02-30": None, "2020-13-01": None,
             "2020-12-30T14:48:00": "2020-12-30", "2020-12-30T24:00:00": None,
             "2020-12-30T23:60:00": None, " 2020-05-04": None, "2020-05-04 ": None,
             "31/12/2019": None, "unknown": None, "": None, "2020-01-01\n": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: (r.d.isoformat() if r.d else None)
           for r in df.select("raw", observation_date(F.col("raw")).alias("d")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] is None


def test_softmax_is_stable_and_exact(spark):
    df = spark.createDataFrame([(1000.0, 0.0), (3.0, 3.0), (0.0, 800.0), (-2.5, 1.5)],
                               "lh double, lb double")
    rows = df.select(S.healthy_probability(F.col("lh"), F.col("lb")).alias("p0"),
                     S.bleached_score(F.col("lh"), F.col("lb")).alias("p1"),
                     S.argmax_class(F.col("lh"), F.col("lb")).alias("c")).collect()
    assert (rows[0].p0, rows[0].p1, rows[0].c) == (1.0, 0.0, 0)
    assert (rows[1].p0, rows[1].p1, rows[1].c) == (0.5, 0.5, 0)
    assert (rows[2].p0, rows[2].p1, rows[2].c) == (0.0, 1.0, 1)
    assert rows[3].p1 == pytest.approx(1 / (1 + math.exp(-4.0)))
    assert rows[3].p0 + rows[3].p1 == pytest.approx(1.0)


def test_c_library_exp_matches_math_exp_everywhere():
    import numpy as np
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.uniform(-40, 40, 20000), [0.0, -0.0, 709.78, 709.79, 1e308,
                                                          -1e308, np.inf, -np.inf, np.nan]])
    got = S.c_library_exp(values)
    for x, y in zip(values.tolist(), got.tolist()):
        if math.isnan(x):
            assert math.isnan(y)
        elif x > 709.782712893384:
            assert y == math.inf
        else:
            assert y == math.exp(x), x


def test_nll_is_finite_for_large_logits(spark):
    df = spark.createDataFrame([(900.0, 100.0, 1), (900.0, 100.0, 0)], "lh double, lb double, y int")
    got = [r.n for r in df.select(S.class_nll(F.col("lh"), F.col("lb"), F.col("y")).alias("n")).collect()]
    assert got == [pytest.approx(800.0), pytest.approx(0.0)]


@pytest.mark.parametrize("score,sst,ph,heat,status,reasons", [
    (0.5, 33.0, 7.6, True, "healthy", []),
    (0.6, 30.0, 8.0, False, "bleaching_warning", []),
    (0.6, 30.1, 8.0, False, "bleaching_warning", ["thermal_stress"]),
    (0.6, 25.0, 7.9, False, "bleaching_warning", ["acidification"]),
    (0.6, 25.0, 7.9, True, "bleaching_warning", ["thermal_stress", "acidification"]),
])
def test_insight_rules(spark, score, sst, ph, heat, status, reasons):
    df = spark.createDataFrame([(score, sst, ph, heat)], "score double, sst double, ph double, hw boolean")
    row = df.select(S.insight_status(F.col("score")).alias("s"),
                    S.insight_reasons(F.col("score"), F.col("sst"), F.col("ph"), F.col("hw")).alias("r")).first()
    assert (row.s, list(row.r)) == (status, reasons)
