"""Jobs over site histories and distributions, against plain Python and reference SQL."""

import datetime as dt
import random

import pytest

from reefline.operators import drift, sites
from reefline.plans import monitoring
from tests.oracle import assert_matches_sql

DAY = dt.date(2024, 1, 1)
CLEAN = "reading_id long, site_name string, obs_date date, month int, sst double, label int, day string, found int"


def readings(rows):
    return [(i, site, day, day.month, sst, label, "", 0) for i, (site, day, sst, label) in enumerate(rows)]


def made_up_readings(seed=1):
    """Three in four readings are of one busy site; days repeat, and 'Reef' differs from 'reef'."""
    rng = random.Random(seed)
    sites_of = ["Busy"] * 9 + ["Reef", "reef", "Récif"]
    return [(rng.choice(sites_of), DAY + dt.timedelta(days=rng.randrange(900)), rng.gauss(28, 2), rng.randrange(2))
            for _ in range(1200)] + [("Lonely", DAY, 25.0, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(monitoring.site_heat_stress(spark, data_dir), monitoring.SITE_HEAT_STRESS_SQL, data_dir)
    assert_matches_sql(monitoring.request_input_drift(spark, data_dir), monitoring.REQUEST_INPUT_DRIFT_SQL, data_dir)


def test_heat_stress_adds_calendar_weeks(spark):
    # Made up: weeks of heat, some further apart than the window, and the same weeks of later, cool years.
    warm = [("A", DAY + dt.timedelta(days=d), 26.0, 0) for d in range(0, 28, 7)]
    hot = [("A", DAY + dt.timedelta(weeks=w), 30.0, 1) for w in (60, 61, 64, 72, 90)]
    cool = [("A", r[1] + dt.timedelta(weeks=52 * year), 20.0, 0) for r in hot for year in (1, 2, 3, 4)]
    rows = warm + hot + cool + [("B", d, t + 50, b) for _, d, t, b in hot]
    found = {(r.site_name, r.week_start): r for r in sites.heat_stress(
        spark.createDataFrame(readings(rows), CLEAN)).collect()}
    assert sum(r.n_readings for r in found.values()) == len(rows)
    weeks = {}
    for site, day, sst, _ in rows:
        weeks.setdefault((site, day - dt.timedelta(days=day.weekday())), []).append(sst)
    months = {}
    for site, day, sst, _ in rows:
        months.setdefault((site, day.month), []).append(sst)
    for (site, week), r in found.items():
        baseline = max(sum(v) / len(v) for (s, _), v in months.items() if s == site)
        spots = [sum(v) / len(v) - baseline for (s, w), v in weeks.items() if s == site and 0 <= (week - w).days <= 77]
        assert r.baseline == pytest.approx(baseline)
        assert r.heating_weeks == pytest.approx(sum(x for x in spots if x >= 0.999999))
    assert any(r.heating_weeks > 0 for r in found.values())


@pytest.mark.parametrize("parts", [1, 7])
def test_nearest_readings_equal_a_full_search(spark, parts):
    rows = readings(made_up_readings())
    clean = spark.createDataFrame(rows, CLEAN).repartition(parts)
    rng = random.Random(2)
    photos = [(i, rng.choice(["Busy", "Busy", "Reef", "reef", "Lonely", "Unknown"]),
               DAY + dt.timedelta(days=rng.randrange(-50, 1000)), i) for i in range(400)]
    found = sites.nearest_readings(spark.createDataFrame(
        photos, "file_id long, site_name string, shot_date date, day int"), clean).collect()
    assert len(found) == len(photos)
    by_id = {r.file_id: (r.reading_id, r.days_apart, r.reading_label, r.day) for r in found}
    for i, site, day, extra in photos:
        near = min(((abs((r[2] - day).days), r[2], r[0], r[5]) for r in rows if r[1] == site), default=None)
        expected = (None, None, None, extra) if near is None else (near[2], (near[1] - day).days, near[3], extra)
        assert by_id[i] == expected


def test_distances_between_distributions(spark):
    rng = random.Random(3)
    ties = [float(rng.randrange(5)) for _ in range(300)]
    one = [(a, a, 1.0, -5.0 + a, None) for a in ties] + [(float("nan"), float("inf"), 1.0, 0.0, None)]
    other = [(a, rng.gauss(2, 1), 2.0, float("-inf"), 1.0) for a in ties * 2]
    schema = "same double, mixed double, apart double, low double, missing double"
    names = schema.replace(" double", "").split(", ")
    found = {r.feature: r for r in drift.distribution_distances(
        spark.createDataFrame(one, schema), spark.createDataFrame(other, schema).repartition(5), names).collect()}
    for k, name in enumerate(names):
        a, b = ([r[k] for r in side if r[k] is not None and r[k] == r[k]] for side in (one, other))
        assert (found[name].n_one, found[name].n_other) == (len(a), len(b))
        if a and b:
            apart = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
            assert found[name].distance == pytest.approx(apart, abs=1e-12)
    assert (found["same"].distance, found["apart"].distance, found["missing"].distance) == (0.0, 1.0, None)
    nothing = drift.distribution_distances(*[spark.createDataFrame([], schema)] * 2, names).collect()
    assert [(r.n_one, r.n_other, r.distance) for r in nothing] == [(0, 0, None)] * 5
