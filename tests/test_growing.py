"""A dataset that grows load by load."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reefline.plans import dataset as D
from reefline.plans import growing as G

CLEAN = "reading_id long, sst double, ph double, lat double, lon double, month int, heatwave int, label int"
PHOTOS = "file_id long, path string, label int"


def made_up_load(spark, first, readings, photos):
    """Rows with ids from ``first`` on; ``readings`` and ``photos`` count them per label."""
    rows = [(first + 1000 * label + i, 20.0 + i, 8.0, 1.0, 2.0, 5, 0, label) for label, n in readings.items() for i in range(n)]
    files = [(first + 1000 * label + i, f"/p/{label}/{i}", label) for label, n in photos.items() for i in range(n)]
    return spark.createDataFrame(rows, CLEAN), spark.createDataFrame(files, PHOTOS)


def test_loads_only_add_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    with pytest.raises(G.NoDatasetError, match="store"):
        G.read_grown(spark, store)
    one = made_up_load(spark, 0, {0: 11, 1: 7}, {0: 9, 1: 12})
    two = made_up_load(spark, 100, {1: 6}, {0: 4, 1: 1})  # no readings of label 0
    assert G.add_load(spark, store, *one) == 1
    before = sorted(G.read_grown(spark, store).collect())
    assert G.add_load(spark, store, *two) == 2
    rows = G.read_grown(spark, store).collect()
    assert sorted(r for r in rows if r.load == 1) == before
    assert G.add_load(spark, store, *[a.unionByName(b).repartition(5) for a, b in zip(one, two)]) is None
    assert sorted(G.read_grown(spark, store).collect()) == sorted(rows)
    assert G.add_load(spark, store, made_up_load(spark, 300, {0: 3}, {})[0], one[1]) == 3  # readings alone
    assert G.add_load(spark, store, one[0], made_up_load(spark, 500, {}, {0: 60})[1]) == 4
    rows = G.read_grown(spark, store).collect()
    sizes = Counter((r.load, r.label, r.split) for r in rows)
    for load, label, n in [(1, 0, 9), (1, 1, 12), (2, 0, 4), (2, 1, 1), (4, 0, 60)]:
        assert (sizes[load, label, "Val"], sizes[load, label, "Train"]) == (math.ceil(n / 5), n - math.ceil(n / 5))
    sides = {}
    for r in rows:
        sides.setdefault(r.reading_id, set()).add(r.split)
        assert r.reading_id // 1000 == r.label and r.sst == 20.0 + r.reading_id % 100
    assert all(len(s) == 1 for s in sides.values())
    assert any(r.reading_id >= 300 for r in rows if r.load == 4)  # the pool holds every load's readings


def test_a_failed_load_can_be_added_again(spark, tmp_path, monkeypatch):
    one, two = made_up_load(spark, 0, {0: 10, 1: 10}, {0: 10, 1: 10}), made_up_load(spark, 100, {0: 5}, {0: 5})
    stores = [str(tmp_path / name) for name in ("whole", "broken")]
    for store in stores:
        G.add_load(spark, store, *one)
    with monkeypatch.context() as patch:
        patch.setattr(G.S, "pair_by_draw", lambda *_args, **_kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            G.add_load(spark, stores[1], *two)
    assert G.read_grown(spark, stores[1]).count() == 20
    assert [G.add_load(spark, store, *two) for store in stores] == [2, 2]
    assert sorted(G.read_grown(spark, stores[0]).collect()) == sorted(G.read_grown(spark, stores[1]).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_load_equals_a_build_of_its_own(spark, request, which, tmp_path):
    data_dir = request.getfixturevalue(which)
    rows = G.extend_multimodal_dataset(spark, data_dir).collect()
    cut = dt.datetime(2024, 1, 1)
    for name, time in (("ocean_readings", "loaded_at"), ("coral_images", "modified_at")):
        table = spark.read.parquet(f"{data_dir}/{name}.parquet")
        table.where(F.col(time) < F.lit(cut)).write.parquet(f"{tmp_path}/{name}.parquet")
    alone = D.build_multimodal_dataset(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:-1] for r in rows if r.load == 1) == sorted(tuple(r) for r in alone)
    decoded = {r.file_id for r in D._decoded(spark, data_dir).select("file_id").collect()}
    assert {r.file_id for r in rows} == decoded and len(rows) == len(decoded) > len(alone)


def test_first_load_needs_both_classes(spark, tmp_path):
    with pytest.raises(D.ClassPresenceError, match="class 1"):
        G.add_load(spark, str(tmp_path / "s"), *made_up_load(spark, 0, {0: 5}, {0: 5, 1: 5}))
