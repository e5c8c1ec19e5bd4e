import pytest

from reefline.plans import monitoring as jobs

CASES = [(jobs.monthly_reading_profile, jobs.MONTHLY_READING_PROFILE_SQL),
         (jobs.file_label_agreement, jobs.FILE_LABEL_AGREEMENT_SQL),
         (jobs.request_intake_profile, jobs.REQUEST_INTAKE_PROFILE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monitoring_matches_reference_sql(spark, request, which, job, sql):
    from tests.oracle import assert_matches_sql
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _brute_force_leakage(dataset, photos, clean):
    """Plain-Python audit: per kind and split, items, contents and shared ones."""
    import hashlib
    import json
    from collections import defaultdict

    from reefline.operators import leakage as L
    photo_key = {f: hashlib.sha256(c).hexdigest() for f, c in photos}
    reading_key = {r[0]: json.dumps(r[1:]) for r in clean}
    sides = defaultdict(lambda: defaultdict(set))
    for file_id, reading_id, split in dataset:
        if file_id in photo_key:
            sides[(L.PHOTO, photo_key[file_id])][split].add(file_id)
        if reading_id in reading_key:
            sides[(L.READING, reading_key[reading_id])][split].add(reading_id)
    out = {}
    for kind in (L.PHOTO, L.READING):
        for split, other in (("Train", "Val"), ("Val", "Train")):
            keys = [k for (kd, k), s in sides.items() if kd == kind and s[split]]
            shared = [k for k in keys if sides[(kind, k)][other]]
            out[(kind, split)] = (sum(len(sides[(kind, k)][split]) for k in keys), len(keys),
                                  sum(len(sides[(kind, k)][split]) for k in shared), len(shared))
    return out


def test_leakage_summary_matches_brute_force(spark):
    import datetime

    from reefline.operators import leakage as L
    # Made-up rows: photo bytes copied under a second id, a reading re-entered
    # under a new id, one reading drawn twice in one split, a null measurement,
    # and a photo with no dataset row.
    photos = [(1, b"reef-a"), (2, b"reef-a"), (3, b"reef-b"), (4, b"reef-c"), (5, b""), (6, b""), (7, b"x")]
    day = datetime.date(2020, 3, 1)
    clean = [(10, "north", day, 29.5, 8.1, -18.0, 147.0, 0),
             (11, "north", day, 29.5, 8.1, -18.0, 147.0, 0),
             (12, "south", day, None, 7.9, -19.0, 148.0, 1),
             (13, "south", day, None, 7.9, -19.0, 148.0, 1),
             (14, "east", day, 30.1, 8.0, -17.0, 146.0, 1)]
    dataset = [(1, 10, "Train"), (2, 11, "Val"), (3, 10, "Train"), (4, 12, "Train"),
               (5, 13, "Train"), (6, 14, "Val")]
    ds = spark.createDataFrame(dataset, "file_id long, reading_id long, split string")
    ph = spark.createDataFrame(photos, "file_id long, content binary")
    cl = spark.createDataFrame(clean, "reading_id long, site_name string, obs_date date, sst double, "
                                      "ph double, lat double, lon double, heatwave int")
    items = L.photo_items(ds, ph).unionByName(L.reading_items(ds, cl))
    got = {(r.kind, r.split): (r.n_items, r.n_contents, r.n_items_shared, r.n_contents_shared)
           for r in L.leakage_summary(items).collect()}
    want = _brute_force_leakage(dataset, photos, [(c[0], c[1], str(c[2]), *c[3:]) for c in clean])
    assert got == want
    assert got[(L.PHOTO, "Train")] == (4, 4, 2, 2)
    assert got[(L.READING, "Val")] == (2, 2, 1, 1)
    assert len(got) == 4


def test_leakage_audit_of_built_dataset(spark, sf001):
    rows = jobs.dataset_leakage_audit(spark, sf001).collect()
    assert sorted((r.kind, r.split) for r in rows) == [
        ("photo", "Train"), ("photo", "Val"), ("reading", "Train"), ("reading", "Val")]
    assert all(r.n_items >= r.n_contents >= r.n_contents_shared for r in rows)
