import numpy as np
import pytest
from pyspark.sql import functions as F

from reefline.operators import images as I
from reefline.operators import readings as R
from reefline.operators.png import encode_png
from reefline.sources.files import read_image_tree, read_readings_csv


def test_image_tree_listing_and_decoding(spark, tmp_path):
    for folder, value in (("healthy_corals", 40), ("bleached_corals", 220)):
        d = tmp_path / folder
        d.mkdir()
        (d / "a.jpg").write_bytes(encode_png(np.full((4, 5, 3), value, dtype=np.uint8)))
        (d / "b.PNG").write_bytes(encode_png(np.full((4, 5), value, dtype=np.uint8)))
        (d / "notes.txt").write_text("made-up note for the test")
        (d / "rejected").mkdir()
        (d / "rejected" / "c.png").write_bytes(encode_png(np.zeros((2, 2, 3), dtype=np.uint8)))
    tree = read_image_tree(spark, str(tmp_path))
    assert tree.count() == 6
    listed = I.list_images(tree).select("file_name", "label").collect()
    assert sorted((r.file_name, r.label) for r in listed) == [("a.jpg", 0), ("a.jpg", 1)]
    decoded = I.decoded_only(I.decode_images(I.list_images(tree))).collect()
    assert {r.label: bytes(r.pixels)[0] for r in decoded} == {0: 40, 1: 220}


def test_readings_csv_source(spark, tmp_path):
    # Made-up survey rows for the test.
    csv = tmp_path / "readings.csv"
    csv.write_text(
        "Date,SST (°C),pH Level,Latitude,Longitude,Marine Heatwave,Bleaching Severity\n"
        "2020-05-04,29.5,8.01,-18.2,147.6,False,None\n"
        "2020-06-01,31.0,7.95,-18.3,147.7,True, High \n"
        "2020-06-01,31.0,7.95,-18.3,147.7,True,NA\n"
        "2020-02-30,28.0,8.10,-18.1,147.5,False,Low\n", encoding="utf-8")
    raw = read_readings_csv(spark, str(csv))
    assert raw.select("reading_id").distinct().count() == 4
    clean = {r.severity: r for r in R.clean_readings(raw).collect()}
    assert set(clean) == {"None", "High"}
    assert clean["High"].label == 1 and clean["High"].heatwave == 1 and clean["None"].label == 0
    assert R.quarantined_readings(raw).where(F.col("reason") == "bad_date").count() == 1


def test_audit_reasons_on_a_small_tree(spark, tmp_path):
    d = tmp_path / "healthy_corals"
    d.mkdir()
    good = encode_png(np.full((3, 3, 3), 9, dtype=np.uint8))
    (d / "ok.png").write_bytes(good)
    (d / "cut.png").write_bytes(good[:20])  # deliberately truncated for the test
    (d / "zero.jpeg").write_bytes(b"")
    (d / "upper.JPG").write_bytes(good)
    (tmp_path / "healthy_corals" / "rejected").mkdir()
    (tmp_path / "healthy_corals" / "rejected" / "x.png").write_bytes(good)
    tree = read_image_tree(spark, str(tmp_path), folders=("healthy_corals", "healthy_corals/rejected"))
    got = {r.file_id: r.reason for r in I.audit_files(tree).collect()}
    names = {r.file_id: r.file_name for r in tree.collect()}
    assert {names[k]: v for k, v in got.items()} == {
        "ok.png": "ok", "cut.png": "undecodable", "zero.jpeg": "empty",
        "upper.JPG": "bad_extension", "x.png": "not_class_folder"}


def test_decoded_image_tree(spark, tmp_path):
    from reefline.sources.files import read_decoded_image_tree
    rng = np.random.default_rng(3)
    images = {}
    for folder in ("healthy_corals", "bleached_corals"):
        d = tmp_path / folder
        d.mkdir()
        rgb = rng.integers(0, 256, size=(4, 6, 3), dtype=np.uint8)
        gray = rng.integers(0, 256, size=(3, 5), dtype=np.uint8)
        (d / "rgb.png").write_bytes(encode_png(rgb))
        (d / "gray.png").write_bytes(encode_png(gray))
        (d / "broken.png").write_bytes(b"\x89PNG\r\n\x1a\n made-up broken bytes for the test")
        images[(folder, "rgb.png")] = rgb
        images[(folder, "gray.png")] = np.repeat(gray[:, :, None], 3, axis=2)
    rows = read_decoded_image_tree(spark, str(tmp_path)).collect()
    assert len(rows) == 6
    for r in rows:
        folder, name = r.path.rstrip("/").split("/")[-2:]
        if name == "broken.png":
            assert r.decode_error == "truncated"
            continue
        want = images[(folder, name)]
        assert (r.height, r.width) == want.shape[:2]
        assert bytes(r.pixels) == want.tobytes()
        assert r.label == (0 if folder == "healthy_corals" else 1)


HEADER = "Date,SST (°C),pH Level,Latitude,Longitude,Marine Heatwave,Bleaching Severity"


def survey_lines():
    """Made-up survey rows for the test, some equal, one with a line break and one of white space only."""
    lines = [f"2021-0{k + 1}-10,27.{k},8.1,-18.{k},147.{k},False,None" for k in range(5)]
    lines += [f"2021-0{k + 1}-11,31.{k},7.9,-17.{k},146.{k},True,High" for k in range(5)]
    return lines + lines[:2] * 3 + lines[7:8] + ['2021-07-01,30.0,8.0,-17.0,146.0,True," Severe\n"',
                                                 "2021-07-02,30.5,8.0,-17.0,146.0,False,  "]


def write_csv(path, *files):
    path.mkdir()
    for k, lines in enumerate(files):
        (path / f"part{k}.csv").write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")
    return str(path)


def write_photos(root, seed=8):
    """Six made-up photos in each class folder; some names are hidden, and all occur in both folders."""
    rng = np.random.default_rng(seed)
    for folder, base in (("healthy_corals", 60), ("bleached_corals", 200)):
        d = root / folder
        d.mkdir(parents=True)
        for name in ("_a.jpg", ".b.png", "c d.jpeg", "é%20.png", "e.png", "f.png"):
            img = np.clip(base + rng.integers(-20, 20, size=(5, 7, 3)), 0, 255).astype(np.uint8)
            (d / name).write_bytes(encode_png(img))
        (d / "broken.png").write_bytes(b"made-up broken bytes for the test")
        (d / "upper.PNG").write_bytes(encode_png(img))
    return str(root)


def test_reading_ids_depend_on_content_alone(spark, tmp_path):
    lines = survey_lines()
    one = read_readings_csv(spark, write_csv(tmp_path / "one", lines)).drop("loaded_at").collect()
    many = read_readings_csv(spark, write_csv(tmp_path / "many", lines[::-3], lines[-2::-3], lines[-3::-3]))
    assert sorted(map(str, one)) == sorted(map(str, many.drop("loaded_at").repartition(7).collect()))
    assert len({r.reading_id for r in one}) == len(one) == len(lines)
    assert {" Severe\n", "  "} < {r.bleaching_severity for r in one}
    labels = {r.severity: r.label for r in R.clean_readings(many).collect()}
    assert labels == {"None": 0, "High": 1, "Severe": 1, "": 1}


def test_dataset_from_files(spark, tmp_path):
    from reefline.plans import dataset as D
    lines = survey_lines()
    photos = write_photos(tmp_path / "photos")
    csv = write_csv(tmp_path / "one", lines)
    outputs = D.build_from_files(spark, csv, photos, out_dir=str(tmp_path / "run"))
    rows = D.read_dataset(spark, outputs).collect()
    assert len(rows) == 12 and {r.path.rsplit("/", 1)[1] for r in rows} == {
        "_a.jpg", ".b.png", "c d.jpeg", "é%20.png", "e.png", "f.png"}
    clean = {r.reading_id: r for r in spark.read.parquet(outputs.clean_readings).collect()}
    assert all((clean[r.reading_id].label, clean[r.reading_id].sst) == (r.label, r.sst) for r in rows)
    assert all(r.label == ("bleached" in r.path) for r in rows)
    assert not {r.reading_id for r in rows if r.split == "Val"} & {r.reading_id for r in rows if r.split == "Train"}
    counts = {r.split: (r.n_rows, r.n_healthy, r.n_bleached) for r in spark.read.parquet(outputs.counts).collect()}
    assert counts == {None: (12, 6, 6), "Train": (8, 4, 4), "Val": (4, 2, 2)}
    # Files cut and placed otherwise give the same rows.
    again = D.dataset_from_files(spark, write_csv(tmp_path / "cut", lines[5:], lines[:5]), write_photos(tmp_path / "moved"))
    assert sorted(map(str, again.collect())) == sorted(map(str, D.dataset_from_files(spark, csv, photos).collect()))


def test_dataset_from_files_needs_both_classes(spark, tmp_path):
    from reefline.plans import dataset as D
    healthy = [line for line in survey_lines() if line.endswith("None")]
    with pytest.raises(D.ClassPresenceError, match="class 1"):
        D.build_from_files(spark, write_csv(tmp_path / "one", healthy), write_photos(tmp_path / "photos"))
