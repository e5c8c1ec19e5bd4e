
import pytest
from pyspark.sql import functions as F

from reefline.operators import splits as S


def _table(spark, sizes):
    rows, key = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((key, label))
            key += 1
    return spark.createDataFrame(rows, "id long, label int")


def test_split_sizes_are_exact_and_stable(spark):
    df = _table(spark, {0: 2, 1: 5, 2: 6, 3: 11, 4: 1000})
    a = S.stratified_split(df, "id", "t")
    b = S.stratified_split(df.repartition(13), "id", "t")
    assert sorted(a.select("id", "split").collect()) == sorted(b.select("id", "split").collect())
    counts = {r.label: r["count"] for r in a.where(F.col("split") == "Val").groupBy("label").count().collect()}
    assert counts == {0: 1, 1: 1, 2: 2, 3: 3, 4: 200}
    pools = a.groupBy("label", "split").agg(F.min("pool_index").alias("lo"), F.max("pool_index").alias("hi"),
                                            F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in pools)


def test_split_rejects_tiny_stratum(spark):
    with pytest.raises(S.SplitError):
        S.stratified_split(_table(spark, {0: 1, 1: 5}), "id", "t")


def test_pairing_stays_within_label_and_split(spark):
    pool = S.stratified_split(_table(spark, {0: 1, 1: 40}), "id", "pool", min_rows=1)
    items = spark.createDataFrame([(i, i % 2, "Train" if i % 3 else "Val") for i in range(50)],
                                  "item long, label int, split string")
    pairs, unpaired = S.pair_by_draw(items, pool.withColumnRenamed("id", "reading"), "item", "reading")
    rows = pairs.collect()
    truth = {r.id: (r.label, r.split) for r in pool.collect()}
    assert all(truth[r.reading] == (r.label, r.split) for r in rows)
    # label 0 has a single reading: its Train items find no pool.
    assert unpaired == sum(1 for i in range(50) if i % 2 == 0 and i % 3)
    again, _ = S.pair_by_draw(items.repartition(5), pool.withColumnRenamed("id", "reading"), "item", "reading")
    assert sorted(rows) == sorted(again.collect())


def test_draws_are_exact_and_uniform(spark):
    pool = _table(spark, {0: 7, 1: 3})
    draws = S.draw_per_label(pool, "id", 3000)
    per_label = {r.label: r["count"] for r in draws.groupBy("label").count().collect()}
    assert per_label == {0: 3000, 1: 3000}
    hits = {r.id: r["count"] for r in draws.groupBy("id").count().collect()}
    assert all(abs(hits[k] - 3000 / 7) < 120 for k in range(7))
    other = S.draw_per_label(pool, "id", 3000, seed=7)
    assert sorted(draws.collect()) != sorted(other.collect())


def test_shuffle_and_batches(spark):
    df = spark.createDataFrame([(i, "Train" if i % 5 else "Val") for i in range(200)], "file_id long, split string")
    pos = S.shuffle_positions(df, "file_id", [0, 1])
    for epoch in (0, 1):
        got = sorted(r.position for r in pos.where(F.col("epoch") == epoch).collect())
        assert got == list(range(200))
    e0 = [r.file_id for r in pos.where("epoch = 0").orderBy("position").collect()]
    e1 = [r.file_id for r in pos.where("epoch = 1").orderBy("position").collect()]
    assert e0 != e1 and e0 != sorted(e0)
    batches = S.assign_batches(df.join(pos.where("epoch = 0").drop("epoch"), "file_id"))
    sizes = {(r.split, r.batch): r["count"] for r in batches.groupBy("split", "batch").count().collect()}
    assert sizes[("Train", 0)] == 32 and sizes[("Train", 4)] == 160 - 4 * 32
    assert sizes[("Val", 1)] == 40 - 32
    assert sum(sizes.values()) == 200


def test_a_class_without_rows_fails_the_split(spark):
    with pytest.raises(S.SplitError):
        S.stratified_split(_table(spark, {1: 5}), "id", "t", expected=(0, 1))


def test_wide_rows_get_the_split_of_their_keys(spark):
    rows = spark.range(500).select(F.col("id"), (F.col("id") % 3).cast("int").alias("label"))
    split = S.stratified_split(rows, "id", "tag")
    wide = S.with_split(rows.withColumn("pixels", F.lit("x")), split, "id", "tag")
    assert {r.id: r.split for r in wide.collect()} == {r.id: r.split for r in split.collect()}
