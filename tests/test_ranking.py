import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reefline.operators.ranking import dense_index, running_totals


def test_dense_index_equals_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "hot", "hot", "hot"]), rng.randrange(10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, k int").repartition(7)
    got = dense_index(df, ["g"], ["v", "k"], F.floor(F.col("v") / 97), "idx")
    want = df.withColumn("idx", F.row_number().over(Window.partitionBy("g").orderBy("v", "k")) - 1)
    assert sorted(got.select("g", "k", "idx").collect()) == sorted(want.select("g", "k", "idx").collect())


def test_running_totals_equal_window_sums(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y"]), rng.random(), rng.randrange(5)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, s double, c int").repartition(5)
    got = running_totals(df, ["g"], [F.col("s").desc()], -F.floor(F.col("s") * 50), {"total": "c"})
    w = Window.partitionBy("g").orderBy(F.col("s").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("total", F.sum("c").over(w))
    assert sorted(got.collect()) == sorted(want.collect())
