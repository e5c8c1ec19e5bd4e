"""Clusters of integer vectors around moving centroids, in plain column expressions.

The centroids are a literal array in the plan.  ``zip_with`` and ``aggregate`` give a
vector's squared distance to each of them, and the smallest struct of distance and number
is its cluster.  A round then needs one grouped aggregation with a sum per component, which
Spark combines before it shuffles: a cluster of any size sends one row from each task.
All arithmetic is on integers, so results are the same on any partitioning.

Only the centroids reach the driver.  Vectors of another length than asked for, null ones
and those with a null or non-finite component are left out.  Repeated rows count each; equal
distances go to the smaller cluster number.  With fewer vectors than clusters there are as
many clusters as vectors, and an empty table gives an empty result.  A cluster that loses
all its vectors keeps its centroid.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.vectors import column_sums, floored_vectors
from reefline.session import materialize

CLUSTERS = 40
ROUNDS = 5


def inner_product(a: Column | str, b: Column | str) -> Column:
    """The inner product of two arrays of longs."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """A struct of the squared ``distance`` to the nearest centroid and its number, ``cluster``.

    The distance lacks the vector's own squared length, which is the same for all centroids.
    """
    literal = F.array(*[F.split(F.lit(",".join(map(str, c))), ",").cast("array<long>") for c in centroids])
    lengths = F.lit([sum(x * x for x in c) for c in centroids]).cast("array<long>")
    return F.array_min(F.transform(literal, lambda centroid, number: F.struct(
        (F.get(lengths, number) - 2 * inner_product(vector, centroid)).alias("distance"), number.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 with the seed, in that order."""
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row["vector"] for row in vectors.orderBy(by_hash, "vector").limit(clusters).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of its vectors, rounded down."""
    moved, size = list(centroids), len(centroids[0])
    assigned = vectors.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *column_sums(size)).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(vectors: DataFrame, size: int, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of the ``vec_id, vector`` rows of length ``size``, and the centroids."""
    # Written once, or every distance would compute the vector's components anew.
    vectors = materialize(vectors.filter(F.size("vector") == size))
    centroids = first_centroids(vectors, clusters, seed)
    if not centroids:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    found = vectors.select("vec_id", "vector", nearest("vector", centroids).alias("nearest"))
    distance = F.col("nearest.distance") + inner_product("vector", "vector")
    return found.select("vec_id", "nearest.cluster", distance.alias("distance")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, and how tight the clusters are."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    assigned, centroids = cluster_vectors(floored_vectors(embeddings, 256), size=64)
    assigned = materialize(assigned)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {row["cluster"]: row["cluster_inertia"] for row in totals}
    clusters = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
