"""Jobs over whole tables of embeddings, compared with numpy."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reefline.llm import centroid_clustering, vectors, whitening

TABLE = "vec_id long, embedding array<float>, distance int, n int"  # with clashing names


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in rows], TABLE)


def odd_rows(count=120, size=6, seed=3):
    """Vectors in three heaps, with copies, ties, missing parts and other lengths."""
    random = np.random.default_rng(seed)
    heaps = random.standard_normal((3, size))
    rows = [(i, (heaps[i % 3] + 0.2 * random.standard_normal(size)).tolist()) for i in range(count)]
    rows += [(1000 + i, rows[0][1]) for i in range(count // 2)]  # a third of all are copies
    return rows + [(2000, None), (2001, [1.0] * (size - 1) + [None]), (2002, [float("nan")] * size),
                   (2003, [float("inf")] * size), (2004, []), (2005, [0.5] * (size + 1)), (2006, [0.25] * (size + 1))]


def whole(rows, size):
    return {i: v for i, v in rows if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)}


def test_floored_vectors(spark):
    rows = [(1, [0.1, -0.1]), (2, None), (3, [None]), (4, [float("-inf")]), (None, [2.0]), (5, [])]
    found = vectors.floored_vectors(embeddings(spark, rows), 10, offset=3).collect()
    assert sorted(map(str, ((r["vec_id"], r["vector"]) for r in found))) == ["(1, [4, 1])", "(5, [])", "(None, [23])"]


@pytest.mark.parametrize("clusters", [1, 5, 500])
def test_clusters_equal_plain_rounds(spark, clusters):
    rows = odd_rows()
    kept = whole(rows, 6)
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    x = {i: np.floor(np.float32(v).astype(float) * 256).astype(np.int64) for i, v in kept.items()}
    centroids = [x[i] for i in ids[:clusters]]

    def nearest(vector):
        return min((int(((vector - c) ** 2).sum()), k) for k, c in enumerate(centroids))

    for _ in range(3):
        cluster = {i: nearest(v)[1] for i, v in x.items()}
        for k in set(cluster.values()):
            centroids[k] = np.sum([x[i] for i in x if cluster[i] == k], axis=0) // list(cluster.values()).count(k)
    table = vectors.floored_vectors(embeddings(spark, rows), 256).repartition(5)
    found, ends = centroid_clustering.cluster_vectors(table, 6, clusters, rounds=3)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found.collect()} == {i: nearest(v) for i, v in x.items()}
    assert np.array_equal(ends, centroids)


def test_clusters_of_nothing(spark):
    table = vectors.floored_vectors(embeddings(spark, [(1, None)]), 256)
    found, centroids = centroid_clustering.cluster_vectors(table, 6)
    assert found.count() == 0 and centroids == []


@pytest.mark.parametrize("values", [np.arange(12.0), np.repeat([5.0, 3.0, 0.0], 4), 10.0 ** -np.arange(12), np.r_[1e6, np.ones(11)],
                                    np.zeros(12), [7.0], [2.0, -2.0, 0.0]])
def test_leading_components_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, components = whitening.leading_components(matrix, 8)
    scale = max(np.abs(values).max(), 1)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * scale)
    assert np.abs(matrix @ components - components * found).max() < 1e-13 * scale
    assert np.allclose(components.T @ components, np.eye(len(found)), atol=1e-13)


def test_whitened_vectors_equal_numpy(spark):
    rows = odd_rows()
    found = whitening.whiten(vectors.floored_vectors(embeddings(spark, rows), 1024, offset=100_000).repartition(5), 4)
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r["vec_id"], {})[r["component"]] = r
    for size in (6, 7):
        kept = whole(rows, size)
        x = np.floor(np.float32(list(kept.values())).astype(float) * 1024).astype(np.int64) + 100_000
        n, sums = len(x), x.sum(0)
        values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
        for row, i in enumerate(kept):
            assert sorted(by_id[i]) == ([1, 2, 3, 4] if size == 6 else [1])  # two vectors differ in one direction
            assert by_id[i][1]["deviation"] == ((n * x[row] - sums) ** 2).sum() and by_id[i][1]["n"] == n
            assert by_id[i][1]["explained"] == pytest.approx(values[-1] / values.sum(), rel=1e-9)
            assert by_id[i][1]["identity_error"] < 1e-10
            for k, r in by_id[i].items():
                assert abs(r["whitened"]) == pytest.approx(abs((x[row] - sums / n) @ turn[:, -k]) / values[-k] ** 0.5, abs=1e-8)
    assert set(by_id) == set(whole(rows, 6)) | set(whole(rows, 7))


def test_whitening_without_variance(spark):
    same = vectors.floored_vectors(embeddings(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]), 1024)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def test_deviations_beyond_64_bits():
    away = np.array([[3, -4], [10 ** 9, 0]])
    assert whitening.deviations(away, np.array([1, 2]), 10 ** 6) == [(3 * 10 ** 6 - 1) ** 2 + (4 * 10 ** 6 + 2) ** 2, None]
    assert whitening.deviations(away[:1], np.array([1, 2]), 2) == [25 + 100]
