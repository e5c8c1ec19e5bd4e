"""Whitened leading components of integer vectors, by spectral divide and conquer.

The covariance of all vectors is summed in Spark and is as small as a vector is long.  Its
eigenvectors are found by splitting: the polar factor of the covariance minus a shift (by
QDWH iteration, which needs only QR factorisations) gives the projector on the subspace of
the eigenvalues above the shift.  Each part is split again until single components remain;
parts below the wanted components are left alone.  The components then go to every task,
which whitens its own vectors.

Vectors that are null, empty, or hold a null or non-finite component are left out.  Vectors
of each length are whitened on their own.  Repeated rows count each.  Components without
variance, as of a single vector, are left out, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.vectors import column_sums, floored_vectors
from reefline.session import ensure_workers_import

COMPONENTS = 8
_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become their signs."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:  # a lower bound of the smallest singular value
        low = min(max(1 / np.linalg.norm(np.linalg.inv(x)), _EPS), 1.0)
    except np.linalg.LinAlgError:
        low = _EPS
    for _ in range(30):
        if abs(low - 1) < 10 * _EPS:
            break
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(low * (weight + b * low ** 2) / (1 + c * low ** 2), 1.0)
    return x


def split_subspace(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the subspaces of the larger and of the smaller eigenvalues; neither is empty.

    The mean eigenvalue lies between the smallest and the largest.  Where it is an
    eigenvalue itself, the projector isn't clean, and a shift beside it is taken.
    """
    size = len(a)
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size)) / size
    start = np.random.default_rng(0).standard_normal((size, size))
    best = None
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        shift = np.trace(a) / size + step * spread
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(upper)))
        error = np.linalg.norm(upper @ upper - upper)
        if 0 < rank < size and (best is None or error < best[0]):
            best = error, upper, rank
        if best and best[0] < 1e-12 * size:
            break
    if best is None:
        raise ArithmeticError("no shift separates the eigenvalues")
    _, upper, rank = best
    large, _ = np.linalg.qr(upper @ start[:, :rank])
    small, _ = np.linalg.qr(start[:, rank:] - large @ (large.T @ start[:, rank:]))
    large, _ = np.linalg.qr(large - small @ (small.T @ large))
    return large, small


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def split(basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        part = basis.T @ a @ basis
        size = len(part)
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= 4 * size * _EPS * scale:
            return list(basis.T[:wanted])
        large, small = split_subspace((part + part.T) / 2)
        found = split(basis @ large, wanted)
        return found + split(basis @ small, wanted - len(found)) if len(found) < wanted else found

    vectors = np.array(split(np.eye(len(a)), min(count, len(a)))).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance of ``n`` array rows around ``mean``, with divisor ``n``."""
    size = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size) - mean
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "vector"])

    ensure_workers_import()
    parts = vectors.select(column).mapInArrow(products, "row int, vector array<double>")
    rows = parts.groupBy("row").agg(*column_sums(size)).orderBy("row").collect()
    return np.array([[row[f"s{i}"] for i in range(size)] for row in rows]) / n


def deviations(away: np.ndarray, rest: np.ndarray, n: int) -> list[int | None]:
    """The exact sum of ``(n * away - rest) ** 2`` of each row; None where it exceeds 64 bits."""
    if away.shape[1] * (n * (float(np.abs(away).max(initial=0)) + 1)) ** 2 < 2 ** 62:
        return list(((n * away - rest) ** 2).sum(1))
    sums = ((n * away.astype(object) - rest.astype(object)) ** 2).sum(1)
    return [int(s) if s < 2 ** 63 else None for s in sums]


def whitened_of_length(vectors: DataFrame, size: int, count: int) -> DataFrame | None:
    """``whiten`` for vectors of one length; None where they have no variance."""
    totals = vectors.agg(F.count(F.lit(1)).alias("n"), *column_sums(size)).first()
    n, sums = totals["n"], np.array([totals[f"s{i}"] for i in range(size)], dtype=object)
    floor, rest = (sums // n).astype(np.int64), (sums % n).astype(np.int64)
    total = covariance(vectors, "vector", floor + rest / n, n)
    values, components = leading_components(total, count)
    kept = values > size * _EPS * max(values[0], 1)
    if not kept.any():
        return None
    values, components = values[kept], components[:, kept]
    projection = components / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = batch.column(1).flatten().to_numpy().reshape(-1, size) - floor
            whitened = (away - rest / n) @ projection
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations(away, rest, n), pa.int64()),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    projected = vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    error = np.abs(covariance(projected, "whitened", np.zeros(len(values)), n) - np.eye(len(values))).max()
    explained = F.lit([float(v) for v in values / np.trace(total)])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every vector.

    One row for each of the ``count`` leading components, or all, if fewer.  ``deviation``
    is the exact sum of ``(n * x - sum of x) ** 2`` over a vector's own components, null
    where it exceeds 64 bits; ``explained`` is a component's share of the variance, and
    ``identity_error`` tells how far the whitened covariance is from the identity.
    """
    sized = vectors.withColumn("size", F.size("vector"))
    found = sized.limit(0).selectExpr(
        "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")
    for row in sized.filter("size > 0").select("size").distinct().orderBy("size").collect():
        part = sized.filter(F.col("size") == row["size"]).select("vec_id", "vector")
        whitened = whitened_of_length(part, row["size"], count)
        found = found if whitened is None else found.unionByName(whitened)
    return found


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whiten(floored_vectors(embeddings, 1024, offset=100_000))
