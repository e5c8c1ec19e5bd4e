"""Exact top-k search by inner product, with candidates ruled out by pivot distances.

Every vector's distances to a set of pivots are computed once.  For a query ``q`` and a
candidate ``c``, each pivot ``p`` gives the lower bound ``|d(q, p) - d(c, p)|`` on their
distance, and the largest of them an upper bound on their inner product, as
``2 q.c = |q|^2 + |c|^2 - d(q, c)^2``.  Candidates are scored in the order of that bound,
until no bound reaches the k-th best score found.  The result is exact.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is
one task's work.  Only a query's best candidates of a block go on to the final ranking.

Vectors that are null, or hold a null or non-finite component, take no part, nor do rows
without an id.  A query is compared with vectors of its length, other than rows with its
own id.  Repeated query rows count once, repeated candidates each.  An empty table gives
an empty result, and other columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefline.session import materialize

PIVOTS = 16
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 16_384
#: Neighbouring candidates scored at a time, in the order of their highest bound.
_STEP = 1024


def _blocks(vectors: DataFrame, rows: int, pivots: dict[int, np.ndarray]) -> tuple[DataFrame, Column]:
    """Vectors packed into numbered blocks of about ``rows``, with their pivot distances.

    Also how many blocks there are for a row's ``size``.
    """

    def pack(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        vectors = np.stack(table["vector"].to_numpy())
        size = vectors.shape[1]
        norms = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        away = norms[:, None] + (pivots[size] ** 2).sum(1) - 2 * vectors.astype(np.float64) @ pivots[size].T
        distances = np.sqrt(np.maximum(away, 0)).astype(np.float32)
        order = np.lexsort((ids, distances.argmin(1)))  # similar vectors side by side
        return pa.table({"size": [size], "block": [table["block"][0].as_py()], "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()],
                         "distances": [distances[order].T.tobytes()]},
                        schema=pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()),
                                          ("distances", pa.binary())]))

    counts = {r["size"]: r["count"] for r in vectors.groupBy("size").count().collect()}
    blocks = F.lit(0)
    for size, count in counts.items():
        blocks = F.when(F.col("size") == size, -(-count // rows)).otherwise(blocks)
    packed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).groupBy("size", "block").applyInArrow(
        pack, "size int, block long, ids binary, vectors binary, distances binary")
    return packed, blocks


def best_in_block(query: np.ndarray, query_distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  norms: np.ndarray, distances: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` best candidates; equal scores go by id."""
    nearest = np.abs(distances[0] - query_distances[0])
    for row in range(1, len(distances)):
        np.maximum(nearest, np.abs(distances[row] - query_distances[row]), out=nearest)
    norm = float(query @ query)
    # The margin covers the rounding of the distances to 32 bits.
    bound = (norm + norms - nearest.astype(np.float64) ** 2) / 2 + 1e-5 * (norm + norms) + 1e-3
    starts = np.arange(0, len(ids), _STEP)
    highest = np.maximum.reduceat(bound, starts)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    for step in np.argsort(-highest):
        if len(best) == k and highest[step] < best[-1]:
            break
        part = slice(starts[step], starts[step] + _STEP)
        scores = vectors[part] @ query
        rows = np.flatnonzero((scores >= best[-1] if len(best) == k else True) & (ids[part] != own_id))
        best_ids, best = np.append(best_ids, ids[part][rows]), np.append(best, scores[rows])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best.astype(np.int64)


def _exact(vectors: np.ndarray) -> np.ndarray:
    """As doubles where all inner products are exact in them, which is faster."""
    largest = float(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64) if largest ** 2 * vectors.shape[1] < 2 ** 53 else vectors


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` from integer vectors ``vec_id, vector``.

    ``is_query`` tells which rows are queries; all rows are candidates.
    """
    vectors = materialize(vectors.withColumn("size", F.size("vector")).filter("size > 0"))
    pivots: dict[int, np.ndarray] = {}
    by_hash = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id", "vector")
    for row in vectors.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= PIVOTS).collect():
        pivots.setdefault(row["size"], []).append(row["vector"])
    pivots = {size: np.array(rows, np.float64) for size, rows in pivots.items()}

    queries = materialize(_blocks(vectors.filter(is_query).dropDuplicates(["vec_id", "vector"]), QUERY_BLOCK, pivots)[0]
                          .select("size", F.monotonically_increasing_id().alias("query_block"),
                                  *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "distances")]))
    candidates, n_blocks = _blocks(vectors, CANDIDATE_BLOCK, pivots)
    schema = "query_id long, query_key long, vec_id long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                cell = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                size = cell["size"]
                ids, query_ids = (np.frombuffer(cell[c], np.int64) for c in ("ids", "query_ids"))
                rows, query_rows = (np.frombuffer(cell[c], np.int64).reshape(-1, size)
                                    for c in ("vectors", "query_vectors"))
                away, query_away = (np.frombuffer(cell[c], np.float32).reshape(-1, len(n))
                                    for c, n in (("distances", ids), ("query_distances", query_ids)))
                both = _exact(np.concatenate([rows, query_rows]))
                exact, exact_queries = both[:len(rows)], both[len(rows):]
                norms = np.einsum("ij,ij->i", rows, rows, dtype=np.float64)
                found = [best_in_block(q, query_away[:, i], ids, exact, norms, away, query_ids[i], k)
                         for i, q in enumerate(exact_queries)]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids, counts)),
                    pa.array(np.repeat([zlib.crc32(q.tobytes()) for q in query_rows], counts)),
                    pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))],
                    ["query_id", "query_key", "vec_id", "score"])

    # One row for each pair of blocks, which meet by number: every pair can go to a task of its own.
    meetings = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks.cast("long") - 1)))
    pairs = meetings.repartition("query_block", "block").join(candidates, ["size", "block"])
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (pairs.drop("query_block", "block").mapInArrow(search, schema).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector``: every component times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_k(integer_vectors(embeddings, 64), F.col("vec_id") % 20 == 0, k=20)
