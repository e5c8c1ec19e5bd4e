"""Connected components of a graph too large for one machine.

Every node's edges are turned towards its smallest neighbour, in two steps: larger
neighbours are linked to it (large star), then smaller ones (small star).  Components
shrink to stars around their smallest node within a number of rounds that grows with
the logarithm of their size.  Only a row count and a checksum reach the driver.

A graph is often small beside the table it comes from.  Each step runs in as many tasks
as its edges need, since every task leaves files behind in each of the many shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefline.session import materialize

#: Edges that a task takes at least.
TASK_EDGES = 100_000


def _towards_smallest(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
    """Links each node's larger (or smaller) neighbours, and itself, to its smallest one."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    smallest = materialize(smallest.coalesce(tasks))
    linked = both.join(smallest, "a")
    if larger:
        linked = linked.filter("b > a")
    else:
        linked = linked.unionByName(smallest.select("a", F.col("a").alias("b"), "smallest"))
    moved = linked.filter("b != smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return materialize(moved.coalesce(tasks).distinct().coalesce(tasks))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is its smallest node."""
    edges = materialize(edges.filter("a != b").select("a", "b"))
    tasks = 1 + edges.count() // TASK_EDGES  # no step adds edges beyond one for each node
    edges = edges.coalesce(tasks)
    state = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, True, tasks), False, tasks)
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
