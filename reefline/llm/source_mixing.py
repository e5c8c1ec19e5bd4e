"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a share of the mix's words by its weight, but at most a fixed
number of times its own.  A document is taken a whole number of times for certain;
the rest of the source's share is a sample without replacement.  Each document draws
a uniform number ``u`` and is ranked by its odds ``u / (1 - u)`` divided by the odds of
its inclusion.  The lowest ranks are taken until one doesn't fit in the share.  It is
passed over, and the next ones that fit in what is missing are taken in the same way,
until less than a thousandth of the share is missing or nothing fits.  One more document
is taken where that brings the source nearer to its target.

A source is then described by a few ranges of ranks, and whether a document is taken follows
from its own row and those.  The texts are never shuffled, however large a source is.
Draws are hashes of ``doc_id``, or of the text where that is null, so reruns agree, and
repeated rows are taken together.
A null source is a source of its own; a null or empty text has no words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefline.functions.hashing import draw_hash, HASH_RANGE
from reefline.operators.ranking import running_totals
from reefline.session import materialize

SEED = 42
#: A source is filled until less than its share divided by this is missing.
_PRECISION = 1000
#: Ranges of the draws in which the words of one source are summed in parallel.
_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of stretches without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(doc_id: Column, text: Column) -> Column:
    """A uniform number between 0 and 1, neither of them included."""
    key = F.coalesce(doc_id.cast("string"), F.concat(F.lit("text "), F.xxhash64(text).cast("string")))
    return (draw_hash(SEED, "mix", key) + 0.5) / F.lit(HASH_RANGE * 1.001)


def _odds_ratio(draw: Column, inclusion: Column) -> Column:
    return F.try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)


def _numbered(sources: DataFrame) -> DataFrame:
    """Adds each source's position by code point, null last, without one task sorting all."""
    ordered = materialize(sources.orderBy(F.col("source").asc_nulls_last())
                          .withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # one row for each partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    index = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(parts, part == F.col("part")).select("source", "source_size", index.alias("number"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """``source, source_size, number, target`` from the ``source, size`` of documents."""
    sources = _numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weight = F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int"))
    sources = materialize(sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_copies))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    # Raise the share of one unit of weight until the sources that stop at their
    # limit and the others together take the total.
    unit, last = 0.0, None
    while unit != last:
        last = unit
        stopped = F.col("most") <= F.col("weight") * F.lit(unit)
        taken, open_weight = sources.agg(F.sum(F.when(stopped, F.col("most"))),
                                         F.sum(F.when(~stopped, F.col("weight")))).first()
        if open_weight:
            unit = max(unit, (total - (taken or 0.0)) / open_weight)
    return sources.select("source", "source_size", "number",
                          F.least("most", F.col("weight") * F.lit(unit)).alias("target"))


def _in_ranges(rank: Column, size: Column, ranges: Column) -> Column:
    """Whether a document is in one of its source's ranges and fits in what was missing there."""
    return F.coalesce(F.exists(ranges, lambda r: (rank > r["after"]) & (rank <= r["last"]) & (size <= r["most"])), F.lit(False))


def _filled_ranges(drawn: DataFrame, shares: DataFrame) -> DataFrame:
    """``number, ranges, missing`` of the sources that have documents within their share."""
    steps = None
    left = shares.select("number", "sampled", F.lit(-1.0).alias("after"), F.col("sampled").alias("most"))
    while not left.isEmpty():
        fitting = drawn.join(left, "number").filter("rank > after AND size <= most").groupBy(
            "number", "sampled", "after", "most", "rank", "draw").agg(F.sum("size").alias("words"))
        summed = running_totals(fitting, ["number"], ["rank", "draw"], F.floor(F.col("draw") * _BUCKETS), {"total": "words"})
        fits = F.col("total") <= F.col("most")
        step = materialize(summed.groupBy("number", "sampled", "after", "most").agg(
            F.max(F.when(fits, F.col("rank"))).alias("last"), F.min(F.when(~fits, F.col("rank"))).alias("passed"),
            (F.col("most") - F.coalesce(F.max(F.when(fits, F.col("total"))), F.lit(0))).alias("missing")))
        steps = step if steps is None else steps.unionByName(step)
        left = materialize(step.filter(F.col("passed").isNotNull() & (F.col("missing") * _PRECISION >= F.col("sampled"))).select(
            "number", "sampled", F.col("passed").alias("after"), F.col("missing").alias("most")))
    if steps is None:
        return shares.select("number", F.array(F.struct(*[F.lit(0.0).alias(c) for c in ("after", "last", "most")])).alias("ranges"),
                             F.col("sampled").alias("missing"))
    return steps.groupBy("number").agg(F.collect_list(F.struct("after", "last", "most")).alias("ranges"),
                                       F.min("missing").alias("missing"))


def sampling_plan(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source's documents are taken: certain copies and the ranks beyond them."""
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = materialize(targets.withColumn("certain", F.floor(rate)).withColumn("inclusion", rate - F.floor(rate))
                       .withColumn("sampled", F.col("target") - F.col("certain") * F.col("source_size")))
    shares = plan.filter("inclusion > 0")
    drawn = materialize(sizes.filter("size > 0").join(shares, sizes["source"].eqNullSafe(shares["source"])).select(
        "number", "draw", _odds_ratio(F.col("draw"), F.col("inclusion")).alias("rank"), "size"))
    plan = materialize(plan.join(_filled_ranges(drawn, shares), "number", "left")
                       .withColumn("missing", F.coalesce("missing", "sampled")))
    beyond = (drawn.join(plan.select("number", "ranges", "missing"), "number")
              .filter(~_in_ranges(F.col("rank"), F.col("size"), F.col("ranges")))
              .groupBy("number", "missing", "rank").agg(F.sum("size").alias("words"))
              .withColumn("off", F.abs(F.col("missing") - F.col("words"))))
    extra = beyond.filter("off < missing").groupBy("number").agg(F.min_by("rank", F.struct("off", "rank")).alias("extra_rank"))
    return materialize(plan.join(extra, "number", "left").select(
        "source", "source_size", "target", "certain", "inclusion", "ranges", "extra_rank"))


def copies(draw: Column, size: Column, plan: str = "plan") -> Column:
    """How often the mix takes a document, on a row with its source's plan as a struct."""
    inclusion = F.col(f"{plan}.inclusion")
    rank = _odds_ratio(draw, inclusion)
    chosen = _in_ranges(rank, size, F.col(f"{plan}.ranges")) | F.coalesce(rank == F.col(f"{plan}.extra_rank"), F.lit(False))
    return F.col(f"{plan}.certain") + F.when((inclusion > 0) & chosen, 1).otherwise(0)


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, draw``, written once as every later step needs them."""
    return materialize(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                                   _draw(docs["doc_id"], docs["text"]).alias("draw")))


def mixed_documents(docs: DataFrame, weights: Sequence[float], total_share: float = 1.5,
                    most_copies: float = 2.0) -> DataFrame:
    """The rows of the mix: those of ``docs``, each as often as it is taken."""
    sizes = document_sizes(docs)
    plan = sampling_plan(sizes, source_targets(sizes, weights, total_share, most_copies))
    plan = plan.select(F.struct("*").alias("__plan"))
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col("__plan.source")))
    times = copies(_draw(docs["doc_id"], docs["text"]), word_count(docs["text"]), "__plan").cast("int")
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times))).select(*[docs[c] for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by weights 5, 2 and 1 takes."""
    sizes = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plan = sampling_plan(sizes, source_targets(sizes, (5, 2, 1), total_share=1.5, most_copies=2.0))
    joined = sizes.join(plan.select(F.struct("*").alias("plan")), F.col("source").eqNullSafe(F.col("plan.source")))
    return joined.select(F.col("doc_id").cast("long"), "size", "plan.source_size", "plan.target",
                         (F.col("size") * copies(F.col("draw"), F.col("size"))).cast("long").alias("taken"))
