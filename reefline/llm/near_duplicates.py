"""Groups of documents with nearly equal texts, by tensored MinHash banding.

A document is the set of its distinct shingles of a few words.  Two documents are linked
when the sets' Jaccard similarity is 0.8 or more, and linked documents form groups.

Locality-sensitive hashing needs many tables with selective keys, which usually takes as
many MinHash values as tables times values in a key.  Here a key is a pair: one half from
each of two small collections of half keys.  ``HALVES`` of them on each side make
``HALVES ** 2`` tables from about the square root of the hash values.  A pair of documents
that agree on any half of both sides meets in a table.

Documents with equal sets count as one from the start.  Within a table's bucket, documents
are compared with its smallest one, and those linked with it leave the bucket.  A document
that is linked with one of them has a similarity of 0.6 or more with the smallest, as
distances add up.  A large group of near copies thus gives one pair for each of its rows.

What remains of a bucket is compared as a whole: its documents, not their pairs, are sent to
blocks of bounded size, and a block returns one link for each document at most.  Buckets that
hold the same documents are compared once.  Documents within reach of 0.6 form clusters, and
what is still apart in a cluster is compared in such blocks too.  All links are confirmed on
full sets, and none between documents that meet in a table is missed.

Words are stretches without ASCII white space, with A-Z in lower case.  A text with fewer
words than a shingle is one shingle; without words, or null, it is linked with nothing.
Rows with the same ``doc_id`` are one document with the links of all of them.  A null
``doc_id`` links nothing.  An empty table gives an empty result, other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.components import connected_components
from reefline.llm.membership import may_contain, slot_bitmap, slot_of
from reefline.llm.pieces import text_parts
from reefline.session import materialize

#: Half keys on each side, and MinHash values in each.  Documents of similarity 0.8 meet
#: in a table with probability 0.998, those of 0.85 with 0.9998.
HALVES = 10
VALUES = 3
#: Documents in a block when the rest of a bucket or of a cluster is compared.
BLOCK = 256
#: Shingles hashed at a time: few enough for the CPU's caches.
_STEP = 100_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 63, 2 * HALVES * VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, 2 * HALVES * VALUES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    count = max(len(words) - width + 1, min(len(words), 1))
    hashes = np.zeros(count, np.uint64)
    for place in range(min(width, len(words))):
        hashes = _mixed(hashes * _MIX + words[place:place + count])
    return np.unique(hashes)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all texts, and where each text's begin and end."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    coded = words.values.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)
    codes, ends = coded.indices.to_numpy(), words.offsets.to_numpy()
    if "" in distinct:  # before leading and after trailing white space
        kept = codes != distinct.index("")
        codes, ends = codes[kept], np.concatenate([[0], np.cumsum(kept)])[ends]
    sets = [_shingles(hashes[codes[start:end]], width) for start, end in zip(ends, ends[1:])]
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def half_keys(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``2 * HALVES`` half keys of each non-empty set; rows of empty sets are 0."""
    keys = np.zeros((len(ends) - 1, 2 * HALVES), np.uint64)
    full = np.flatnonzero(np.diff(ends))
    first = 0
    while first < len(full):
        last = max(first + 1, int(np.searchsorted(ends[full + 1], ends[full[first]] + _STEP, "right")))
        rows = full[first:last]
        part = shingles[ends[rows[0]]:ends[rows[-1] + 1]]
        for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            lowest = np.minimum.reduceat(part * factor + term, ends[rows] - ends[rows[0]])
            keys[rows, i // VALUES] = _mixed(keys[rows, i // VALUES] * _MIX + lowest)
        first = last
    return keys


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, halves`` of every row; equal digests mean equal sets."""
    schema = "doc_id long, n_shingles long, digest binary, halves array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole, whole.column(1))):
            shingles, ends = shingle_sets(batch.column(1), width)
            digests = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() for a, b in zip(ends, ends[1:])]
            keys = half_keys(shingles, ends).view(np.int64)
            halves = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 2 * HALVES, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), pa.array(digests, pa.binary()), halves],
                                             ["doc_id", "n_shingles", "digest", "halves"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(sign, schema)


def table_rows(classes: DataFrame) -> DataFrame:
    """``key, doc_id``: every class in each of the ``HALVES ** 2`` tables.

    Each class becomes that many rows, so they are dealt over all tasks first: partitions
    that were merged for their small size would overflow a task's memory.
    """
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classes = classes.repartition(tasks, "doc_id")
    left, right = F.slice("halves", 1, HALVES), F.slice("halves", HALVES + 1, HALVES)
    keys = F.flatten(F.transform(left, lambda a, i: F.transform(right, lambda b, j: F.xxhash64(a, b, i, j))))
    return classes.select("doc_id", F.explode(keys).alias("key"))


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the documents in the only column of ``ids``, and of a few others."""
    bitmap = slot_bitmap(ids.select(slot_of(ids.columns[0])))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(may_contain(bitmap, batch.column(2).to_numpy())))
            yield from map(read, text_parts(found, found.column(1)))

    def read(part: pa.RecordBatch) -> pa.RecordBatch:
        shingles, ends = shingle_sets(part.column(1), width)
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.ListArray.from_arrays(ends.astype(np.int32), shingles.view(np.int64))], ["id", "shingles"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id IS NOT NULL")
    return keyed.withColumn("slot", slot_of("id")).mapInArrow(sets, "id long, shingles array<long>")


def compared(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``a, b, linked`` of the ``pairs`` ``a, b`` of ids with a similarity of 0.6 or more."""
    found = _sets_of(docs, pairs.select(F.explode(F.array("a", "b"))), width)
    both = (pairs.join(found.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    counts = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                         (F.size("of_a") + F.size("of_b")).alias("total"))
    union = F.col("total") - F.col("common")
    return counts.filter(100 * F.col("common") >= 60 * union).select(
        "a", "b", (100 * F.col("common") >= 80 * union).alias("linked"))


def near_pairs(docs: DataFrame, rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b, linked`` of a bucket's smallest document with others of a similarity of 0.6 or more.

    Also ``key, doc_id``: what is left of the buckets of ``rows`` that hold others.
    """
    shared = rows.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).filter("a < last")
    met = materialize(rows.join(shared, "key").filter("doc_id != a").select("key", "a", F.col("doc_id").alias("b")))
    near = materialize(compared(docs, materialize(met.select("a", "b").distinct()), width))
    # Documents leave a bucket only when linked: nearer ones can be linked with others out of reach.
    left = met.join(near, ["a", "b"], "left").filter("linked IS NULL OR NOT linked").select(
        "key", F.col("b").alias("doc_id"), F.col("linked").isNull().alias("far"))
    counts = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_if("far").alias("n_far"))
    return near, left.join(counts.filter("n > 1 AND n_far > 0").select("key"), "key").select("key", "doc_id")


def links_in_bucket(table: pa.Table) -> pa.Table:
    """Links that join the same documents as all links between those of a block do."""
    ids = table["id"].to_numpy()
    lists = table["shingles"].combine_chunks()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    sizes = np.diff(ends)
    distinct, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    mark, group = np.zeros(len(distinct), np.int64), np.arange(len(ids))
    for row in range(len(ids)):
        own = places[ends[row]:ends[row + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[places], ends[:-1])
        mark[own] = 0
        found = np.unique(group[100 * common >= 80 * (sizes + sizes[row] - common)])
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]
    joined = np.flatnonzero(group != np.arange(len(ids)))
    return pa.table({"a": ids[joined], "b": ids[group[joined]]})


def links_in_buckets(docs: DataFrame, left: DataFrame, width: int) -> DataFrame:
    """Links ``a, b`` between the documents that are left together in a bucket of ``key, doc_id``."""
    left = materialize(left)
    members = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *[
        F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"hash{salt}") for salt in (1, 2)])
    once = members.groupBy("n", "hash1", "hash2").agg(F.min("key").alias("key")).select("key", "n")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = left.join(once, "key").withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    pairs = placed.select("key", F.col("doc_id").alias("id"), F.explode(F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))).alias("pair"))
    sets = _sets_of(docs, left.select("doc_id"), width)
    return pairs.join(sets, "id").groupBy("key", "pair").applyInArrow(links_in_bucket, "a long, b long")


def links_in_block(table: pa.Table) -> pa.Table:
    """Links between documents of different groups, one for each document and group."""
    ids, groups, fixed = (table[c].to_numpy() for c in ("id", "component", "in_largest"))
    lists = table["shingles"].combine_chunks()
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    sizes = np.diff(ends)
    distinct, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    mark = np.zeros(len(distinct), np.int64)
    links = set()
    for row in np.flatnonzero(~fixed):
        own = places[ends[row]:ends[row + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[places], ends[:-1])
        mark[own] = 0
        near = (100 * common >= 80 * (sizes + sizes[row] - common)) & (groups != groups[row])
        _, first = np.unique(groups[near], return_index=True)
        links.update((int(ids[row]), int(other)) for other in ids[near][first])
    a, b = zip(*sorted(links)) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_within_reach(docs: DataFrame, near: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """Links ``a, b`` between different ``groups`` of one cluster of ``near`` documents.

    A cluster's documents outside its largest group are compared with all others, in
    blocks; those of the largest group are linked with each other already.
    """
    clusters = connected_components(near).withColumnRenamed("component", "cluster")
    members = materialize(clusters.join(groups, "node", "left").select(
        F.col("node").alias("id"), "cluster", F.coalesce("component", "node").alias("component")))
    sizes = members.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = materialize(sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("n_largest"),
        (F.sum("n") - F.max("n")).alias("n_others")).filter("n_others > 0"))
    blocks = {side: F.ceil(F.col(side) / BLOCK).cast("int") for side in ("n_largest", "n_others")}
    is_largest = F.col("component") == F.col("largest")
    own = F.pmod(F.xxhash64("id"), F.when(is_largest, blocks["n_largest"]).otherwise(blocks["n_others"])).cast("int")
    placed = members.join(largest, "cluster").select(
        "id", "cluster", "component", is_largest.alias("in_largest"), own.alias("own"),
        blocks["n_largest"].alias("largest_blocks"), blocks["n_others"].alias("other_blocks"))
    # Block pairs: one of the others with one of the largest group, or with one of the others.
    with_largest = F.when(F.col("in_largest"), F.transform(
        F.sequence(F.lit(0), F.col("other_blocks") - 1), lambda i: F.struct(i.alias("i"), F.col("own").alias("j"), F.lit(True).alias("side")))
    ).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("largest_blocks") - 1), lambda j: F.struct(F.col("own").alias("i"), j.alias("j"), F.lit(True).alias("side"))))
    among_others = F.when(F.col("in_largest"), F.array()).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("other_blocks") - 1),
        lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j"), F.lit(False).alias("side"))))
    pairs = placed.withColumn("pair", F.explode(F.concat(with_largest, among_others)))
    sets = _sets_of(docs, placed.select("id"), width)
    return pairs.join(sets, "id").select("cluster", "pair", "id", "component", "in_largest", "shingles").groupBy(
        "cluster", "pair").applyInArrow(links_in_block, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included, and
    the document with that id is the one kept.
    """
    signed = materialize(signatures(docs, width))
    classes = materialize(signed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves")))
    near, left = near_pairs(docs, table_rows(classes), width)
    links = materialize(near.filter("linked").select("a", "b").unionByName(links_in_buckets(docs, left, width)))
    groups = connected_components(links)
    more = materialize(links_within_reach(docs, near, groups, width))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    found = materialize(classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")))
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by 2-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)
