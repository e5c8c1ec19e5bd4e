"""Passages that occur more than once in a corpus, found with suffix arrays and removed.

A passage is a string of ``length`` bytes.  Every byte that such a string covers goes when
the string also starts anywhere else, in the same document or another one.

One suffix array of a whole corpus fits on no machine, and arrays of single parts miss what
parts share.  So each string of ``length`` bytes has an anchor: the smallest hash of the
stretches of half its length in it.  Neighbouring strings mostly share their anchor and are
kept together as one piece, and equal strings have equal anchors wherever they are.  Pieces
are then dealt into shards by anchor, and each shard is sorted on its own (see
``suffix_arrays``); common prefixes of ``length`` bytes or more are the repeated strings.

Only text that can be repeated is moved.  Anchors that occur once are ruled out first, and of
equal pieces one stands for all.  An anchor shared by very many different pieces, as a
common notice between varied texts has, would make a shard of any size; there each string's
own hash is counted instead.  No text is sorted or collected as a whole.

A null text is empty, and texts shorter than ``length`` have no repeats.  Long texts are
read in bounded steps.  Rows that are equal in id and text are each other's repeats.  An
empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.membership import may_contain, slot_bitmap, slot_of, slots_for
from reefline.llm.pieces import text_parts
from reefline.llm.suffix_arrays import common_prefixes, suffix_array
from reefline.session import ensure_workers_import, materialize, new_run_dir

LENGTH = 200
#: Bytes whose strings get their anchors at a time.
STEP = 1 << 18
#: Strings in a piece at most, so that runs of one character give equal pieces.
PIECE = 1000
#: Bytes of pieces in a shard, on average.
SHARD_BYTES = 1 << 19
#: Different pieces with one anchor that a shard takes.
MOST_PIECES = 2000


def stretch_hashes(data: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on."""
    factor, hashes, done = (0x9E3779B97F4A7C15 * seed | 1) & (1 << 64) - 1, data.astype(np.uint64) + np.uint64(seed), 1
    while done < width:
        more = min(done, width - done)
        hashes = hashes[:-more] * np.uint64(factor) + (hashes[more:] ^ (hashes[more:] >> np.uint64(31)))
        factor, done = (factor * factor + 2) & (1 << 64) - 1, done + more
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    done = 1
    while done < width:
        more = min(done, width - done)
        values, done = pick(values[:-more], values[more:]), done + more
    return values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text's begin and end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _steps(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Bounded steps through the bytes of all texts.

    Each has its start, the bytes from there on, and for each string of ``length`` bytes
    whether it lies in one text, and its anchor.
    """
    first, last = ends[:-1], ends[1:] - length + 1  # strings of a text start from first up to last
    first, last = first[last > first], last[last > first]
    for start in range(0, len(data) - length + 1, STEP):
        part = data[start:start + STEP + length - 1]
        count = len(part) - length + 1
        near = slice(np.searchsorted(last, start, "right"), np.searchsorted(first, start + count))
        changes = np.zeros(count + 1, np.int8)
        np.add.at(changes, np.maximum(first[near] - start, 0), 1)
        np.add.at(changes, np.minimum(last[near] - start, count), -1)
        whole = np.cumsum(changes[:-1], dtype=np.int8).astype(bool)
        hashes = stretch_hashes(part, length // 2)
        anchors = _sliding(hashes, length - length // 2 + 1, np.minimum)
        yield start, hashes, whole, np.where(whole, anchors, np.uint64(0))


def anchor_counts(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of all strings, and how many places in the texts have each."""
    found = [np.zeros(0, np.uint64)]
    width = length - length // 2
    for _, hashes, _, anchors in _steps(*text_bytes(texts), length):
        # A place is an anchor when it is the smallest of some string around it.
        around = np.concatenate([np.zeros(width, np.uint64), anchors, np.zeros(width, np.uint64)])
        found.append(hashes[hashes == _sliding(around, width + 1, np.maximum)])
    return np.unique(np.concatenate(found), return_counts=True)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor`` of all those that more than one place has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in text_parts(batch.column(0), batch.column(0))):
            anchors, places = anchor_counts(texts, length)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(places)], ["anchor", "places"])

    counts = docs.select("text").mapInArrow(count, "anchor long, places long")
    return counts.groupBy("anchor").agg(F.sum("places").alias("places")).filter("places > 1").select("anchor")


def pieces(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, id, key, start, piece``: text around the ``anchors``, and around a few others.

    ``id`` and ``key`` tell the document, as ``document_key`` gives them.
    """
    size = slots_for(anchors.count())
    bitmap = slot_bitmap(anchors.select(F.col("anchor").bitwiseAND(F.lit(size - 1))), size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole, whole.column(2))):
            data, ends = text_bytes(batch.column(2))
            for start, _, whole, values in _steps(data, ends, length):
                new = np.ones(len(values), bool)
                new[1:] = (values[1:] != values[:-1]) | (whole[1:] != whole[:-1])
                first = np.flatnonzero(new)
                count = np.diff(np.concatenate([first, [len(values)]]))
                kept = whole[first] & may_contain(bitmap, (values[first] & np.uint64(size - 1)).astype(np.int64))
                first, count = first[kept], count[kept]
                parts = -(-count // PIECE)
                place = PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
                first, count = np.repeat(first, parts) + place, np.minimum(np.repeat(count, parts) - place, PIECE)
                value = values[first].view(np.int64)
                first = first + start
                row = np.searchsorted(ends, first, "right") - 1
                found = [data[a:b].tobytes() for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value), pa.array([xxhash.xxh3_128_digest(f) for f in found], pa.binary()),
                     batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                     pa.array(first - ends[row]), pa.array(found, pa.binary())],
                    ["anchor", "digest", "id", "key", "start", "piece"])

    schema = "anchor long, digest binary, id long, key long, start long, piece binary"
    return docs.select(*document_key(), "text").mapInArrow(cut, schema)


def document_key() -> list:
    """``id, key``, which only rows equal in ``doc_id`` and text share; neither is null."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("key")]


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that cover the same as the given ones, apart from each other and in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([new[1:], [True]])]


def repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """``digest, first, last``: what the strings that occur twice in the shard cover of each piece."""
    pieces = shard["piece"].to_pylist()
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    # UTF-8 has no byte 255: it ends each piece, and becomes 0 when all bytes rise by one.
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    previous, shared = common_prefixes(text, suffix_array(text))
    repeated = np.flatnonzero(shared >= length)
    repeated = np.unique(np.concatenate([repeated, previous[repeated]]))
    begins = np.cumsum(sizes + 1) - sizes - 1
    first, last = _spans(repeated, repeated + length)
    piece = np.searchsorted(begins, first, "right") - 1
    return pa.table({"digest": shard["digest"].take(pa.array(piece)), "first": first - begins[piece],
                     "last": last - begins[piece]})


def repeats_by_hash(crowded: DataFrame, length: int) -> DataFrame:
    """The same for pieces with very common anchors, by counting each string's 128-bit hash."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, piece in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(piece.as_py(), np.uint8)
                one, two = (stretch_hashes(data, length, seed).view(np.int64) for seed in (1, 3))
                yield pa.RecordBatch.from_arrays([pa.array([digest.as_py()] * len(one), pa.binary()),
                                                  pa.array(np.arange(len(one))), pa.array(one), pa.array(two)],
                                                 ["digest", "first", "one", "two"])

    rows = materialize(crowded.select("digest", "piece").mapInArrow(strings, "digest binary, first long, one long, two long"))
    common = rows.groupBy("one", "two").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("one", "two")
    return rows.join(common, ["one", "two"]).select("digest", "first", (F.col("first") + length).alias("last"))


def repeated_parts(found: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """``digest, first, last``: repeated parts of pieces with ``repeated`` anchors; for whole pieces ``last`` is null."""
    numbered = found.withColumn("number", F.xxhash64("id", "key", "start"))
    distinct = materialize(numbered.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("number")))
    # An anchor's only piece repeats nothing but itself, if it occurs once.
    anchors = distinct.join(repeated, "anchor").groupBy("anchor").agg(F.count(F.lit(1)).alias("n_pieces"), F.max("n").alias("most"))
    shared = anchors.filter("n_pieces > 1 OR most = 1").select("anchor", (F.col("n_pieces") > MOST_PIECES).alias("crowded"))
    needed = materialize(distinct.join(shared, "anchor").select("number", "crowded"))
    n_needed = needed.count()
    size = slots_for(n_needed)
    bitmaps = [slot_bitmap(needed.filter(F.col("crowded") == crowded).select(slot_of("number", slots=size)), size)
               for crowded in (False, True)]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(3).to_numpy()
            crowded = may_contain(bitmaps[1], slots)
            rows = pa.array(crowded | may_contain(bitmaps[0], slots))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crowded)],
                                             ["anchor", "digest", "piece", "crowded"]).filter(rows)

    picked = numbered.select("anchor", "digest", "piece", slot_of("number", slots=size).alias("slot")).mapInArrow(
        pick, "anchor long, digest binary, piece binary, crowded boolean")
    shards = max(1, n_needed * (length + length // 4) // SHARD_BYTES)
    in_shards = picked.filter("NOT crowded").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy(
        "shard").applyInArrow(lambda shard: repeats_in_shard(shard, length), "digest binary, first long, last long")
    whole = distinct.filter("n > 1").select("digest", F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    return whole.unionByName(in_shards).unionByName(repeats_by_hash(picked.filter("crowded"), length))


def _removed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``doc_id, n_bytes, spans, kept`` from rows of ``doc_id, text`` and lists of spans."""
    data, ends = text_bytes(batch.column(1))
    found, rows = batch.column(2).flatten(), np.arange(len(batch))
    row = np.repeat(rows, pc.list_value_length(batch.column(2)).fill_null(0).to_numpy())
    # Texts lie one place apart here, so that spans never join over their borders.
    first, last = _spans(*(found.field(side).to_numpy() + ends[row] + row for side in ("start", "end")))
    row = np.searchsorted(ends[:-1] + rows, first, "right") - 1
    changes = np.zeros(len(data) + 1, np.int8)
    np.add.at(changes, first - row, 1)
    np.add.at(changes, last - row, -1)
    stays = np.cumsum(changes[:-1], dtype=np.int8) == 0
    kept_ends = np.concatenate([[0], np.cumsum(stays)])[ends].astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(side - ends[row] - row) for side in (first, last)], ["start", "end"])
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(np.diff(ends)),
         pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32), spans),
         pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(kept_ends), pa.py_buffer(data[stays])])],
        ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each text's repeated ``spans`` of bytes, and what is left of it."""
    ensure_workers_import()
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    repeated = materialize(repeated_anchors(docs, length))
    pieces(docs, repeated, length).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    places = found.select("digest", "id", "key", "start", F.octet_length("piece").cast("long").alias("size"))
    # One row for each different piece, or the parts of a common one would multiply with its places.
    parts = repeated_parts(found, repeated, length).groupBy("digest").agg(
        F.max(F.col("last").isNull()).alias("whole"), F.collect_list(F.struct("first", "last")).alias("parts"))
    parts = parts.withColumn("parts", F.when(~F.col("whole"), F.col("parts")))
    spans = places.join(parts, "digest").select("id", "key", F.when(
        F.col("whole"), F.array(F.struct(F.col("start"), (F.col("start") + F.col("size")).alias("end")))).otherwise(F.transform(
            "parts", lambda part: F.struct((F.col("start") + part["first"]).alias("start"), (F.col("start") + part["last"]).alias("end"))
        )).alias("spans")).groupBy("id", "key").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_removed, text_parts(batch, batch.column(1)))

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *document_key()).join(spans, ["id", "key"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
