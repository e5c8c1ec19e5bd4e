"""Packing token sequences into fixed-length training sequences with little padding.

Each document becomes its token ids and an end id.  Stretches of the full length
are cut off from its start; what remains is shorter than a sequence.  The
remainders are packed by *shortest pack first* on their length histogram: lengths
are placed from the longest to the shortest, each into the packs with the most
room, and only the number of packs of each pattern is kept.  That takes one small
table of counts, whatever the size of the corpus.  Pieces of equal length are then
numbered in parallel, and a piece's number tells its pattern, pack and offset.

A null or empty text gives one piece that holds the end id.  Repeated rows are
packed each, an empty table gives an empty result, other columns are not read.
"""

from __future__ import annotations

import os
import zlib
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.pieces import byte_level_encoder
from reefline.operators.ranking import dense_index
from reefline.session import materialize

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = f"{_PIECES}, sequence_id long, offset long"
#: Groups in which pieces of one length are numbered in parallel.
_RANK_BUCKETS = 1024


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill at most ``capacity``, with their number of packs."""
    packs: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)  # by tokens used
    used: list[int] = []

    def put(pattern: tuple[int, ...], tokens: int, number: int) -> None:
        if not packs[tokens]:
            insort(used, tokens)
        packs[tokens][pattern] += number

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not used or used[0] + length > capacity:
                put((length,), length, left)
                break
            tokens = used[0]
            pattern, number = packs[tokens].popitem()
            taken = min(number, left)
            if taken < number:
                packs[tokens][pattern] = number - taken
            elif not packs[tokens]:
                used.pop(0)
            put((*pattern, length), tokens + length, taken)
            left -= taken
    return [(pattern, number) for tokens in used for pattern, number in packs[tokens].items()]


class _Places:
    """Where the n-th piece of a length goes: its sequence and its offset there."""

    _LENGTH = 1 << 42  # pieces of one length are numbered below this

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]):
        taken: Counter[int] = Counter()
        rows, sequence = [], 0
        for pattern, number in patterns:
            offset = 0
            for length in pattern:
                rows.append((length * self._LENGTH + taken[length], sequence, offset))
                taken[length] += number
                offset += length
            sequence += number
        self._first, self._sequence, self._offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * self._LENGTH + number
        row = np.searchsorted(self._first, key, "right") - 1
        return self._sequence[row] + key - self._first[row], self._offset[row]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document, with a checksum of each piece's ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _PIECES.split(", ")]
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            keys, texts = batch.columns
            for key, ids in zip(keys.to_pylist(), byte_level_encoder(tokenizer).encode(texts)):
                data = ids.astype("<u4", copy=False).tobytes() + end
                total = len(data) // 4
                rows += [(key, start, min(capacity, total - start),
                          zlib.crc32(data[4 * start:4 * (start + capacity)]), total)
                         for start in range(0, total, capacity)]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and ``offset``."""
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id))
    # At most ``capacity`` rows reach the driver: one for each length.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _Places(shortest_pack_first(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, number = batch.columns
            sequence, offset = places.find(columns[2].to_numpy(), number.to_numpy())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                             [f.split()[0] for f in _PLACED.split(", ")])

    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_BUCKETS))
    numbered = dense_index(pieces, ["length"], [bucket, "doc_id", "start", "ids_crc32"], bucket, "number")
    return numbered.select(*pieces.columns, "number").mapInArrow(place, _PLACED)


def build_sequences(docs: DataFrame, packed: DataFrame, tokenizer: str, capacity: int = 2048,
                    end_id: int = 1, pad_id: int = 0) -> DataFrame:
    """``sequence_id, ids``: the padded sequences that ``packed`` describes.

    Sequences whose length is a power of two are left unpadded.  ``doc_id`` must
    be unique in ``docs``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.columns
            ids = [np.append(x, np.uint32(end_id)).astype(np.int32)
                   for x in byte_level_encoder(tokenizer).encode(texts)]
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "doc_ids"])

    encoded = docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(encode, "doc_id long, doc_ids array<int>")
    parts = packed.join(encoded, "doc_id").select(
        "sequence_id", F.struct("offset", F.slice("doc_ids", F.col("start") + 1, F.col("length")).alias("ids")).alias("part"))
    joined = parts.groupBy("sequence_id").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list("part")), lambda p: p["ids"])).alias("ids"))
    length = F.size("ids")
    padding = F.when(length.bitwiseAND(length - 1) == 0, 0).otherwise(capacity - length)
    return joined.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), padding)).alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
