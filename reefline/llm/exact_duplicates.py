"""Documents with equal texts, found by composable polynomial fingerprints.

A text is equal to another when both are identical after replacing every run of
ASCII white space by one space.  Its fingerprint is the value of its bytes as a
polynomial, modulo a prime, at two points.  Chunks are hashed on their own and
combined by ``hash(a + b) = hash(a) * point ** len(b) + hash(b)``, so a huge text
never needs arrays of its own size.  Texts with equal fingerprints are then compared
chunk by chunk: copies of a chunk collapse where they are read, so a group of
thousands of copies moves little data.  Fingerprints shared by different texts are
told apart by the digest of the whole text.

A null text counts as empty.  Of equal texts the row with the smallest ``doc_id``
stays, and one of them if that row is repeated; a null ``doc_id`` comes last.  An
empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.membership import SLOTS, may_contain, slot_bitmap
from reefline.llm.pieces import text_parts
from reefline.session import materialize

PRIME = (1 << 31) - 1
POINTS = (918_273_645, 1_357_913_579)
#: Bytes hashed and compared at a time; sums of a chunk stay below 2**56.
CHUNK = 1 << 16
#: Runs of white space other than a single space.
_WHITE_SPACE = re.compile(rb"[\t-\r][\t-\r ]*| [\t-\r ]+")
_KEY = ["fingerprint", "n_bytes"]


def normalized(text: bytes | None) -> bytes:
    """The text with every run of white space as one space."""
    return _WHITE_SPACE.sub(b" ", text or b"")


class Fingerprint:
    """Polynomial hashes at two points, packed into one integer."""

    def __init__(self, prime: int = PRIME):
        self._prime = prime
        self._powers = []
        for point in POINTS:
            powers = np.ones(CHUNK, np.uint64)
            size = 1
            while size < CHUNK:  # doubles the filled part
                powers[size:2 * size] = powers[:size] * np.uint64(pow(point, size, prime)) % np.uint64(prime)
                size *= 2
            self._powers.append(powers[::-1].copy())

    def chunk(self, data: bytes) -> tuple[int, ...]:
        """The hashes of at most ``CHUNK`` bytes."""
        values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        return tuple(int(np.dot(values, p[CHUNK - len(values):])) % self._prime for p in self._powers)

    def combine(self, left: tuple[int, ...], right: tuple[int, ...], right_bytes: int) -> tuple[int, ...]:
        """The hashes of two neighbouring stretches as one."""
        return tuple((a * pow(point, right_bytes, self._prime) + b) % self._prime
                     for a, b, point in zip(left, right, POINTS))

    def of(self, data: bytes) -> int:
        """The fingerprint of a whole text."""
        total = self.chunk(data[:CHUNK])
        for start in range(CHUNK, len(data), CHUNK):
            part = data[start:start + CHUNK]
            total = self.combine(total, self.chunk(part), len(part))
        return total[0] << 31 | total[1]


def fingerprints(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """``doc_id, fingerprint, n_bytes, digest`` of every row."""
    schema = "doc_id long, fingerprint long, n_bytes long, digest binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprint(prime)
        for batch in (part for whole in batches for part in text_parts(whole, whole.column(1))):
            texts = [normalized(t) for t in batch.column(1).cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(fingerprint.of, texts), pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                ["doc_id", "fingerprint", "n_bytes", "digest"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(read, schema)


def different_texts(docs: DataFrame, shared: DataFrame, prime: int = PRIME) -> DataFrame:
    """The keys in ``shared`` whose texts are not all equal, compared by chunks."""
    bitmap = slot_bitmap(shared.select(F.pmod("fingerprint", F.lit(SLOTS))))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprint(prime)
        for batch in (part for whole in batches for part in text_parts(whole, whole.column(0))):
            texts = [normalized(t) for t in batch.column(0).cast(pa.large_binary()).to_pylist()]
            keys = np.array([fingerprint.of(t) for t in texts], np.int64)
            for row in np.flatnonzero(may_contain(bitmap, keys % SLOTS)):
                text = texts[row]
                parts = [text[i:i + CHUNK] for i in range(0, max(len(text), 1), CHUNK)]
                n = len(parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[row]] * n, pa.int64()), pa.array([len(text)] * n, pa.int64()),
                    pa.array(range(n), pa.int64()), pa.array(parts, pa.binary())], [*_KEY, "part", "bytes"])

    parts = docs.select("text").mapInArrow(chunks, "fingerprint long, n_bytes long, part long, bytes binary")
    distinct = parts.groupBy(*_KEY, "part", "bytes").agg(F.lit(1).alias("one"))
    variants = distinct.groupBy(*_KEY, "part").agg(F.count("one").alias("variants"))
    return variants.filter("variants > 1").select(*_KEY).distinct()


def exact_duplicates(docs: DataFrame, prime: int = PRIME) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``."""
    rows = materialize(fingerprints(docs, prime))
    shared = rows.groupBy(*_KEY).count().filter("count > 1").select(*_KEY)
    differ = different_texts(docs, shared, prime).withColumn("differs", F.lit(True))
    # Texts told apart carry their digest in the key, all others an empty one.
    key = [*_KEY, "told_apart"]
    counted = (rows.join(materialize(differ), _KEY, "left")
               .withColumn("told_apart", F.when(F.col("differs"), F.col("digest")).otherwise(F.lit(b"")))
               .groupBy(*key, "doc_id", "digest").agg(F.count(F.lit(1)).alias("repeats")))
    counted = materialize(counted)
    groups = materialize(counted.groupBy(*key).agg(
        F.min("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")).filter("group_size > 1"))
    joined = counted.join(groups, key, "left")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("repeat"), "digest",
    ).select("doc_id", "keep_id", "group_size",
             (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"), "digest")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
