"""Spans of texts that look like credentials, by pattern and by token efficiency.

Three patterns find assignments to telling names, access key ids and long hexadecimal
strings.  Random strings that no pattern knows are found by how badly a byte-level
vocabulary compresses them: it writes words in few tokens, but random letters and
digits in one token for every character or two.  Digests of the usual lengths, UUIDs
and strings without both letters and digits are no secrets by this test.

Positions count code points, the end is exclusive.  A null text counts as empty and
has no spans.  Repeated rows are scanned each, an empty table gives an empty result,
and other columns are not read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.pieces import BYTE_LEVEL_PATTERN

#: Below this many characters a token, a string is taken for random.
RANDOM_CHARS_PER_TOKEN = 2.0
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: A text without a match of this holds no span; Arrow tests whole batches for it.
_ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|[A-Za-z0-9+/_=-]{20}""")

Span = tuple[int, int, int]  # start, place in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three patterns, leftmost and non-overlapping within a kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, known: list[Span], tokens_of) -> list[Span]:
    """Strings the vocabulary hardly compresses, outside the ``known`` spans."""
    found = []
    for match in _STRING.finditer(text):
        string, start, end = match[0], match.start(), match.end()
        if (any(c.isdigit() for c in string) and any(c.isalpha() for c in string)
                and not _DIGEST.fullmatch(string) and not _UUID.fullmatch(string)
                and not any(a < end and start < b for a, _, b in known)
                and len(string) < RANDOM_CHARS_PER_TOKEN * len(tokens_of(string))):
            found.append((start, 3, end))
    return found


@lru_cache(maxsize=2)
def _encode(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def find_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, spans`` of every row; a span has ``kind, start, end``, in text order."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_type = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            keys, texts = batch.columns
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(pc.match_substring_regex(texts, _ANY).fill_null(False)):
                text = texts[int(row)].as_py()
                known = pattern_spans(text)
                found = sorted(known + random_spans(text, known, _encode(vocabulary)))
                spans[row] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found]
            yield pa.RecordBatch.from_arrays([keys, pa.array(spans, pa.list_(kind_type))], ["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_secrets(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Counts, a digest of the pattern matches, and all spans of every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
                        number("hex").alias("n_hex"), F.sha2(written(by_pattern), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
