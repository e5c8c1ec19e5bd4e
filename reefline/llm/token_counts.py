"""Token counts of whole texts under a public tokenizer, to budget a training run.

Workers receive Arrow batches and return lengths only; the ids never leave them.
Where the tokenizer drops white space, texts are cut at spaces and line breaks,
which no token crosses, so a very long text is as cheap a unit as a short one and
each distinct word is encoded once.  Words go to the encoder in batches of about
equal size in characters.

A null text counts as empty and has no tokens.  Repeated rows are counted each,
an empty table gives an empty result, and other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Characters that go to the encoder at a time.
BATCH_CHARS = 200_000
#: Words whose counts a Python worker remembers, about 120 bytes each.
MEMO_WORDS = 1_000_000


class TokenCounter:
    """Counts tokens with a ``tokenizers`` JSON file, with no special tokens added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._cuts_at_space = (self._lengths([" ", "\n", "a b", "a\nb", "a", "b"]) == [0, 0, 2, 2, 1, 1]
                               and not any(c.isspace() for s in special for c in s))
        self._known: dict[str, int] = {"": 0}

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._cuts_at_space:
            return np.array([n for part in _even_batches(texts.to_pylist()) for n in self._lengths(part)], np.int64)
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > MEMO_WORDS:
            self._known = {"": 0}
        known = self._known
        for part in _even_batches([w for w in distinct if w not in known]):
            known.update(zip(part, self._lengths(part)))
        of_word = np.array([known[w] for w in distinct], np.int64)
        total = np.concatenate([[0], np.cumsum(of_word[coded.indices.to_numpy()])])
        ends = words.offsets.to_numpy()
        return total[ends[1:]] - total[ends[:-1]]


def _even_batches(texts: list[str]) -> Iterator[list[str]]:
    part: list[str] = []
    chars = 0
    for text in texts:
        part.append(text)
        chars += len(text) + 1
        if chars >= BATCH_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            tokens = _counter(tokenizer).count(texts)
            yield pa.RecordBatch.from_arrays(
                [ids, pc.binary_length(texts).fill_null(0).cast(pa.int64()), pa.array(tokens),
                 pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    selected = docs.select(docs[id_col].cast("long"), docs[text_col])
    return selected.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a 2,048-token context."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, limit=2048)
