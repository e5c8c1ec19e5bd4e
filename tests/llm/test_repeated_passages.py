"""Suffix arrays against sorted suffixes, and repeated passages against counting every string."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reefline.llm import repeated_passages
from reefline.llm.suffix_arrays import common_prefixes, suffix_array

DOCS = "doc_id long, text string, spans int, key string, anchor int"  # with clashing names


def random_strings(random, count):
    letters = int(random.choice([2, 3, 5, 256]))
    strings = [bytes(random.integers(1, letters, int(random.integers(1, 60))).astype(np.uint8)) for _ in range(count)]
    return strings + [strings[0], strings[0] * 3] * int(random.integers(0, 2))


def test_suffix_arrays_equal_sorted_suffixes():
    random = np.random.default_rng(0)
    cases = [[b"a"], [b"banana"], [b"aaaa", b"aaaa", b"aa"], [b"mississippi", b"issi", b"ba"]]
    for strings in cases + [random_strings(random, 1 + i % 3) for i in range(200)]:
        data = b"".join(s + b"\0" for s in strings)
        text = np.frombuffer(data, np.uint8)
        array = suffix_array(text)
        suffixes = [data[i:data.index(0, i)] for i in range(len(data))]
        assert sorted(array) == list(range(len(data)))
        assert [suffixes[i] for i in array] == sorted(suffixes)
        previous, shared = common_prefixes(text, array)
        for before, i in zip(array, array[1:]):
            a, b = suffixes[before], suffixes[i]
            assert previous[i] == before
            assert shared[i] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def by_force(rows, length):
    """``doc_id, n_bytes, n_spans, left`` by counting every string of ``length`` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        yield doc_id, len(t), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), left


def compare(spark, rows, length):
    docs = spark.createDataFrame([(i, t, 0, "", 0) for i, t in rows], DOCS).repartition(5)
    found = repeated_passages.without_repeats(docs, length).collect()
    assert sorted(map(str, by_force(rows, length))) == sorted(
        str((r["doc_id"], r["n_bytes"], len(r["spans"]), bytes(r["kept"]))) for r in found)
    assert all(s["end"] - s["start"] >= length for r in found for s in r["spans"])


def corpus():
    """Prose of few words with copies, shared passages, a notice in a third of all texts, runs and odd rows."""
    random = np.random.default_rng(4)
    words = ["reef", "Ríf", "sea", "珊瑚", "tide", "a", "coral\0", "of", "the"]
    def prose(n):
        return " ".join(random.choice(words, n))
    notice = prose(12)
    rows = [(i, prose(40) + notice + prose(30) if i % 3 == 0 else prose(60)) for i in range(90)]
    rows += [(100 + i, rows[1][1]) for i in range(40)] + [(200, "x" * 5000 + prose(5)), (201, "ab" * 700), (202, "z" * 49)]
    rows += [(203, None), (204, ""), (None, prose(50)), (None, None), (5, prose(20)), (7, "q" + rows[4][1]), (8, notice)]
    return rows + rows[2:4]


@pytest.mark.parametrize("most", [2, 2000])  # with few pieces for an anchor, strings are counted by hash
@pytest.mark.parametrize("length", [24, 51])
def test_removed_passages_equal_counting_all_strings(spark, monkeypatch, length, most):
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", most)
    compare(spark, corpus(), length)


def test_texts_longer_than_a_step(spark, monkeypatch):
    text = "".join(np.random.default_rng(9).choice(list("abcd"), 3000))
    steps = []
    for step in (700, 1 << 20):
        monkeypatch.setattr(repeated_passages, "STEP", step)
        parts = list(repeated_passages._steps(*repeated_passages.text_bytes(pa.array(["ab", text, None, text[:500]])), 20))
        steps.append((np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts])))
    assert len(parts) == 1 and all(np.array_equal(a, b) for a, b in zip(*steps))
    assert steps[0][0].sum() == 2981 + 481


def test_nothing_to_remove(spark):
    compare(spark, [(1, "short"), (2, None)], 200)
    empty = spark.createDataFrame([], DOCS)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_digests_of_documents(spark, sf0001):
    found = {r["doc_id"]: r for r in repeated_passages.documents_without_repeats(spark, sf0001).collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert len(found) == len(rows)
    for doc_id, n_bytes, n_spans, left in by_force(rows, 200):
        r = found[doc_id]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (n_bytes, n_bytes - len(left), n_spans)
        assert r["kept_sha256"] == hashlib.sha256(left).hexdigest()
