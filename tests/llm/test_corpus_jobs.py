"""Jobs that compare or arrange the documents of a whole corpus."""

import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reefline.llm import chat_format, components, exact_duplicates, near_duplicates, pieces, pivot_search, source_mixing
from reefline.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size long, component_id int"  # with clashing names


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, 0, 0) for i, text, source in rows], DOCS)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


COPIES = [(5, "a  b\tc"), (3, "a b c"), (3, "a b c"), (9, "a b c "), (4, None), (2, ""), (7, "x" * 200_000),
          (8, "x" * 200_000), (10, "x" * 199_999 + "y"), (None, "a b c"), (None, "alone")]


def test_a_small_graph_takes_few_tasks(spark, monkeypatch):
    tasks = []

    def recorded(df, write=components.materialize):
        tasks.append((done := write(df)).rdd.getNumPartitions())
        return done

    monkeypatch.setattr(components, "materialize", recorded)
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {tuple(r) for r in found} == {(i, 0) for i in range(10)}
    assert len(tasks) > 4 and set(tasks[1:]) == {1}


@pytest.mark.parametrize("prime", [exact_duplicates.PRIME, 5])  # few fingerprints: all must be told apart
def test_exact_duplicates(spark, prime):
    docs = documents(spark, [(i, text, None) for i, text in COPIES])
    found = exact_duplicates.exact_duplicates(docs, prime).collect()
    groups = {}
    for i, text in COPIES:
        groups.setdefault(re.sub("[\t-\r ]+", " ", text or ""), []).append(i)
    smallest = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, smallest[t], len(ids), hashlib.sha256(t.encode()).digest()) for t, ids in groups.items() for i in ids]
    assert sorted(map(str, expected)) == sorted(
        str((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["digest"]))) for r in found)
    assert sum(r["kept"] for r in found) == len(groups)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_of_chunks_combine():
    data = bytes(range(256)) * 600
    one = exact_duplicates.Fingerprint()
    parts = [one.chunk(data[i:i + 1000]) for i in range(0, len(data), 1000)]
    total = parts[0]
    for i, part in enumerate(parts[1:], 1):
        total = one.combine(total, part, len(data[1000 * i:1000 * i + 1000]))
    assert total[0] << 31 | total[1] == one.of(data)


def groups_by_force(rows, width):
    """Groups of linked documents by comparing all pairs."""
    sets = {}
    for i, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, width):
    random = np.random.default_rng(1)
    base = [f"w{i}" for i in random.integers(0, 500, 150)]
    rows = []
    for i in range(120):  # variants of one text on both sides of the threshold
        words = list(base)
        for place in random.integers(0, len(words), random.integers(0, 12)):
            words[place] = f"new{random.integers(0, 9)}"
        rows.append((i, " ".join(words), None))
    rows += [(200, "One", None), (201, " one ", None), (202, "one two", None), (203, None, None), (204, " ", None),
             (205, "É x", None), (206, "é x", None)]
    found = near_duplicates.near_duplicates(documents(spark, rows), width).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_by_force(rows, width)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_in_a_crowded_bucket(spark, monkeypatch):
    random = np.random.default_rng(3)
    rows = []
    for i in range(60):  # loosely similar texts of common passages, each followed by near copies
        words = [f"p{p}w{w}" for p in sorted(random.permutation(20)[:10]) for w in range(12)]
        for copy in range(i % 4):
            rows.append((i + 100 * copy, " ".join(words), None))
            words[int(random.integers(0, 120))] = f"new{i}"
            words[int(random.integers(0, 120))] = f"other{i}"
    monkeypatch.setattr(near_duplicates, "table_rows", lambda classes: classes.select("doc_id", F.lit(0).alias("key")))
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    found = near_duplicates.near_duplicates(documents(spark, rows), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups_by_force(rows, 2)


def test_texts_are_shingled_alike_in_parts(monkeypatch):
    texts = pa.array([None if i % 7 == 0 else f"É{i} über Straße {i % 3} Ça va " * (i % 5) for i in range(200)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(200)), texts], ["doc_id", "text"])
    monkeypatch.setattr(pieces, "TEXT_BYTES", 500)
    parts = [near_duplicates.shingle_sets(part.column(1), 2) for part in pieces.text_parts(batch, batch.column(1))]
    whole, ends = near_duplicates.shingle_sets(texts, 2)
    assert len(parts) > 10 and np.array_equal(np.concatenate([s for s, _ in parts]), whole)
    assert sum(len(e) - 1 for _, e in parts) == len(ends) - 1 == 200


def test_near_duplicates_of_no_documents(spark):
    assert near_duplicates.near_duplicates(documents(spark, [(1, "a", None)]).limit(0)).count() == 0
    alone = near_duplicates.near_duplicates(documents(spark, [(None, "a b", None)])).collect()
    assert [(r["component_id"], r["kept"]) for r in alone] == [(None, True)]


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(2)
    rows = [(i, "w " * int(n), ["a", "b", "c", None][i % 4]) for i, n in enumerate(random.integers(1, 90, 2000))]
    sizes = source_mixing.document_sizes(documents(spark, rows + [(5000, None, "a"), (5001, "x", "d"), (5002, "", "e")]))
    targets = {r["source"]: r for r in source_mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    total = sum(r["source_size"] for r in targets.values())
    # Source a (weight 5), d (5) and, after their excess is shared again, b stop at twice their size.
    assert targets["a"]["target"] == 2 * targets["a"]["source_size"] and targets["d"]["target"] == 2
    assert sum(r["target"] for r in targets.values()) == pytest.approx(1.5 * total)
    docs = documents(spark, rows)
    mixed = source_mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    words = dict(mixed.groupBy("source").agg(F.sum(source_mixing.word_count(F.col("text")))).collect())
    sizes = source_mixing.document_sizes(docs)
    for r in source_mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect():
        assert words[r["source"]] == pytest.approx(r["target"], rel=0.01)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert sorted(mixed.select("doc_id").collect()) == sorted(source_mixing.mixed_documents(
        docs.repartition(7), (5, 2, 1)).select("doc_id").collect())
    assert source_mixing.mixed_documents(docs.limit(0), (5, 2, 1)).count() == 0


def test_mix_passes_over_documents_that_do_not_fit(spark):
    random = np.random.default_rng(4)
    rows = [(100 * s + i, "w " * int(n), f"s{s}") for s in range(8) for i, n in enumerate(random.integers(5, 35, 100))]
    rows += [(10_000 + s, "w " * 2000, f"s{s}") for s in range(8)]  # as long as all others of its source
    rows += [(None, f"{i} " + "w " * int(n), "without ids") for i, n in enumerate(random.integers(5, 35, 100))]
    docs = documents(spark, rows)
    mixed = source_mixing.mixed_documents(docs, (1,), total_share=0.4)
    words = dict(mixed.groupBy("source").agg(F.sum(source_mixing.word_count(F.col("text")))).collect())
    for r in source_mixing.source_targets(source_mixing.document_sizes(docs), (1,), 0.4, 2.0).collect():
        assert words[r["source"]] == pytest.approx(r["target"], rel=0.02)


#: Made-up turns; some quote the control strings of the template.
TURNS = [(1, 0, "system", "be brief"), (1, 2, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|x"), (1, 1, "user", None),
         (1, 3, "user\nx%0A", "long " * 50), (1, 4, "assistant", "reply " * 40), (1, 5, "assistant", "<"), (2, 0, None, "hi"),
         (2, 0, None, "hi"), (None, None, "assistant", "no id")]


def test_conversations_read_back_from_windows(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(turns, tokenizer, budget=120)
    found = {r["conv_id"]: r for r in chat_format.read_back(windows).collect()}
    conversations = {}
    for conv_id, turn, role, text in sorted(TURNS, key=lambda t: (t[1] or 0)):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, rows in conversations.items():
        text = "".join(f"{role}\n{text}\n" for role, text in rows)
        loss = "".join(text for role, text in rows if role == "assistant")
        r = found[conv_id]
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), hashlib.sha256(text.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    later = windows.filter("conv_id = 1 AND window > 0").collect()
    assert later and all(r["text"].startswith("<|im_start|>system\nbe brief<|im_end|>") for r in later)
    assert chat_format.format_windows(turns.limit(0), tokenizer).count() == 0


def test_search_equals_all_inner_products(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.normal(size=8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [float("nan")] * 8), (303, [None] + [1.0] * 7), (320, [1.0, 2.0]),
             (321, [3.0, 1.0]), (None, [1.0] * 8)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = pivot_search.integer_vectors(embeddings, 64)
    found = {}
    for r in pivot_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    valid = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all()}
    for query in (i for i in valid if i % 20 == 0):
        scores = sorted((-int(valid[query] @ v), i) for i, v in valid.items() if i != query and len(v) == len(valid[query]))
        assert found[query] == scores[:5]
    assert pivot_search.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0, k=5).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    docs = docs.unionByName(docs.limit(5))  # repeated rows
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 0.7 * counts[0] and counts[5] >= counts[4] > counts[3]


def test_copies_leave_the_pipeline_and_all_others_stay(spark):
    """Made-up rows: copies, a repeated row, missing ids and texts, and one id with two texts."""
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"text {i} " * 9, "a") for i in range(50)] + [(60, "text 3 " * 9, "a"), (3, "text 3 " * 9, "a"), (4, "other", "b"),
                                                            (None, None, None), (None, "", "b"), (70, words, "a"), (71, words + " more", "a")]
    docs = documents(spark, rows).repartition(5)
    once = corpus_pipeline.drop_copies(spark, docs, "").cache()
    assert once.columns == docs.columns
    left = sorted(str((r["doc_id"], r["text"] or "")) for r in once.collect())
    assert left == sorted(str((i, t or "")) for i, t, _ in rows[:50] + [rows[52]] + rows[54:])
    near = corpus_pipeline.drop_near_copies(spark, once, "")
    assert near.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in near.collect()) == sorted(str(r["doc_id"]) for r in once.collect() if r["doc_id"] != 71)
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").count() == 0
