"""Jobs that read each text on its own: page text, tokens, secrets, toxicity."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reefline.llm import packing, page_text, pieces, secret_scan, token_counts, toxicity
from reefline.llm.pieces import ByteLevelEncoder

DOCS = "doc_id long, text string, source string, n_tokens int, spans int"  # with clashing names

#: Made up: white space of every kind, special tokens and marks at the cuts.
ODD_TEXTS = [None, "", " ", "a", " a", "a ", "a  b", "a\n\nb", "a \n b", "\n", "x  y", "a\x1fb c", "<|endoftext|> a",
             "it's 12% <|endoftext|>", "中文 \U0001f600!", "é É", "tab\tand\r\nline", "word " * 3000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, 0, 0) for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "s", 1, 1), (None, "b", None, 0, 0)]
    return spark.createDataFrame(rows, DOCS)


def test_ids_equal_those_of_whole_texts():
    encoder, tokenizer = ByteLevelEncoder(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    for text, ids in zip(ODD_TEXTS, encoder.encode(pa.array(ODD_TEXTS))):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(odd_docs, name):
    tokenizer = Tokenizer.from_file(path(name))
    found = token_counts.count_tokens(odd_docs, path(name), limit=100).collect()
    expected = sorted((str(r["doc_id"]), len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids))
                      for r in odd_docs.collect())
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in found) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in found)
    assert token_counts.count_tokens(odd_docs.limit(0), path(name), 1).count() == 0


def test_packs_hold_every_token_once(spark, odd_docs):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    docs = odd_docs.filter("doc_id IS NOT NULL AND source IS NULL")
    packed = packing.pack_documents(docs, path("byte_bpe_50k.json"), capacity=64)
    sequences = {r["sequence_id"]: r["ids"]
                 for r in packing.build_sequences(docs, packed, path("byte_bpe_50k.json"), capacity=64).collect()}
    rebuilt = {}
    for r in packed.orderBy("doc_id", "start").collect():
        part = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        rebuilt.setdefault(r["doc_id"], []).extend(part)
    for row in docs.collect():
        assert rebuilt[row["doc_id"]] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [1]
    lengths = [len(ids) for ids in sequences.values()]
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths) and len(lengths) == max(sequences) + 1
    assert packing.pack_documents(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_texts_are_encoded_a_little_at_a_time(monkeypatch):
    encoder, sizes = pieces.ByteLevelEncoder(path("byte_bpe_50k.json")), []

    def encoded(texts, encode=encoder._encode_part):
        sizes.append(sum(map(len, texts.to_pylist())))
        return encode(texts)

    monkeypatch.setattr(encoder, "_encode_part", encoded)
    ids = list(encoder.encode(pa.array(["word " * 60_000] * 8)))
    assert sum(sizes) == 8 * 300_000 and max(sizes) <= 1 << 20
    assert len({x.tobytes() for x in ids}) == 1 and len(ids) == 8


def test_shortest_pack_first_keeps_counts():
    histogram = {60: 5, 40: 7, 30: 2, 3: 100}
    patterns = packing.shortest_pack_first(histogram, 100)
    assert all(sum(p) <= 100 for p, _ in patterns)
    assert {n: sum(p.count(n) * c for p, c in patterns) for n in histogram} == histogram


#: Made-up credentials in the shapes that real ones have.
SECRETS = [
    ("Password = 'abcd1234' x", [("assign", 0, 20)]),
    ("token=short", []),
    ("id AKIA" + "Q" * 12 + ".", [("access", 3, 19)]),
    ("md5 " + "0f" * 16, [("hex", 4, 36)]),
    ("MD5 " + "0F" * 16 + " and 123e4567-e89b-12d3-a456-426614174000", []),
    ("see xK9vQ2mZp7Lw4Rt8Yb3N now", [("random", 4, 24)]),
    ("internationalization-of-everything2", []),
    ("\U0001f600 secret: zzzzzzzz", [("assign", 2, 18)]),
    (None, []),
]


def test_secret_spans(spark):
    docs = spark.createDataFrame([(i, text, "s", 0, 0) for i, (text, _) in enumerate(SECRETS)], DOCS)
    found = secret_scan.find_secrets(docs, path("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["spans"]] for r in found] == [spans for _, spans in SECRETS]


PAGES = [
    ("<nav>Home</nav><article><h1>A &amp; B</h1><p>one <b>two</b><br>three<p>four<div class='ad'>buy</div></article>x",
     "A & B\n\none two three\n\nfour"),
    ("<main><p>a<script>var t='</p>'</script> b</p><aside>side</aside><form><p>mail</p></form></main>", "a b"),
    ("<article><p>kept</p><section id='comments'><article>nice</article></section><!-- c --></article>", "kept"),
    ("<body class='has-sidebar'><article>&lt;i&gt;  x</article><footer>f", "<i> x"),
    (None, ""), ("", ""), ("plain  text", "plain text"),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_page_blocks(page, text):
    assert "\n\n".join(page_text.page_blocks(page or "")[0]) == text


def test_repeated_runs_of_a_host_are_dropped(spark):
    menu, end = "Home News About us Contact our team", "All rights reserved by the old company"
    rows = [(i, f"http://a.org/{i}", f"<div>{menu}</div><div>story {i} is told only here once</div><div>{end}</div>")
            for i in range(4)]
    rows += [rows[0], (8, "http://b.org/1", f"<div>{menu}</div>"), (9, None, None)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r["page_id"], r["text"], r["n_chars"]) for r in found)
    story = [(i, f"story {i} is told only here once", 30) for i in (0, 0, 1, 2, 3)]
    assert texts == story + [(8, menu, len(menu)), (9, "", 0)]


def test_positive_unlabelled_risk_separates_toxic_texts(spark):
    random = np.random.default_rng(3)
    words = [f"word{i}" for i in range(200)]
    # Made up: a fifth of the texts carries the stem of an insult.
    rows = [(i, " ".join(random.choice(words, 30)) + (f" grumbl{i % 7}" if i % 5 == 0 else ""), "s", 0, 0)
            for i in range(1500)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(0, 1500, 2)],
                                   "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*rows, (9999, None, None, 0, 0), (9998, "", None, 0, 0)], DOCS)
    model = toxicity.train(docs, labels)
    scored = {r["doc_id"]: r["score"] for r in docs.select(
        "doc_id", toxicity.toxicity_score(model, docs["text"]).alias("score")).collect()}
    right = [(scored[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(1500)]
    assert np.mean(right) > 0.98
    assert scored[9999] == scored[9998] < toxicity.THRESHOLD


def test_nothing_is_toxic_without_confirmed_texts(spark):
    docs = spark.createDataFrame([(1, "a", "s", 0, 0)], DOCS)
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels)
    assert model.score(pa.array(["a", None])).max() < 1e-6


@pytest.mark.parametrize("page, text", [
    ("<article><p>One</p><button>Two<p>Three</p></article>", "One\n\nTwo\n\nThree"),  # never closed
    ("<article><p>One</p><video src=a><p>Three</p></article>", "One\n\nThree"),
    ("<main><p>A long text of the page itself.</p><article>Teaser</article><p>More.</p></main>",
     "A long text of the page itself.\n\nTeaser\n\nMore."),
    ("<main><p>By A</p><article>The long text of an article.</article></main>", "The long text of an article."),
    ("<article><h2 id='search-algorithms'>Search</h2><p class='related-work'>Others</p><p class='menu-item'>Soup</p></article>",
     "Search\n\nOthers\n\nSoup"),
    ("<article><div class='related-posts'>No</div><div id='shareButtons'>No</div><div class='site-footer'>No</div>Yes</article>", "Yes"),
    ("<article>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</article>", "Here x=2 holds"),
])
def test_article_text_is_not_lost(page, text):
    assert "\n\n".join(page_text.page_blocks(page)[0]) == text


def test_short_entries_that_a_host_repeats(spark):
    rows = [(i, f"http://a.org/{i}", f"<div>Home</div><div>Text number {i} of this host</div><div>Only {i}</div>") for i in range(4)]
    rows += [(9, "http://b.org/", "<div>Home</div><div>Elsewhere</div>")]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"Text number {i} of this host\n\nOnly {i}" for i in range(4)} | {9: "Home\n\nElsewhere"}


def test_boxes_that_a_host_repeats_within_articles(spark):
    box, quote = "<div class='b7'><p>Read us</p><p>every week</p></div>", "<p>A passage that all of them quote in full</p>"
    rows = [(i, f"http://a.org/{i}", f"<article><p>Story {i} is told only here once</p>{quote}{box}<div>Its end {i}</div></article>")
            for i in range(4)]
    rows += [(9, "http://b.org/", f"<article><p>Elsewhere</p>{box}</article>")]
    # Copies of one article with other ends, and a box that only a few of many pages share.
    rows += [(10 + i, f"http://c.org/{i}", f"<article><div>One long text in several versions</div><p>{i}</p></article>") for i in range(3)]
    rows += [(20 + i, f"http://d.org/{i}", f"<article><p>Number {i} of a long series</p>{'<div>run me</div>' * (i < 3)}</article>")
             for i in range(20)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {i: [f"Story {i} is told only here once", "A passage that all of them quote in full", f"Its end {i}"] for i in range(4)}
    texts |= {9: ["Elsewhere", "Read us", "every week"]} | {10 + i: ["One long text in several versions", str(i)] for i in range(3)}
    texts |= {20 + i: [f"Number {i} of a long series"] + ["run me"] * (i < 3) for i in range(20)}
    assert {r["page_id"]: r["text"].split("\n\n") for r in found} == texts
