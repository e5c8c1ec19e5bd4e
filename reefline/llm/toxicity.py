"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Reviewers confirm toxic texts; most of a corpus is unlabelled, and some of that is toxic
too.  Treating it as clean would teach a classifier to miss what nobody has reported.
Non-negative positive-unlabelled learning corrects for it: with ``p`` the share of toxic
texts, the risk on clean texts is estimated as that on unlabelled ones minus ``p`` times
that on toxic ones.  Where a model fits so well that the estimate turns negative, training
steps back instead of following it.

The features are words and the beginnings of words, present or not, so one insult counts
in a long text as well.  They are chosen, and the classifier is fitted, on a sample of at
most ``MOST_POSITIVE`` toxic and ``MOST_UNLABELLED`` other texts; scores cover all texts.

A null or empty text has no features and gets the score of one without any.  Without a
confirmed toxic text every score is 0.  Repeated rows are scored each, an empty table gives
an empty result, and no column but the text influences a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.llm.pieces import text_parts
from reefline.session import materialize

MOST_POSITIVE = 6_000
MOST_UNLABELLED = 18_000
MOST_FEATURES = 3_000
#: A feature is used if at least this share of the texts with it seems to be toxic.
LEAST_TOXIC_SHARE = 0.4
#: A text is rejected from this score on.
THRESHOLD = 0.3
_STEPS = 400
_PUNCTUATION = ".,;:!?|()[]\"'*#&%$"


def word_features(word: str) -> list[str]:
    """A lower-case word and its beginnings, which stand for a stem."""
    word = word.strip(_PUNCTUATION)
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)] if word else []


class ToxicityModel:
    """A logistic classifier on the presence of features."""

    def __init__(self, features: list[str], weights: np.ndarray, bias: float):
        self.place = {f: i for i, f in enumerate(features)}
        self.weights, self.bias = weights, bias

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a feature in it, each once."""
        texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
        words = pc.utf8_split_whitespace(texts)
        coded = words.values.dictionary_encode()
        known = [[self.place[f] for f in word_features(w) if f in self.place] for w in coded.dictionary.to_pylist()]
        telling = np.array([bool(k) for k in known], bool)
        codes = coded.indices.to_numpy()
        at = np.flatnonzero(telling[codes]) if len(codes) else np.zeros(0, np.int64)
        rows = np.searchsorted(words.offsets.to_numpy(), at, "right") - 1
        pairs = {(int(r), f) for r, c in zip(rows, codes[at]) for f in known[c]}
        return tuple(np.array(sorted(pairs), np.int64).reshape(-1, 2).T)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The estimated probability that each text is toxic."""
        logits = [np.zeros(0)]
        for part in text_parts(texts, texts):
            rows, features = self.present(part)
            logits.append(self.bias + np.bincount(rows, self.weights[features], minlength=len(part)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -500, 500)))


def fit_positive_unlabelled(rows: np.ndarray, features: np.ndarray, positive: np.ndarray, prior: float,
                            n_features: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``rows`` and ``features`` pair texts with their features; ``positive`` tells for
    each text whether it is a confirmed one or from the unlabelled sample.
    """
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        logits = weights[-1] + np.bincount(rows, weights[features], minlength=len(positive))
        toxic = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
        as_clean = np.logaddexp(0, logits) * share
        clean_risk = as_clean[~positive].sum() - prior * as_clean[positive].sum()
        on_clean = toxic * share * np.where(positive, -prior, 1.0)
        on_toxic = (toxic - 1) * share * np.where(positive, prior, 0.0)
        slope = on_toxic + on_clean if clean_risk >= 0 else -on_clean
        gradient = np.append(np.bincount(features, slope[rows], minlength=n_features), slope.sum())
        gradient[:-1] += 1e-4 * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.2 / step ** 0.5 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    # The bias is set last, so that the unlabelled texts are as toxic as the prior says.
    others = np.bincount(rows, weights[features], minlength=len(positive))[~positive]
    low, high = -50.0, 50.0
    for _ in range(60):
        bias = (low + high) / 2
        mean_score = (1 / (1 + np.exp(-np.clip(others + bias, -500, 500)))).mean() if len(others) else 0.0
        low, high = (low, bias) if mean_score > prior else (bias, high)
    return weights[:-1], low


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits a model on a bounded sample of ``docs``, with ``labels.toxic`` for some of them."""
    known = labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ToxicityModel([], np.zeros(0), -1000.0)

    def sample(ids: DataFrame, most: int, positive: bool) -> DataFrame:
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", F.lit(positive).alias("positive"))

    chosen = sample(known.filter("toxic = 1").select("doc_id"), MOST_POSITIVE, True).unionByName(
        sample(docs.select("doc_id").filter(~is_held_out(F.col("doc_id"))), MOST_UNLABELLED, False))
    # The sample has a fixed size, so it can be sent to every worker.
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {True: Counter(), False: Counter()}
        for batch in batches:
            for positive, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set((text or "").lower().split())
                numbers[positive].update({f for w in words for f in word_features(w)})
        for positive, found in numbers.items():
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64()),
                                              pa.array([positive] * len(found), pa.bool_())], ["feature", "n", "positive"])

    sizes = {r["positive"]: r["count"] for r in texts.groupBy("positive").count().collect()}
    n_toxic = F.coalesce(F.sum(F.when(F.col("positive"), F.col("n"))), F.lit(0))
    n_all = F.coalesce(F.sum(F.when(~F.col("positive"), F.col("n"))), F.lit(0))
    # The share of toxic texts among those with a feature, counted low for rare ones.
    surely = (F.col("n_toxic") - 1.5 * F.sqrt("n_toxic")) / max(sizes.get(True, 0), 1)
    toxic_share = prior * surely * sizes.get(False, 0) / (F.col("n_all") + 1)
    telling = (texts.mapInArrow(count, "feature string, n long, positive boolean").groupBy("feature")
               .agg(n_toxic.alias("n_toxic"), n_all.alias("n_all")).filter(toxic_share >= LEAST_TOXIC_SHARE)
               .orderBy(F.desc("n_toxic"), "feature").limit(MOST_FEATURES))
    features = [r["feature"] for r in telling.select("feature").collect()]
    blank = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_parts(whole, whole.column(1))):
            rows, found = blank.present(batch.column(1))
            parts = np.split(found, np.searchsorted(rows, np.arange(1, len(batch))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts[:len(batch)], pa.list_(pa.int64()))],
                                             ["positive", "features"])

    data = texts.mapInArrow(encode, "positive boolean, features array<long>").orderBy("positive", "features").collect()
    positive = np.array([r["positive"] for r in data], bool)
    rows = np.repeat(np.arange(len(data)), [len(r["features"]) for r in data])
    found = np.array([f for r in data for f in r["features"]], np.int64)
    return ToxicityModel(features, *fit_positive_unlabelled(rows, found, positive, min(prior, 0.99), len(features)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column, computed on Arrow batches."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of three quarters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select(F.col("doc_id").cast("long"), is_held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
