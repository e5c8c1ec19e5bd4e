"""Training on Spark: a class-weighted fusion head and a feature-ranking forest.

The image encoder is frozen (its embeddings are computed once), so the trained
part is a class-weighted logistic head over ``[image embedding, scaled sensor
features]``.  Each epoch is one distributed pass over the cached training
table: every task sums its rows' weighted loss, gradient and accuracy counts
with numpy and returns one small row per model and split, so only those partial sums
(tasks x dimensions numbers) reach the driver, which adds them and applies an
AdamW step.  Early stopping keeps the epoch with the strictly
lowest Val loss and stops after ``patience`` epochs without improvement.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.operators.features import RAW_FEATURES, weight_column
from reefline.session import ensure_workers_import


@dataclass
class HeadModel:
    """Logistic head on raw inputs: ``logit = weight . x + bias``."""
    weight: np.ndarray
    bias: float
    history: list[dict] = field(default_factory=list)
    best_epoch: int = 0


def _dot(x: Column, w: Sequence[float]) -> Column:
    weights = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def logit(x: Column, model: HeadModel) -> Column:
    """Bleached-minus-healthy logit of an input array column."""
    return _dot(x, model.weight) + F.lit(float(model.bias))


def score(x: Column, model: HeadModel) -> Column:
    """Probability of class 1."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit(x, model)))


def _standardize(x: Column, mean: np.ndarray, std: np.ndarray) -> Column:
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v)) for v in std])
    return F.zip_with(F.zip_with(x, m, lambda a, b: a - b), s, lambda a, b: a / b)


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("model", T.IntegerType()), T.StructField("is_train", T.BooleanType()), T.StructField("w_sum", T.DoubleType()),
    T.StructField("loss_sum", T.DoubleType()), T.StructField("g", T.ArrayType(T.DoubleType())),
    T.StructField("g_b", T.DoubleType()), T.StructField("correct", T.LongType()),
    T.StructField("n", T.LongType()),
])
_PARTIAL_TYPES = (pa.int32(), pa.bool_(), pa.float64(), pa.float64(), pa.list_(pa.float64()), pa.float64(), pa.int64(), pa.int64())


def _partial_sums(batches: Iterator[pa.RecordBatch],
                  params: Mapping[int, tuple[np.ndarray, float]]) -> Iterator[pa.RecordBatch]:
    """Per task and model: weighted loss, gradient, accuracy counts of Train and Val rows.

    The inputs are used as they lie in Arrow; pandas would make an object of each row.
    """
    acc = {}
    for batch in batches:
        models, train, labels, weights = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("model", "is_train", "y", "wt"))
        inputs = batch.column("xs")
        values, ends = inputs.flatten().to_numpy(zero_copy_only=False), np.cumsum(inputs.value_lengths().to_numpy())
        for model in np.unique(models):
            if model not in params:  # stopped early
                continue
            w, b = params[model]
            for flag in (False, True):
                at = np.flatnonzero((models == model) & (train == flag))
                if not len(at):
                    continue
                # Models may have inputs of different lengths, rows of one model have not.
                x = (values.reshape(-1, len(w))[at] if len(values) == len(w) * len(models)
                     else values[ends[at, None] - len(w) + np.arange(len(w))])
                y, wt = labels[at], weights[at]
                z = x @ w + b
                p = 1.0 / (1.0 + np.exp(-z))
                nll = np.maximum(z, 0.0) - y * z + np.log1p(np.exp(-np.abs(z)))
                r = wt * (p - y)
                cur = acc.setdefault((int(model), flag), [0.0, 0.0, np.zeros(len(w)), 0.0, 0, 0])
                cur[0] += wt.sum()
                cur[1] += (wt * nll).sum()
                cur[2] += r @ x
                cur[3] += r.sum()
                cur[4] += int(((z > 0).astype(np.float64) == y).sum())
                cur[5] += len(at)
    rows = [(*key, *sums) for key, sums in acc.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(_PARTIAL_TYPES)], _PARTIAL_SCHEMA.fieldNames())


def _epoch_totals(prepared: DataFrame, params: Mapping[int, tuple[np.ndarray, float]]) -> dict[int, dict[bool, dict]]:
    """One pass for all models: per-task partial sums (numpy), combined on the driver.

    ``params`` holds each model's weights and bias.  A task returns at most two
    rows (Train and Val) of ``dim + 6`` numbers for each model, so the driver
    receives O(tasks x dim) values, as in a tree aggregation, and never any
    data rows.
    """
    ensure_workers_import()
    partials = prepared.mapInArrow(lambda it: _partial_sums(it, params), _PARTIAL_SCHEMA)
    out = {}
    for row in partials.collect():
        cur = out.setdefault(row["model"], {}).setdefault(row["is_train"], {
            "w_sum": 0.0, "loss_sum": 0.0, "g": np.zeros(len(row["g"])), "g_b": 0.0, "correct": 0, "n": 0})
        cur["g"] = cur["g"] + np.asarray(row["g"])
        for name in ("w_sum", "loss_sum", "g_b", "correct", "n"):
            cur[name] += row[name]
    return out


class _Fit:
    """One model's weights while it is trained, with AdamW's moments and its best epoch so far."""

    def __init__(self, dim: int):
        self.params = np.zeros(dim + 1)  # the bias comes last
        self.first, self.second = np.zeros(dim + 1), np.zeros(dim + 1)
        self.best, self.best_loss, self.best_epoch = self.params, np.inf, 0
        self.history: list[dict] = []

    def update(self, train: dict, epoch: int, lr: float, weight_decay: float) -> None:
        gradient = np.append(train["g"], train["g_b"]) / train["w_sum"]
        self.first = 0.9 * self.first + 0.1 * gradient
        self.second = 0.999 * self.second + 0.001 * gradient ** 2
        step = (self.first / (1 - 0.9 ** epoch)) / (np.sqrt(self.second / (1 - 0.999 ** epoch)) + 1e-8)
        decay = np.append(np.full(len(gradient) - 1, lr * weight_decay), 0.0)
        self.params = self.params * (1 - decay) - lr * step

    def record(self, totals: dict, epoch: int, lr: float) -> None:
        """What this epoch's weights reach; the lowest Val loss is kept."""
        train, val = totals[True], totals.get(False)
        val_loss = val["loss_sum"] / val["w_sum"] if val else float("nan")
        self.history.append({"epoch": epoch, "lr": lr, "train_loss": train["loss_sum"] / train["w_sum"],
                             "train_acc": 100.0 * train["correct"] / train["n"], "val_loss": val_loss})
        if val_loss < self.best_loss:
            self.best, self.best_loss, self.best_epoch = self.params, val_loss, epoch


def train_heads(data: DataFrame, class_weights: Mapping[int, Mapping[int, float]], x_col: str = "x",
                label_col: str = "label", max_epochs: int = 50, patience: int = 10, lr: float = 0.05,
                weight_decay: float = 1e-3) -> dict[int, HeadModel]:
    """Fit several heads in the same passes over the data, each selecting its epoch by Val loss.

    ``data`` holds ``x`` (array<double>), ``label``, the ``model`` a row is for
    and its ``split`` there ('Train' / 'Val'); ``class_weights`` holds each
    model's loss weights.  Inputs are standardized with the model's own Train
    statistics for the solver; the returned weights apply to raw inputs.  An
    epoch is an update and then the losses it leads to.
    """
    is_train = F.col("split") == "Train"
    moments = {r["model"]: (np.array(r["mean"]), np.array(r["std"])) for r in data.where(is_train).groupBy("model").agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector(F.col(x_col))).alias("s"))
        .select("model", vector_to_array(F.col("s.mean")).alias("mean"), vector_to_array(F.col("s.std")).alias("std")).collect()}
    moments = {k: (mean, np.where(std > 0, std, 1.0)) for k, (mean, std) in moments.items()}
    xs, wt = None, None
    for model, (mean, std) in moments.items():
        own = F.col("model") == model
        scaled, weight = _standardize(F.col(x_col), mean, std), weight_column(class_weights[model], F.col(label_col))
        xs = F.when(own, scaled) if xs is None else xs.when(own, scaled)
        wt = F.when(own, weight) if wt is None else wt.when(own, weight)
    prepared = data.select(F.col("model").cast("int").alias("model"), xs.alias("xs"), F.col(label_col).cast("double").alias("y"),
                           is_train.alias("is_train"), wt.alias("wt")).persist(StorageLevel.MEMORY_AND_DISK)
    fits = {model: _Fit(len(mean)) for model, (mean, _) in moments.items()}
    active = dict(fits)
    try:
        totals = _epoch_totals(prepared, {k: (f.params[:-1], f.params[-1]) for k, f in active.items()})
        for epoch in range(1, max_epochs + 1):
            for model, fit in active.items():
                fit.update(totals[model][True], epoch, lr, weight_decay)
            totals = _epoch_totals(prepared, {k: (f.params[:-1], f.params[-1]) for k, f in active.items()})
            for model, fit in active.items():
                fit.record(totals[model], epoch, lr)
            active = {k: f for k, f in active.items() if epoch - f.best_epoch < patience}
            if not active:
                break
    finally:
        prepared.unpersist()
    heads = {}
    for model, fit in fits.items():
        mean, std = moments[model]
        params = fit.best if fit.best_epoch else fit.params
        weights = params[:-1] / std
        heads[model] = HeadModel(weights, float(params[-1] - weights @ mean), fit.history, fit.best_epoch)
    return heads


def train_head(data: DataFrame, class_weights: Mapping[int, float], **settings) -> HeadModel:
    """Fit one head on the Train rows of ``x, label, split``; see ``train_heads``."""
    return train_heads(data.withColumn("model", F.lit(0)), {0: class_weights}, **settings)[0]


def forest_importance(train: DataFrame, features: Sequence[str] = RAW_FEATURES, label_col: str = "label",
                      weight_col: str = "weight", num_trees: int = 200, max_depth: int = 10,
                      features_per_split: int = 2, seed: int = 42) -> list[tuple[str, float]]:
    """Impurity-based importance of each feature in a weighted random forest.

    A row with a missing feature fails the job.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="__features",
                                handleInvalid="error").transform(
        train.select(*[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label_col).cast("double").alias(label_col), weight_col))
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol=label_col, weightCol=weight_col, numTrees=num_trees,
        maxDepth=max_depth, featureSubsetStrategy=str(features_per_split), seed=seed)
    model = forest.fit(assembled)
    return list(zip(features, model.featureImportances.toArray().tolist()))
