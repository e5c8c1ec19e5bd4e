"""Training several models at once, cross-validation, and encoders that the caller supplies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reefline.operators import images as I
from reefline.operators import imaging
from reefline.operators import splits as S
from reefline.operators import training as TR
from reefline.plans import crossvalidation as C


def made_up_rows(n=200, dim=4, seed=5, noise=0.5):
    """Inputs of two classes that overlap a little."""
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    x = rng.normal(size=(n, dim)) * noise + np.outer(2.0 * y - 1, rng.normal(size=dim))
    return x * [1, 10, 0.1, 1] + [0, 100, 0, 0], y


def losses(x, y, weights, w, b):
    z = x @ w + b
    return (weights * (np.logaddexp(0, z) - y * z)).sum() / weights.sum(), 100 * np.mean((z > 0) == y)


def trained_by_hand(x, y, train, class_weights, epochs, patience, lr=0.05, decay=1e-3):
    """AdamW in plain numpy: an update, then the losses that it leads to."""
    mean, std = x[train].mean(0), x[train].std(0, ddof=1)
    x, weights = (x - mean) / std, np.where(y == 1, class_weights[1], class_weights[0])
    w, b, m, v, best, history = np.zeros(x.shape[1]), 0.0, 0, 0, (np.inf, 0, None), []
    for epoch in range(1, epochs + 1):
        residual = weights[train] * (1 / (1 + np.exp(-(x[train] @ w + b))) - y[train])
        g = np.append(residual @ x[train], residual.sum()) / weights[train].sum()
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g ** 2
        step = lr * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.999 ** epoch)) + 1e-8)
        w, b = w * (1 - lr * decay) - step[:-1], b - step[-1]
        val = losses(x[~train], y[~train], weights[~train], w, b)[0]
        history.append((*losses(x[train], y[train], weights[train], w, b), val))
        if val < best[0]:
            best = val, epoch, (w / std, b - (w / std) @ mean)
        elif epoch - best[1] >= patience:
            break
    return history, best


def test_history_and_weights_equal_numpy_for_models_trained_together(spark):
    x, y = made_up_rows()
    sides = np.random.default_rng(1).random((2, len(y))) < 0.7
    rows = [(x[i].tolist(), int(y[i]), k, "Train" if sides[k, i] else "Val") for k in range(2) for i in range(len(y))]
    data = spark.createDataFrame(rows, "x array<double>, label int, model int, split string").repartition(5)
    weights = {0: {0: 1.5, 1: 2.5}, 1: {0: 3.0, 1: 1.0}}
    heads = TR.train_heads(data, weights, max_epochs=30, patience=3)
    for k, head in heads.items():
        history, (_, best_epoch, (w, b)) = trained_by_hand(x, y, sides[k], weights[k], 30, 3)
        assert [(h["train_loss"], h["train_acc"], h["val_loss"]) for h in head.history] == [pytest.approx(h) for h in history]
        assert head.best_epoch == best_epoch >= 1
        assert head.weight == pytest.approx(w) and head.bias == pytest.approx(b)


def test_folds_are_even_and_share_no_reading(spark):
    photos = spark.range(103).select(F.col("id").alias("file_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    clean = spark.range(58).select(F.col("id").alias("reading_id"), (F.col("id") % 2).cast("int").alias("label"),
                                   *[F.lit(1.0).alias(c) for c in ("sst", "ph", "lat", "lon")],
                                   F.lit(1).alias("month"), F.lit(0).alias("heatwave"))
    one = sorted(C.pair_in_folds(photos, clean).collect())
    assert one == sorted(C.pair_in_folds(photos.repartition(7), clean.repartition(3)).collect()) and len(one) == 103
    for label in (0, 1):
        sizes = [sum(r.fold == k and r.label == label for r in one) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    folds = {}
    for r in one:
        folds.setdefault(r.reading_id, set()).add(r.fold)
        assert r.reading_id % 2 == r.label == (r.file_id % 3 == 0)
    assert all(len(f) == 1 for f in folds.values())
    with pytest.raises(S.SplitError, match="fewer than 5"):
        C.pair_in_folds(photos.limit(6), clean)
    with pytest.raises(S.SplitError, match="readings"):
        C.pair_in_folds(photos, clean.where("label = 0"))


def test_a_fold_never_reaches_its_own_model(spark):
    x, y = made_up_rows(150)
    rows = [(i, x[i].tolist(), int(y[i]), i % 5) for i in range(len(y))]
    schema = "file_id long, x array<double>, label int, fold int"
    scores = {r.file_id: r.score for r in C.cross_validate(spark.createDataFrame(rows, schema), max_epochs=8).collect()}
    assert np.mean([(scores[i] > 0.5) == y[i] for i in scores]) > 0.8
    # With the labels of fold 2 turned round, the scores of fold 2 stay as they are.
    turned = [(i, v, 1 - label if fold == 2 else label, fold) for i, v, label, fold in rows]
    again = {r.file_id: r.score for r in C.cross_validate(spark.createDataFrame(turned, schema), max_epochs=8).collect()}
    assert all(again[i] == pytest.approx(scores[i], abs=1e-12) for i in scores if i % 5 == 2)
    assert any(abs(again[i] - scores[i]) > 1e-3 for i in scores if i % 5 != 2)


def decoded_photos(spark, *shapes):
    rng = np.random.default_rng(6)
    photos = [rng.integers(0, 256, (*shape, 3)).astype(np.uint8) for shape in shapes]
    return photos, spark.createDataFrame([(i, *p.shape[:2], p.tobytes()) for i, p in enumerate(photos)],
                                         "file_id long, height int, width int, pixels binary")


def onnx_model() -> bytes:
    """A tiny ONNX model, written field by field: the mean of the channels, flattened."""
    def number(value):
        return bytes([value]) if value < 128 else bytes([value & 127 | 128, value >> 7])

    def field(tag, value):
        if isinstance(value, int):
            return number(tag << 3) + number(value)
        value = value.encode() if isinstance(value, str) else value
        return number(tag << 3 | 2) + number(len(value)) + value

    def floats(name, *sizes):
        shape = b"".join(field(1, field(1, size)) for size in sizes)
        return field(1, name) + field(2, field(1, field(1, 1) + field(2, shape)))

    axes = field(5, field(1, "axes") + field(8, 1) + field(20, 7))
    nodes = [field(1, "x") + field(2, "m") + field(4, "ReduceMean") + axes, field(1, "m") + field(2, "y") + field(4, "Flatten")]
    graph = b"".join(field(1, node) for node in nodes) + field(2, "g")
    graph += field(11, floats("x", 1, 3, 8, 16)) + field(12, floats("y", 1, 128))
    return field(1, 8) + field(8, field(2, 13)) + field(7, graph)


def test_encoder_file_is_shipped_to_the_workers(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    file = tmp_path / "encoder.onnx"
    file.write_bytes(onnx_model())
    photos, table = decoded_photos(spark, (8, 16), (8, 16))
    job = I.transform_images(table, ["tensor"], output="embedding", encoder=str(file))
    file.rename(tmp_path / "moved.onnx")  # from here on only the shipped copy is left
    for r in job.collect():
        assert r.embedding == pytest.approx(imaging.to_tensor(photos[r.file_id]).mean(axis=0).reshape(-1).tolist(), abs=1e-5)
