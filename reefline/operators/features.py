"""Model inputs from dataset rows: Train statistics, scaled features, weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sensor features scaled with Train statistics, in model-input order; the
# heatwave flag follows them unscaled.
SCALED_FEATURES = ("sst", "ph", "lat", "lon", "month")
FLAG_FEATURE = "heatwave"
RAW_FEATURES = SCALED_FEATURES + (FLAG_FEATURE,)
SCALE_EPSILON = 1e-8
NORM_EPSILON = 1e-5


class MissingClassError(ValueError):
    """A class has no Train rows, so its loss weight is undefined."""


def feature_stats(train: DataFrame, features: Sequence[str] = SCALED_FEATURES) -> DataFrame:
    """One row per feature: Train rows, mean and sample standard deviation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__std").alias("std")) for c in features])
    return wide.select("n", F.inline(rows)).select("feature", "n", "mean", "std")


def stats_dict(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (few) statistics rows: feature -> (mean, std)."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def scaled_features(stats: Mapping[str, tuple[float, float]], flag: str | None = FLAG_FEATURE,
                    columns: Mapping[str, str] | None = None) -> Column:
    """``array<float>`` of z-scores ``(x - mean) / (std + 1e-8)``, then the flag.

    ``columns`` maps a feature name to the input column holding it.
    """
    columns = columns or {}
    parts = []
    for name, (mean, std) in stats.items():
        x = F.col(columns.get(name, name)).cast("double")
        parts.append((x - F.lit(mean)) / (F.lit(std) + F.lit(SCALE_EPSILON)))
    if flag:
        parts.append(F.col(columns.get(flag, flag)).cast("double"))
    return F.array(*parts).cast("array<float>")


def class_weights(train: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Per class: Train rows n, ``N / n`` and balanced ``N / (K n)``."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    missing = [c for c in classes if not counts.get(c)]
    if missing:
        raise MissingClassError(f"no Train rows for class(es) {missing}")
    total, k = sum(counts[c] for c in classes), len(classes)
    rows = [(c, counts[c], total / counts[c], total / (k * counts[c])) for c in classes]
    return train.sparkSession.createDataFrame(
        rows, "label int, n bigint, weight double, balanced_weight double")


def weight_column(weights: Mapping[int, float], label: Column | None = None) -> Column:
    """Row weight looked up from a small class -> weight mapping."""
    label = F.col("label") if label is None else label
    expr = None
    for c, w in weights.items():
        expr = F.when(label == c, F.lit(w)) if expr is None else expr.when(label == c, F.lit(w))
    return expr


def vector_moments(train: DataFrame, column: str) -> DataFrame:
    """Per dimension of an array column: n, mean and population variance.

    One pass with MLlib's ``Summarizer`` (partial aggregation of the whole
    vector), then one row per dimension.
    """
    summary = (train.select(array_to_vector(F.col(column)).alias("v"))
               .select(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s")))
    n = F.col("s.count")
    mean = vector_to_array(F.col("s.mean"))
    var = vector_to_array(F.col("s.variance"))
    pop_var = F.transform(var, lambda v: v * (n - 1) / n)
    return summary.select(n.alias("n"), F.posexplode(F.arrays_zip(mean.alias("mean"),
                                                                   pop_var.alias("var"))))\
        .select(F.col("pos").cast("int").alias("dimension"), "n",
                F.col("col.mean").alias("mean"), F.col("col.var").alias("var"))


def apply_vector_normalization(df: DataFrame, column: str, moments: DataFrame,
                               scale: Sequence[float] | None = None,
                               shift: Sequence[float] | None = None) -> DataFrame:
    """Replace an array column by ``(x - mean) / sqrt(var + 1e-5) * scale + shift``.

    ``moments`` is the output of ``vector_moments`` (one row per dimension, a
    size fixed by the model), so it is collected and applied as literals.
    """
    rows = sorted(moments.select("dimension", "mean", "var").collect())
    mean = [r["mean"] for r in rows]
    inv = [1.0 / ((r["var"] + NORM_EPSILON) ** 0.5) for r in rows]
    scale = list(scale) if scale is not None else [1.0] * len(rows)
    shift = list(shift) if shift is not None else [0.0] * len(rows)
    coef = F.array(*[F.struct(F.lit(float(m)).alias("m"), F.lit(float(i * g)).alias("a"),
                              F.lit(float(b)).alias("b")) for m, i, g, b in zip(mean, inv, scale, shift)])
    normalized = F.zip_with(F.col(column).cast("array<double>"), coef,
                            lambda x, c: (x - c["m"]) * c["a"] + c["b"])
    return df.withColumn(column, normalized)
