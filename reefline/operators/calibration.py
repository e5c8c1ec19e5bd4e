"""Temperatures that make a run's probabilities match how often it is right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.session import materialize

LOWEST, HIGHEST = 0.05, 20.0
#: Each round cuts a run's interval into so many parts and keeps one.
_PARTS, _ROUNDS = 16, 9


def _loss(margin: Column, sharpness: Column) -> Column:
    """``-ln`` of the true label's probability, finite for any finite margin."""
    scaled = -margin * sharpness
    return F.greatest(scaled, F.lit(0.0)) + F.log1p(F.exp(-F.abs(scaled)))


def fit_temperatures(samples: DataFrame) -> DataFrame:
    """``run_id, n, temperature, loss_before, loss_after`` of every run with usable rows.

    The temperature from 0.05 to 20 with the lowest mean loss of the logits
    divided by it; 1 when all give the same.  The loss is convex in 1 /
    temperature, so the sign of its slope tells the side of the minimum.

    The loss depends on the true label's lead over the other logit alone.  Rows
    are counted by run and lead once, and all rounds work on those counts, for
    all runs at the same time.
    """
    usable = samples.where(S.usable_logits(F.col("logit_healthy"), F.col("logit_bleached")))
    lead = F.col("logit_bleached") - F.col("logit_healthy")
    counts = materialize(usable.groupBy("run_id", F.when(F.col("label") == 1, lead).otherwise(-lead).alias("lead"))
                         .agg(F.count(F.lit(1)).alias("n")))
    runs = counts.groupBy("run_id").agg(F.max(F.abs("lead")).alias("largest")).select(
        "run_id", "largest", F.lit(1 / HIGHEST).alias("low"), F.lit(1 / LOWEST).alias("high"))
    width = (F.col("high") - F.col("low")) / _PARTS
    for _ in range(_ROUNDS):
        slopes = [F.sum(-F.col("lead") * F.col("n") / (1 + F.exp(F.col("lead") * (F.col("low") + width * k)))).alias(f"s{k}")
                  for k in range(_PARTS + 1)]
        falling = F.size(F.filter(F.array(*[f"s{k}" for k in range(_PARTS + 1)]), lambda slope: slope <= 0))
        ends = [F.col("low") + width * F.greatest(F.least(falling + side, F.lit(_PARTS)), F.lit(0)) for side in (-1, 0)]
        runs = materialize(counts.join(runs, "run_id").groupBy("run_id", "largest", "low", "high").agg(*slopes).select(
            "run_id", "largest", ends[0].alias("low"), ends[1].alias("high")))
    fitted = runs.select("run_id", F.when(F.col("largest") == 0, F.lit(1.0)).otherwise(
        2 / (F.col("low") + F.col("high"))).alias("temperature"))
    weighted = [F.sum(F.col("n") * _loss(F.col("lead"), sharpness)) / F.sum("n")
                for sharpness in (F.lit(1.0), 1 / F.col("temperature"))]
    return counts.join(fitted, "run_id").groupBy("run_id", "temperature").agg(
        F.sum("n").alias("n"), weighted[0].alias("loss_before"), weighted[1].alias("loss_after")).select(
        "run_id", "n", "temperature", "loss_before", "loss_after")
