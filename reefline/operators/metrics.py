"""Evaluation of scored validation samples, per training run.

Inputs are rows ``(score_id, run_id, file_id, label, logit_healthy,
logit_bleached)``.  Runs can be very unequal in size (one run may hold a third
of all rows), so every per-run computation is either a map-side-combined
aggregation or a bucketed running total (``operators.ranking``); no step sends
a run's raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.functions import scores as S
from reefline.operators.ranking import dense_index, running_totals
from reefline.session import materialize

F1_EPSILON = 1e-8
# Score-id range of one ranking bucket when numbering a run's rows by score_id.
SCORE_ID_BUCKET = 1 << 16
# Resolution of the log-odds buckets used for running totals over scores.
_LOGODDS_LIMIT = 40.0
_LOGODDS_STEPS = 64


def usable_samples(samples: DataFrame) -> DataFrame:
    """Rows whose two logits are present and not NaN."""
    return samples.where(S.usable_logits(F.col("logit_healthy"), F.col("logit_bleached")))


def softmax_scores(samples: DataFrame) -> DataFrame:
    """Class probabilities of usable rows; ``score`` is P(bleached)."""
    both = S.class_scores(F.col("logit_healthy"), F.col("logit_bleached"))
    return usable_samples(samples).select("score_id", "run_id", "file_id", "label", both.alias("scores")).select(
        "score_id", "run_id", "file_id", "label", "scores.p_healthy", "scores.score")


def argmax_predictions(samples: DataFrame) -> DataFrame:
    """Predicted class (larger logit, first on a tie) and whether it is right."""
    pred = S.argmax_class(F.col("logit_healthy"), F.col("logit_bleached"))
    return (usable_samples(samples)
            .select("score_id", "run_id", "label", pred.alias("predicted"))
            .withColumn("correct", F.col("predicted") == F.col("label")))


def accuracy_by_run(predictions: DataFrame) -> DataFrame:
    """Per run: rows, correct rows and accuracy in percent."""
    return (predictions.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("n_correct"))
            .withColumn("accuracy", F.lit(100.0) * F.col("n_correct") / F.col("n")))


def threshold_predictions(scores: DataFrame, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """The decision both ways: inclusive (evaluation) and strict (serving)."""
    score = F.col("score")
    return scores.select("score_id", "score",
                         S.predict_at(score, threshold, inclusive=True).alias("pred_eval"),
                         S.predict_at(score, threshold, inclusive=False).alias("pred_serve"))


def class_probabilities(scores: DataFrame) -> DataFrame:
    """Serving-style map from class name to probability for each sample."""
    return scores.select("score_id",
                         S.class_probability_map(F.col("p_healthy"), F.col("score")).alias("probabilities"))


def _class_weight_sums(usable: DataFrame) -> DataFrame:
    """Per (run, label): count and summed cross-entropy."""
    nll = S.class_nll(F.col("logit_healthy"), F.col("logit_bleached"), F.col("label"))
    return (usable.groupBy("run_id", "label")
            .agg(F.count(F.lit(1)).alias("n_c"), F.sum(nll).alias("nll_c")))


def weighted_cross_entropy(samples: DataFrame) -> DataFrame:
    """Per run: ``sum(w_y * nll) / sum(w_y)`` with ``w_c = N / n_c``."""
    per_class = _class_weight_sums(usable_samples(samples))
    per_run = per_class.groupBy("run_id").agg(
        F.sum("n_c").alias("n"),
        F.collect_list(F.struct("n_c", "nll_c")).alias("classes"))
    weighted = F.aggregate(
        "classes", F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den")),
        lambda acc, c: F.struct(
            (acc["num"] + F.col("n") / c["n_c"] * c["nll_c"]).alias("num"),
            (acc["den"] + F.col("n") / c["n_c"] * c["n_c"]).alias("den")))
    return per_run.select("run_id", "n", (weighted["num"] / weighted["den"]).alias("loss"))


def epoch_loss_by_batch(samples: DataFrame, batch_size: int = 32) -> DataFrame:
    """Per run: mean over consecutive batches (score_id order) of the weighted loss.

    Rows are numbered within their run by score_id (bucketed, so a hot run is
    ranked by many tasks) and summed per (run, batch) and class first; the
    run's class weights ``N / n_c`` are applied to those per-batch sums.  They
    come with the numbering, so no row is sent by its run alone.
    """
    healthy = F.col("label") == 0
    indexed = dense_index(usable_samples(samples), ["run_id"], ["score_id"],
                          F.floor(F.col("score_id") / F.lit(SCORE_ID_BUCKET)), "position",
                          totals={"r0": F.count_if(healthy), "r1": F.count_if(~healthy)})
    nll = S.class_nll(F.col("logit_healthy"), F.col("logit_bleached"), F.col("label"))
    per_batch = (indexed.withColumn("batch", F.floor(F.col("position") / F.lit(batch_size)))
                 .groupBy("run_id", "batch")
                 .agg(F.count_if(healthy).alias("n0"), F.sum(F.when(healthy, nll)).alias("s0"),
                      F.count_if(~healthy).alias("n1"), F.sum(F.when(~healthy, nll)).alias("s1"),
                      F.max("r0").alias("r0"), F.max("r1").alias("r1")))
    w0 = (F.col("r0") + F.col("r1")) / F.col("r0")
    w1 = (F.col("r0") + F.col("r1")) / F.col("r1")
    term0 = F.when(F.col("n0") > 0, w0 * F.col("s0")).otherwise(F.lit(0.0))
    term1 = F.when(F.col("n1") > 0, w1 * F.col("s1")).otherwise(F.lit(0.0))
    den0 = F.when(F.col("n0") > 0, w0 * F.col("n0")).otherwise(F.lit(0.0))
    den1 = F.when(F.col("n1") > 0, w1 * F.col("n1")).otherwise(F.lit(0.0))
    batch_loss = (term0 + term1) / (den0 + den1)
    return per_batch.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_batches"), F.avg(batch_loss).alias("loss"))


def f1_at_threshold(scores: DataFrame, threshold: float = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Per run: tp, fp, fn and bleached-class F1 of ``score >= threshold``."""
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    agg = scores.groupBy("run_id").agg(F.count_if(pred & pos).alias("tp"),
                                       F.count_if(pred & ~pos).alias("fp"),
                                       F.count_if(~pred & pos).alias("fn"))
    return agg.withColumn("f1", S.safe_ratio(2 * F.col("tp"),
                                             2 * F.col("tp") + F.col("fp") + F.col("fn")))


def _descending_score_bucket(score: Column) -> Column:
    """Bucket that never decreases as the score decreases (log-odds steps)."""
    clipped = F.least(F.greatest(score, F.lit(1e-300)), F.lit(1.0))
    logodds = (F.when(score >= 1.0, F.lit(_LOGODDS_LIMIT))
               .otherwise(F.log(clipped) - F.log1p(-clipped)))
    bounded = F.least(F.greatest(logodds, F.lit(-_LOGODDS_LIMIT)), F.lit(_LOGODDS_LIMIT))
    return -F.floor(bounded * F.lit(_LOGODDS_STEPS))


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Per run and distinct score t: tp, fp, precision, recall, F1 of ``score >= t``."""
    pos = F.col("label") == 1
    per_score = materialize(scores.groupBy("run_id", "score").agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")))
    cumulative = running_totals(per_score, ["run_id"], [F.col("score").desc()],
                                _descending_score_bucket(F.col("score")),
                                {"tp": "pos", "fp": "neg"}, totals={"n_pos": "tp", "n_neg": "fp"})
    precision = S.safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = S.safe_ratio(F.col("tp"), F.col("n_pos"))
    return (cumulative
            .select("run_id", F.col("score").alias("threshold"),
                    F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                    precision.alias("precision"), recall.alias("recall"), "n_pos", "n_neg")
            .withColumn("f1", F.lit(2.0) * F.col("precision") * F.col("recall")
                        / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))))


def calibrate_and_report(scores: DataFrame) -> DataFrame:
    """Per run: best-F1 threshold (ties to the lowest) and the report at it.

    The confusion counts come straight from the curve row of the chosen
    threshold, so the raw rows are read once.
    """
    curve = precision_recall_curve(scores)
    best = curve.groupBy("run_id").agg(F.min(F.struct(
        (-F.col("f1")).alias("neg_f1"), "threshold", "tp", "fp", "n_pos", "n_neg",
        "precision", "recall")).alias("b"))
    tp, fp, n_pos = F.col("b.tp"), F.col("b.fp"), F.col("b.n_pos")
    report = (best
              .select("run_id", (n_pos + F.col("b.n_neg")).cast("bigint").alias("n"),
                      F.col("b.threshold").alias("threshold"),
                      (-F.col("b.neg_f1")).alias("f1"),
                      (F.col("n") - n_pos - fp).alias("tn"), fp.alias("fp"),
                      (n_pos - tp).alias("fn"), tp.alias("tp"),
                      F.col("b.precision").alias("precision_1"),
                      F.col("b.recall").alias("recall_1")))
    tn, fn = F.col("tn"), F.col("fn")
    return report.select(
        "run_id", "n", "threshold", "f1", "tn", "fp", "fn", "tp",
        S.safe_ratio(F.col("tp") + tn, F.col("n")).alias("accuracy"),
        S.safe_ratio(tn, tn + fn).alias("precision_0"),
        S.safe_ratio(tn, tn + F.col("fp")).alias("recall_0"),
        "precision_1", "recall_1")


def _f1(p: Column, r: Column) -> Column:
    return S.safe_ratio(F.lit(2.0) * p * r, p + r)


def classification_report(report: DataFrame) -> DataFrame:
    """Five rows per run: both classes, accuracy, macro and weighted averages."""
    support_0 = F.col("tn") + F.col("fp")
    support_1 = F.col("tp") + F.col("fn")
    p0, r0, p1, r1 = (F.col(c) for c in ("precision_0", "recall_0", "precision_1", "recall_1"))
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    n = F.col("n")

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    def weighted(a, b):
        return S.safe_ratio(a * support_0 + b * support_1, n)

    rows = F.array(
        row(S.REPORT_CLASS_NAMES[0], p0, r0, f0, support_0),
        row(S.REPORT_CLASS_NAMES[1], p1, r1, f1, support_1),
        row("accuracy", F.lit(None), F.lit(None), F.col("accuracy"), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n))
    return report.select("run_id", F.inline(rows))


def confusion_cells(report: DataFrame) -> DataFrame:
    """Four rows per run, (true, predicted) in {0,1}x{0,1}, empty cells included."""
    def cell(t, p, c):
        return F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"),
                        F.col(c).cast("bigint").alias("n"))
    return report.select("run_id", F.inline(F.array(
        cell(0, 0, "tn"), cell(0, 1, "fp"), cell(1, 0, "fn"), cell(1, 1, "tp"))))
