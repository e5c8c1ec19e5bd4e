"""Evaluation jobs over the validation scores written by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefline.operators import metrics as M
from reefline.operators.calibration import fit_temperatures
from reefline.session import new_run_dir
from reefline.sources.tables import read_table

# Reference SQL (DuckDB dialect) over a view named scored_samples.
SOFTMAX_SCORES_SQL = """
SELECT score_id, run_id, file_id, label,
       1.0 / (1.0 + exp(logit_bleached - logit_healthy)) AS p_healthy,
       1.0 / (1.0 + exp(logit_healthy - logit_bleached)) AS score
FROM scored_samples
WHERE logit_healthy IS NOT NULL AND logit_bleached IS NOT NULL
  AND NOT isnan(logit_healthy) AND NOT isnan(logit_bleached)
"""

_USABLE_CTE = "WITH u AS (" + SOFTMAX_SCORES_SQL + ")\n"

ARGMAX_PREDICTIONS_SQL = """
SELECT score_id, run_id, label,
       CASE WHEN logit_bleached > logit_healthy THEN 1 ELSE 0 END AS predicted,
       (CASE WHEN logit_bleached > logit_healthy THEN 1 ELSE 0 END) = label AS correct
FROM scored_samples
WHERE logit_healthy IS NOT NULL AND logit_bleached IS NOT NULL
  AND NOT isnan(logit_healthy) AND NOT isnan(logit_bleached)
"""

ACCURACY_BY_RUN_SQL = "WITH p AS (" + ARGMAX_PREDICTIONS_SQL + """)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE correct) AS n_correct,
       100.0 * count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM p GROUP BY run_id
"""

THRESHOLD_PREDICTIONS_SQL = _USABLE_CTE + """
SELECT score_id, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred_eval,
       CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred_serve FROM u
"""

CLASS_PROBABILITY_MAP_SQL = _USABLE_CTE + """
SELECT score_id, MAP {'Healthy Coral': p_healthy, 'Bleached Coral': score} AS probabilities FROM u
"""

_NLL_CTE = """
WITH u AS (
  SELECT *, greatest(logit_healthy, logit_bleached)
            + ln(1 + exp(-abs(logit_healthy - logit_bleached)))
            - CASE WHEN label = 1 THEN logit_bleached ELSE logit_healthy END AS nll
  FROM scored_samples
  WHERE logit_healthy IS NOT NULL AND logit_bleached IS NOT NULL
    AND NOT isnan(logit_healthy) AND NOT isnan(logit_bleached)),
c AS (SELECT run_id, label, count(*) AS n_c FROM u GROUP BY run_id, label),
r AS (SELECT run_id, sum(n_c) AS n FROM c GROUP BY run_id),
w AS (SELECT run_id, label, n / n_c AS w FROM c JOIN r USING (run_id))
"""

WEIGHTED_CROSS_ENTROPY_SQL = _NLL_CTE + """
SELECT run_id, count(*) AS n, sum(w * nll) / sum(w) AS loss
FROM u JOIN w USING (run_id, label) GROUP BY run_id
"""

EPOCH_LOSS_BY_BATCH_SQL = _NLL_CTE + """,
b AS (SELECT run_id, label, nll,
             (row_number() OVER (PARTITION BY run_id ORDER BY score_id) - 1) // 32 AS batch
      FROM u),
bl AS (SELECT run_id, batch, sum(w * nll) / sum(w) AS batch_loss
       FROM b JOIN w USING (run_id, label) GROUP BY run_id, batch)
SELECT run_id, count(*) AS n_batches, avg(batch_loss) AS loss FROM bl GROUP BY run_id
"""

F1_AT_DEFAULT_THRESHOLD_SQL = _USABLE_CTE + """,
t AS (SELECT run_id, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
      FROM u GROUP BY run_id)
SELECT run_id, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM t
"""

PRECISION_RECALL_CURVE_SQL = _USABLE_CTE + """,
s AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM u GROUP BY run_id, score),
c AS (SELECT run_id, score AS threshold,
             sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY run_id) AS n_pos,
             sum(neg) OVER (PARTITION BY run_id) AS n_neg FROM s),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END AS recall FROM c),
curve AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM m)
"""

CURVE_SELECT_SQL = """
SELECT run_id, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, precision, recall, f1 FROM curve
"""

EVALUATION_CTE_SQL = PRECISION_RECALL_CURVE_SQL + """,
best AS (SELECT DISTINCT ON (run_id) * FROM curve ORDER BY run_id, f1 DESC, threshold ASC),
rep AS (SELECT run_id, (n_pos + n_neg)::BIGINT AS n, threshold, f1,
               (n_neg - fp)::BIGINT AS tn, fp::BIGINT AS fp, (n_pos - tp)::BIGINT AS fn,
               tp::BIGINT AS tp, precision AS precision_1, recall AS recall_1 FROM best),
report AS (SELECT run_id, n, threshold, f1, tn, fp, fn, tp,
                  CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
                  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS precision_0,
                  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS recall_0,
                  precision_1, recall_1 FROM rep)
"""

EVALUATE_CLASSIFIER_SQL = EVALUATION_CTE_SQL + "SELECT * FROM report"

CONFUSION_CELLS_SQL = EVALUATION_CTE_SQL + """
SELECT run_id, 0 AS true_label, 0 AS predicted_label, tn AS n FROM report
UNION ALL SELECT run_id, 0, 1, fp FROM report
UNION ALL SELECT run_id, 1, 0, fn FROM report
UNION ALL SELECT run_id, 1, 1, tp FROM report
"""

CLASSIFICATION_REPORT_SQL = EVALUATION_CTE_SQL + """,
k AS (SELECT *, tn + fp AS s0, tp + fn AS s1,
             CASE WHEN precision_0 + recall_0 = 0 THEN 0.0
                  ELSE 2 * precision_0 * recall_0 / (precision_0 + recall_0) END AS f0,
             CASE WHEN precision_1 + recall_1 = 0 THEN 0.0
                  ELSE 2 * precision_1 * recall_1 / (precision_1 + recall_1) END AS f1c
      FROM report)
SELECT run_id, 'Healthy (0)' AS row_name, precision_0 AS precision, recall_0 AS recall,
       f0 AS f1, s0::BIGINT AS support FROM k
UNION ALL SELECT run_id, 'Bleached (1)', precision_1, recall_1, f1c, s1::BIGINT FROM k
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, accuracy, n FROM k
UNION ALL SELECT run_id, 'macro avg', (precision_0 + precision_1) / 2, (recall_0 + recall_1) / 2,
                 (f0 + f1c) / 2, n FROM k
UNION ALL SELECT run_id, 'weighted avg', (precision_0 * s0 + precision_1 * s1) / n,
                 (recall_0 * s0 + recall_1 * s1) / n, (f0 * s0 + f1c * s1) / n, n FROM k
"""


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_samples")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.softmax_scores(_samples(spark, data_dir))


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every usable scored sample."""
    return _scores(spark, data_dir)


def argmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argmax class of each usable scored sample and whether it is right."""
    return M.argmax_predictions(_samples(spark, data_dir))


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run: accuracy in percent of argmax predictions."""
    return M.accuracy_by_run(M.argmax_predictions(_samples(spark, data_dir)))


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0.5 rule, inclusive as in evaluation and strict as in serving."""
    return M.threshold_predictions(_scores(spark, data_dir))


def class_probability_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-style class-name -> probability map of each scored sample."""
    return M.class_probabilities(_scores(spark, data_dir))


def weighted_cross_entropy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: class-weighted cross-entropy of the validation logits."""
    return M.weighted_cross_entropy(_samples(spark, data_dir))


def epoch_loss_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: epoch loss as the mean of per-batch weighted losses (batches of 32)."""
    return M.epoch_loss_by_batch(_samples(spark, data_dir))


def f1_at_default_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: bleached-class F1 at the default threshold 0.5."""
    return M.f1_at_threshold(_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: precision, recall and F1 at every distinct score."""
    return M.precision_recall_curve(_scores(spark, data_dir)).drop("n_pos", "n_neg")


def write_evaluation(report: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the per-run report and its confusion counts; return both locations."""
    report_path, cells_path = f"{out_dir}/report", f"{out_dir}/confusion_cells"
    report.write.parquet(report_path)
    spark = report.sparkSession
    M.confusion_cells(spark.read.parquet(report_path)).write.parquet(cells_path)
    return report_path, cells_path


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: calibrated threshold by best F1 and the metrics at it.

    The report and the confusion counts are written as tables to a fresh run
    folder; the written report is returned.
    """
    report = M.calibrate_and_report(_scores(spark, data_dir))
    report_path, _ = write_evaluation(report, new_run_dir(spark, "evaluate_classifier"))
    return spark.read.parquet(report_path)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: per-class precision, recall, F1 and support, with averages."""
    return M.classification_report(M.calibrate_and_report(_scores(spark, data_dir)))


def confusion_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the four confusion counts at the calibrated threshold."""
    return M.confusion_cells(M.calibrate_and_report(_scores(spark, data_dir)))


def calibrate_run_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the temperature that makes a displayed 80% right about 80% of the time."""
    return fit_temperatures(_samples(spark, data_dir))
