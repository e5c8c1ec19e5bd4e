import math

import pytest

from reefline.operators import metrics as M


def _samples(spark, pairs, run="r"):
    """Scores turned into logits (healthy 0, bleached = log-odds)."""
    rows = [(i + 1, run, i + 1, label, 0.0, math.log(s / (1 - s))) for i, (s, label) in enumerate(pairs)]
    return spark.createDataFrame(rows, "score_id long, run_id string, file_id long, label int, "
                                       "logit_healthy double, logit_bleached double")


TIE = [(0.9, 1), (0.7, 0), (0.6, 0), (0.4, 1), (0.1, 0)]


def test_best_threshold_breaks_ties_to_lowest(spark):
    report = M.calibrate_and_report(M.softmax_scores(_samples(spark, TIE))).first()
    assert report.threshold == pytest.approx(0.4)
    assert (report.tn, report.fp, report.fn, report.tp) == (1, 2, 0, 2)
    assert report.f1 == pytest.approx(2 / 3, abs=1e-6)


def test_curve_counts_and_laws(spark):
    curve = M.precision_recall_curve(M.softmax_scores(_samples(spark, TIE))).orderBy("threshold").collect()
    assert [(r.tp, r.fp) for r in reversed(curve)] == [(1, 0), (1, 1), (1, 2), (2, 2), (2, 3)]
    assert curve[0].recall == 1.0


def test_weighted_losses_match_hand_values(spark):
    samples = _samples(spark, TIE)
    wce = M.weighted_cross_entropy(samples).first()
    assert wce.loss == pytest.approx(0.626350, abs=1e-6)
    batches = M.epoch_loss_by_batch(samples, batch_size=2).first()
    assert batches.n_batches == 3
    assert batches.loss == pytest.approx(0.522152, abs=1e-6)


def test_report_without_positive_predictions(spark):
    rows = [(1, "r", 1, 1, 5.0, 0.0), (2, "r", 2, 0, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "score_id long, run_id string, file_id long, label int, "
                                     "logit_healthy double, logit_bleached double")
    report = M.calibrate_and_report(M.softmax_scores(df))
    cells = {(r.true_label, r.predicted_label): r.n for r in M.confusion_cells(report).collect()}
    assert len(cells) == 4 and sum(cells.values()) == 2
    by_name = {r.row_name: r for r in M.classification_report(report).collect()}
    assert set(by_name) == {"Healthy (0)", "Bleached (1)", "accuracy", "macro avg", "weighted avg"}
    assert by_name["accuracy"].precision is None
