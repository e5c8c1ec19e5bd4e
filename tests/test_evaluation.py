import pytest

from reefline.plans import evaluation as jobs

CASES = [
    (jobs.softmax_scores, jobs.SOFTMAX_SCORES_SQL),
    (jobs.argmax_predictions, jobs.ARGMAX_PREDICTIONS_SQL),
    (jobs.accuracy_by_run, jobs.ACCURACY_BY_RUN_SQL),
    (jobs.threshold_predictions, jobs.THRESHOLD_PREDICTIONS_SQL),
    (jobs.class_probability_map, jobs.CLASS_PROBABILITY_MAP_SQL),
    (jobs.weighted_cross_entropy_by_run, jobs.WEIGHTED_CROSS_ENTROPY_SQL),
    (jobs.epoch_loss_by_batch, jobs.EPOCH_LOSS_BY_BATCH_SQL),
    (jobs.f1_at_default_threshold, jobs.F1_AT_DEFAULT_THRESHOLD_SQL),
    (jobs.precision_recall_curve, jobs.PRECISION_RECALL_CURVE_SQL + jobs.CURVE_SELECT_SQL),
    (jobs.evaluate_classifier, jobs.EVALUATE_CLASSIFIER_SQL),
    (jobs.classification_report, jobs.CLASSIFICATION_REPORT_SQL),
    (jobs.confusion_matrix_cells, jobs.CONFUSION_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_matches_reference_sql(spark, request, which, job, sql):
    from tests.oracle import assert_matches_sql
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
