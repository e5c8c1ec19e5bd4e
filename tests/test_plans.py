"""Physical-plan properties that matter at scale."""

import pytest

from reefline.plans import dataset, evaluation, history, monitoring, readings

TABULAR = [readings.clean_ocean_readings, readings.quarantine_ocean_readings,
           readings.site_reading_quality, readings.severity_to_label,
           evaluation.argmax_predictions, evaluation.accuracy_by_run,
           evaluation.weighted_cross_entropy_by_run, evaluation.epoch_loss_by_batch,
           history.training_curve_summary, history.select_best_checkpoint,
           dataset.stratified_split_readings, dataset.draw_readings_per_label,
           monitoring.monthly_reading_profile, monitoring.file_label_agreement]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", TABULAR, ids=[j.__name__ for j in TABULAR])
def test_tabular_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(readings.quarantine_ocean_readings(spark, sf001))
    assert "remarks" not in plan and "loaded_at" not in plan


def test_request_scoring_shuffles_requests_once_and_runs_nothing_early(spark, sf001):
    from reefline.plans import scoring
    tracker = spark.sparkContext.statusTracker()

    def jobs_run_by(build):
        before = len(tracker.getJobIdsForGroup(None))
        result = build()
        return len(tracker.getJobIdsForGroup(None)) - before, result

    scoring.predict_bleaching_batch(spark, sf001).count()
    network_jobs, _ = jobs_run_by(lambda: scoring._network(spark, sf001))
    build_jobs, df = jobs_run_by(lambda: scoring.predict_bleaching_batch(spark, sf001))
    # Building the job reads only the network parameters; the request rows
    # (with their images) are not touched before the query runs.
    assert build_jobs == network_jobs
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One request shuffle per branch of the answer (scored and not scored).
    assert plan.count("Exchange hashpartitioning(request_id") + plan.count("Exchange hashpartitioning(image") <= 2


def test_request_reports_never_shuffle_image_bytes(spark, sf001):
    from reefline.plans import scoring
    for job in (scoring.validate_scoring_requests, monitoring.request_intake_profile,
                scoring.tabular_embedding):
        plan = _plan(job(spark, sf001))
        if job is not scoring.tabular_embedding:
            assert "EvalPython" not in plan and "MapInPandas" not in plan
        exchanges = [line for line in plan.splitlines() if "Exchange" in line]
        assert exchanges and not any("image" in line for line in exchanges), exchanges


def test_no_row_is_sent_by_its_run_alone(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for job in (evaluation.precision_recall_curve, evaluation.epoch_loss_by_batch):
            plan = _plan(job(spark, sf001))
            # Only the table of a run's buckets and the final averages go by run.
            for line in plan.splitlines():
                assert "Exchange hashpartitioning(run_id#" not in line or "score_id" not in line
            joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
            assert joins and all("__bucket" in line for line in joins), joins
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
