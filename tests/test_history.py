import pytest

from reefline.plans import history as jobs

CASES = [
    (jobs.reconcile_training_history, jobs.RECONCILED_HISTORY_SQL),
    (jobs.training_curve_summary, jobs.TRAINING_CURVE_SUMMARY_SQL),
    (jobs.select_best_checkpoint, jobs.SELECT_BEST_CHECKPOINT_SQL),
    (jobs.run_leaderboard, jobs.RUN_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_reference_sql(spark, request, which, job, sql):
    from tests.oracle import assert_matches_sql
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_checkpoint_walk_small_log(spark):
    """Losses 0.9, 0.7, 0.7, 0.8, 0.1 with patience 2: keep epoch 2, stop at 4."""
    from reefline.operators.history import select_checkpoint
    rows = [("r", e, v) for e, v in enumerate([0.9, 0.7, 0.7, 0.8, 0.1], start=1)]
    rows += [("nan", 1, float("nan")), ("nan", 2, 0.5), ("none", 1, None)]
    df = spark.createDataFrame(rows, "run_id string, epoch int, val_loss double")
    got = {r.run_id: r for r in select_checkpoint(df, patience=2).collect()}
    assert set(got) == {"r", "nan"}
    assert (got["r"].best_epoch, got["r"].stop_epoch, got["r"].stopped_early) == (2, 4, True)
    assert got["r"].epochs_logged == 4
    assert (got["nan"].best_epoch, got["nan"].stop_epoch, got["nan"].stopped_early) == (2, 2, False)


def test_runs_counted_from_zero_keep_all_epochs(spark):
    from reefline.operators.history import mark_improvements

    log = spark.createDataFrame([("r", epoch, 1.0 - epoch / 100) for epoch in range(60)],
                                "run_id string, epoch int, val_loss double")
    assert sorted(r["epoch"] for r in mark_improvements(log).collect()) == list(range(50))
