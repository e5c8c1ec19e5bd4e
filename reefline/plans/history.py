"""Jobs over the trainer's per-epoch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reefline.operators import history as H
from reefline.operators import metrics as M
from reefline.plans.evaluation import EVALUATION_CTE_SQL
from reefline.session import new_run_dir
from reefline.sources.tables import read_table

# Reference SQL (DuckDB dialect) over a view named training_history.
RECONCILED_HISTORY_SQL = """
WITH v AS (SELECT run_id, epoch, count(DISTINCT logged_at)::INTEGER AS versions
           FROM training_history GROUP BY run_id, epoch),
l AS (SELECT DISTINCT ON (run_id, epoch) * FROM training_history
      ORDER BY run_id, epoch, logged_at DESC)
SELECT l.run_id, l.epoch, lr, train_loss, val_loss, train_acc, logged_at, versions
FROM l JOIN v USING (run_id, epoch)
"""

TRAINING_CURVE_SUMMARY_SQL = "WITH r AS (" + RECONCILED_HISTORY_SQL + """),
d AS (SELECT *, lr < lag(lr) OVER (PARTITION BY run_id ORDER BY epoch) AS dropped FROM r)
SELECT run_id, count(*) AS epochs, max(epoch) AS last_epoch,
       min(epoch) FILTER (WHERE isnan(train_loss) OR isnan(val_loss)) AS first_nan_epoch,
       min(val_loss) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) AS min_val_loss,
       arg_max(train_acc, epoch) AS final_train_acc,
       count(*) FILTER (WHERE dropped) AS lr_drops, max(versions) > 1 AS restarted
FROM d GROUP BY run_id
"""

SELECT_BEST_CHECKPOINT_SQL = "WITH r AS (" + RECONCILED_HISTORY_SQL + """),
w AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k,
             min(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss) THEN val_loss END)
               OVER (PARTITION BY run_id ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM r WHERE epoch BETWEEN 1 AND 50),
i AS (SELECT *, val_loss IS NOT NULL AND NOT isnan(val_loss)
                AND (prev_best IS NULL OR val_loss < prev_best) AS improves FROM w),
s AS (SELECT *, k - coalesce(max(CASE WHEN improves THEN k END)
                  OVER (PARTITION BY run_id ORDER BY epoch
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak FROM i),
st AS (SELECT *, min(CASE WHEN streak >= 10 THEN k END) OVER (PARTITION BY run_id) AS stop_k
       FROM s),
kept AS (SELECT * FROM st WHERE stop_k IS NULL OR k <= stop_k)
SELECT run_id, max(epoch) FILTER (WHERE improves) AS best_epoch,
       arg_max(val_loss, epoch) FILTER (WHERE improves) AS best_val_loss,
       max(epoch) AS stop_epoch, bool_or(k = stop_k) IS TRUE AS stopped_early,
       count(DISTINCT epoch) AS epochs_logged
FROM kept GROUP BY run_id HAVING count(*) FILTER (WHERE improves) > 0
"""

RUN_LEADERBOARD_SQL = EVALUATION_CTE_SQL + """,
cp AS (""" + SELECT_BEST_CHECKPOINT_SQL + """)
SELECT (row_number() OVER (ORDER BY f1 DESC, best_val_loss ASC, run_id ASC))::INTEGER AS rank,
       run_id, f1, threshold, n, best_epoch, best_val_loss
FROM report JOIN cp USING (run_id)
ORDER BY f1 DESC, best_val_loss ASC, run_id ASC LIMIT 20
"""


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_history")


def reconcile_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run and epoch with the latest write; written as a table."""
    out = f"{new_run_dir(spark, 'reconciled_history')}/history"
    H.reconcile(_history(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def training_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: shape of the learning curve."""
    return H.curve_summary(H.reconcile(_history(spark, data_dir)))


def select_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the epoch early stopping with patience 10 keeps, and where it stops."""
    return H.select_checkpoint(H.reconcile(_history(spark, data_dir)))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 runs by calibrated validation F1, with their kept checkpoint."""
    report = M.calibrate_and_report(M.softmax_scores(read_table(spark, data_dir, "scored_samples")))
    checkpoints = H.select_checkpoint(H.reconcile(_history(spark, data_dir)))
    return H.leaderboard(report, checkpoints)
