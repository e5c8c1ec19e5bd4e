"""Training logs: reconciliation after restarts, curves and early stopping.

The trainer appends one row per epoch; a restarted run re-logs a range of
epochs with a later ``logged_at``, and a row may be written twice as an exact
copy.  ``reconcile`` keeps the latest write of each ``(run_id, epoch)`` with a
map-side-combined aggregation, so copies and restarts never reach one task
in bulk.  After it, a run has one row per epoch, so per-run windows are
bounded by the run's epoch count (``select_checkpoint`` walks at most
``max_epochs`` rows per run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 10
MAX_EPOCHS = 50

HISTORY_VALUES = ("lr", "train_loss", "val_loss", "train_acc")


def reconcile(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch) with the values of its latest write."""
    latest = F.max(F.struct("logged_at", *HISTORY_VALUES)).alias("latest")
    return (history.groupBy("run_id", "epoch")
            .agg(latest, F.count_distinct("logged_at").cast("int").alias("versions"))
            .select("run_id", "epoch", *[F.col(f"latest.{c}").alias(c) for c in HISTORY_VALUES],
                    F.col("latest.logged_at").alias("logged_at"), "versions"))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def curve_summary(reconciled: DataFrame) -> DataFrame:
    """Per run: epochs, last epoch, first NaN epoch, best val loss, final
    accuracy, learning-rate drops and whether the run was restarted."""
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    drops = reconciled.withColumn(
        "lr_dropped", F.col("lr") < F.lag("lr").over(by_epoch))
    nan_epoch = F.when(F.isnan("train_loss") | F.isnan("val_loss"), F.col("epoch"))
    return drops.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("epochs"),
        F.max("epoch").alias("last_epoch"),
        F.min(nan_epoch).alias("first_nan_epoch"),
        F.min(F.when(_finite(F.col("val_loss")), F.col("val_loss"))).alias("min_val_loss"),
        F.max_by("train_acc", "epoch").alias("final_train_acc"),
        F.count_if(F.coalesce(F.col("lr_dropped"), F.lit(False))).alias("lr_drops"),
        (F.max("versions") > 1).alias("restarted"))


def mark_improvements(history: DataFrame, run_col: str = "run_id", epoch_col: str = "epoch",
                      loss_col: str = "val_loss", patience: int = PATIENCE,
                      max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Walk each run's epochs as an early-stopping trainer does.

    Adds ``improves`` (loss finite and strictly below every earlier finite
    loss), ``streak`` (epochs since the last improvement) and ``after_stop``
    (the row comes after the epoch where ``patience`` non-improving epochs in
    a row stopped the run).  Only a run's first ``max_epochs`` epochs are walked.
    """
    loss = F.col(loss_col)
    order = Window.partitionBy(run_col).orderBy(epoch_col)
    walked = (history.withColumn("__place", F.row_number().over(order))
              .where(F.col("__place") <= max_epochs).drop("__place"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    finite = _finite(loss)
    step1 = (walked
             .withColumn("__k", F.row_number().over(order))
             .withColumn("__prev_best", F.min(F.when(finite, loss)).over(earlier)))
    improves = finite & (F.col("__prev_best").isNull() | (loss < F.col("__prev_best")))
    step2 = (step1.withColumn("improves", improves)
             .withColumn("__last_k", F.max(F.when(F.col("improves"), F.col("__k"))).over(upto))
             .withColumn("streak", F.col("__k") - F.coalesce(F.col("__last_k"), F.lit(0))))
    stop_k = F.min(F.when(F.col("streak") >= patience, F.col("__k"))).over(
        Window.partitionBy(run_col))
    return (step2.withColumn("__stop_k", stop_k)
            .withColumn("stops_here", F.col("__k") == F.col("__stop_k"))
            .withColumn("after_stop", F.coalesce(F.col("__k") > F.col("__stop_k"), F.lit(False)))
            .drop("__k", "__prev_best", "__last_k", "__stop_k"))


def select_checkpoint(reconciled: DataFrame, patience: int = PATIENCE,
                      max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per run: the epoch an early-stopping trainer keeps and where it stops."""
    walked = mark_improvements(reconciled, patience=patience, max_epochs=max_epochs)
    kept = walked.where(~F.col("after_stop"))
    best = F.max_by(F.struct("epoch", "val_loss"), F.when(F.col("improves"), F.col("epoch")))
    return (kept.groupBy("run_id").agg(
        best.alias("best"),
        F.max("epoch").alias("stop_epoch"),
        F.max(F.col("stops_here")).alias("stopped_early"),
        F.count_distinct("epoch").alias("epochs_logged"),
        F.count_if("improves").alias("__n_improving"))
        .where(F.col("__n_improving") > 0)
        .select("run_id", F.col("best.epoch").alias("best_epoch"),
                F.col("best.val_loss").alias("best_val_loss"), "stop_epoch",
                F.coalesce(F.col("stopped_early"), F.lit(False)).alias("stopped_early"),
                "epochs_logged"))


def leaderboard(report: DataFrame, checkpoints: DataFrame, top: int = 20) -> DataFrame:
    """Top runs by calibrated F1, with their kept checkpoint beside them."""
    order = [F.col("f1").desc(), F.col("best_val_loss").asc(), F.col("run_id").asc()]
    top_rows = (report.select("run_id", "f1", "threshold", "n")
                .join(checkpoints.select("run_id", "best_epoch", "best_val_loss"), "run_id")
                .orderBy(*order).limit(top))
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                           "run_id", "f1", "threshold", "n", "best_epoch", "best_val_loss")
