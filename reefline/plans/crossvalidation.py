"""Cross-validation: every photo scored by a model that never saw it or its reading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefline.operators import features as FE
from reefline.operators import images as I
from reefline.operators import splits as S
from reefline.operators import training as TR
from reefline.plans.dataset import CLASSES, decode_listed_images
from reefline.plans.readings import clean_ocean_readings
from reefline.plans.training import photo_embeddings
from reefline.session import new_run_dir
from reefline.sources.tables import read_table

log = logging.getLogger(__name__)

FOLDS = 5


def pair_in_folds(photos: DataFrame, clean: DataFrame, folds: int = FOLDS, seed: int = S.SEED) -> DataFrame:
    """Photos with one reading each of their own label and fold, drawn with replacement.

    Photos and readings are divided at random, separately and per label, so no
    reading serves two folds.  Fails when a label has too few of either.
    """
    for items, name in ((photos, "photos"), (clean, "readings")):
        missing = set(CLASSES) - set(S.label_counts(items))
        if missing:
            raise S.SplitError(f"labels without {name} cannot be cross-validated: {sorted(missing)}")
    pool = S.assign_folds(clean, "reading_id", "fold_readings", folds, seed=seed).withColumnRenamed("fold", "split")
    items = S.assign_folds(photos, "file_id", "fold_images", folds, seed=seed).withColumnRenamed("fold", "split")
    pairs, _ = S.pair_by_draw(items.select("file_id", "label", "split"), pool.select(
        "label", "split", "pool_index", "reading_id", *FE.RAW_FEATURES), "file_id", "reading_id", tag="fold_pair", seed=seed)
    return pairs.withColumnRenamed("split", "fold").drop("pool_index")


def cross_validate(rows: DataFrame, folds: int = FOLDS, **settings) -> DataFrame:
    """``rows`` (``x, label, fold``) with the ``score`` of a model trained without their fold.

    The model of a fold chooses its epoch on the next fold and learns from the
    others, so scaling, class weights and epoch come from other folds alone.
    All models are trained in the same passes over the data.
    """
    held_out = F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))
    roles = rows.withColumn("model", held_out).where("model != fold").withColumn(
        "split", F.when(F.col("fold") == (F.col("model") + 1) % folds, S.VAL).otherwise(S.TRAIN))
    counts: dict[int, dict[int, int]] = {}
    for r in roles.where(F.col("split") == S.TRAIN).groupBy("model", "label").count().collect():
        counts.setdefault(r["model"], {})[r["label"]] = r["count"]
    weights = {model: {label: sum(n.values()) / k for label, k in n.items()} for model, n in counts.items()}
    score = None
    for fold, head in TR.train_heads(roles, weights, **settings).items():
        own = F.col("fold") == fold
        score = F.when(own, TR.score(F.col("x"), head)) if score is None else score.when(own, TR.score(F.col("x"), head))
    return rows.withColumn("score", score)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest scores of all photos, with the accuracy per fold and overall written beside them."""
    out = new_run_dir(spark, "cross_validation")
    decoded = decode_listed_images(spark, read_table(spark, data_dir, "coral_images"), out)
    photos = I.decoded_only(spark.read.parquet(decoded)).select("file_id", "label")
    pairs = pair_in_folds(photos, clean_ocean_readings(spark, data_dir))
    embedded = photo_embeddings(spark, decoded, pairs, keep=("reading_id", "fold", "label", *FE.RAW_FEATURES))
    embedded.select("file_id", "reading_id", "fold", "label", F.concat(
        F.col("embedding").cast("array<double>"), F.array(*[F.col(c).cast("double") for c in FE.RAW_FEATURES])).alias("x")).write.parquet(f"{out}/model_inputs")
    cross_validate(spark.read.parquet(f"{out}/model_inputs")).drop("x").write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    right = (F.col("score") > 0.5) == (F.col("label") == 1)
    scores.rollup("fold").agg(F.count(F.lit(1)).alias("n"), F.avg(right.cast("int")).alias("accuracy")) \
        .write.parquet(f"{out}/accuracy")
    log.info("cross-validated %d photos; accuracy per fold and overall in %s/accuracy", scores.count(), out)
    return scores
