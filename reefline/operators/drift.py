"""How far two samples of the same features lie apart."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reefline.operators.ranking import running_totals
from reefline.session import materialize

#: Steps of the logarithm that put values into ranking buckets.
_STEPS = 4096


def _rising_bucket(value: Column) -> Column:
    """A bucket that never falls as the value rises, from any finite or infinite number."""
    size = F.log1p(F.least(F.abs(value), F.lit(1e300)))
    return F.floor(F.signum(value) * size * _STEPS)


def _values(df: DataFrame, columns: Mapping[str, str], side: str) -> DataFrame:
    """``feature, value, side`` of all columns' values that are there and not NaN."""
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(column).cast("double").alias("value"))
                              for name, column in columns.items()]))
    return df.select(rows).where("value IS NOT NULL AND NOT isnan(value)").withColumn("side", F.lit(side))


def distribution_distances(one: DataFrame, other: DataFrame, features: Sequence[str],
                           one_columns: Mapping[str, str] | None = None,
                           other_columns: Mapping[str, str] | None = None) -> DataFrame:
    """``feature, n_one, n_other, distance``: the Kolmogorov-Smirnov distance of each feature.

    That is the largest difference, over all numbers x, between the shares of
    values up to x; null when a side has no value.  Equal values are counted
    together before anything is ordered, and the shares come from running
    totals over buckets of values, so no feature is sorted in one task.
    """
    sides = [_values(df, {name: (columns or {}).get(name, name) for name in features}, side)
             for df, columns, side in ((one, one_columns, "one"), (other, other_columns, "other"))]
    counts = materialize(sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "one").alias("one"), F.count_if(F.col("side") == "other").alias("other")))
    running = running_totals(counts, ["feature"], ["value"], _rising_bucket(F.col("value")),
                             {"up_to_one": "one", "up_to_other": "other"},
                             totals={"n_one": "up_to_one", "n_other": "up_to_other"})
    apart = F.abs(F.try_divide("up_to_one", "n_one") - F.try_divide("up_to_other", "n_other"))
    distances = running.groupBy("feature").agg(
        F.max("n_one").alias("n_one"), F.max("n_other").alias("n_other"), F.max(apart).alias("distance"))
    names = one.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(distances, "feature", "left").select(
        "feature", F.coalesce("n_one", F.lit(0)).alias("n_one"), F.coalesce("n_other", F.lit(0)).alias("n_other"), "distance")
