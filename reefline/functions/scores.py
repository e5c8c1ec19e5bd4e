"""Scores, decisions and serving answers computed from two class logits.

All of these are JVM expressions except the two-class softmax, which runs as
an Arrow-batched pandas UDF calling the C library's ``exp``.  The JVM's ``exp``
differs from the C library's by one unit in the last place for a few percent of
inputs, and so does numpy's on CPUs where it dispatches to its own SIMD kernel
(AVX-512).  Thresholds are the *distinct* scores, so a one-ulp difference
changes which scores count as equal; the C library's ``exp`` (Python's
``math.exp``) is the one other engines use, so curves and calibrated thresholds
are reproducible across engines and across machines.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reefline.session import ensure_workers_import

# Class names shown in a serving answer, in class order (0 healthy, 1 bleached).
CLASS_NAMES = ("Healthy Coral", "Bleached Coral")
# Class names used in evaluation reports, in class order.
REPORT_CLASS_NAMES = ("Healthy (0)", "Bleached (1)")

DEFAULT_THRESHOLD = 0.5
# Serving rules: a warning above this score; thermal stress above this SST or
# with a heatwave; acidification below this pH.
WARNING_SCORE = 0.5
THERMAL_SST = 30.0
ACIDIFICATION_PH = 8.0


def usable_logits(logit_healthy: Column, logit_bleached: Column) -> Column:
    """Both logits present and not NaN."""
    return (logit_healthy.isNotNull() & logit_bleached.isNotNull()
            & ~F.isnan(logit_healthy) & ~F.isnan(logit_bleached))


# Largest argument whose exp is finite in double precision.
_EXP_LIMIT = math.log(sys.float_info.max)


def c_library_exp(values: np.ndarray) -> np.ndarray:
    """``exp`` of each value by the C library, the same on every CPU.

    Arguments above the overflow limit give +Infinity; NaN stays NaN.
    """
    values = np.asarray(values, dtype="float64")
    capped = np.minimum(values, _EXP_LIMIT)
    out = np.fromiter(map(math.exp, capped.tolist()), dtype="float64", count=len(capped))
    out[values > _EXP_LIMIT] = np.inf
    return out


@F.pandas_udf(T.DoubleType())
def _sigmoid_of_difference(high: pd.Series, low: pd.Series) -> pd.Series:
    with np.errstate(invalid="ignore"):
        diff = low.to_numpy(dtype="float64") - high.to_numpy(dtype="float64")
        return pd.Series(1.0 / (1.0 + c_library_exp(diff)), index=high.index)


def sigmoid_of_difference(high: Column, low: Column) -> Column:
    """``1 / (1 + exp(low - high))``: softmax probability of ``high`` among two.

    ``exp`` of a large positive difference is +Infinity, giving exactly 0; of a
    large negative one 0, giving exactly 1.  Equal logits give exactly 0.5.
    """
    ensure_workers_import()
    return _sigmoid_of_difference(high, low)


@F.pandas_udf(T.StructType([T.StructField("p_healthy", T.DoubleType()), T.StructField("score", T.DoubleType())]))
def _class_scores(healthy: pd.Series, bleached: pd.Series) -> pd.DataFrame:
    with np.errstate(invalid="ignore"):
        diff = healthy.to_numpy(dtype="float64") - bleached.to_numpy(dtype="float64")
        return pd.DataFrame({"p_healthy": 1.0 / (1.0 + c_library_exp(-diff)), "score": 1.0 / (1.0 + c_library_exp(diff))},
                            index=healthy.index)


def class_scores(logit_healthy: Column, logit_bleached: Column) -> Column:
    """A struct of both classes' probabilities, ``p_healthy`` and ``score``, from one pass through Python."""
    ensure_workers_import()
    return _class_scores(logit_healthy, logit_bleached)


def bleached_score(logit_healthy: Column, logit_bleached: Column) -> Column:
    """Probability of class 1 (bleached)."""
    return sigmoid_of_difference(logit_bleached, logit_healthy)


def healthy_probability(logit_healthy: Column, logit_bleached: Column) -> Column:
    """Probability of class 0 (healthy)."""
    return sigmoid_of_difference(logit_healthy, logit_bleached)


def argmax_class(logit_healthy: Column, logit_bleached: Column) -> Column:
    """Index of the larger logit; a tie gives 0, the first maximum."""
    return F.when(logit_bleached > logit_healthy, F.lit(1)).otherwise(F.lit(0))


def log_sum_exp2(a: Column, b: Column) -> Column:
    """``log(exp(a) + exp(b))`` without overflow."""
    m = F.greatest(a, b)
    return m + F.log1p(F.exp(-F.abs(a - b)))


def class_nll(logit_healthy: Column, logit_bleached: Column, label: Column) -> Column:
    """Cross-entropy ``-log softmax(logits)[label]`` of one row."""
    chosen = F.when(label == 1, logit_bleached).otherwise(logit_healthy)
    return log_sum_exp2(logit_healthy, logit_bleached) - chosen


def predict_at(score: Column, threshold: Column | float, inclusive: bool = True) -> Column:
    """1 when ``score >= threshold`` (evaluation) or ``score > threshold`` (serving)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    hit = score >= t if inclusive else score > t
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def class_probability_map(p_healthy: Column, score: Column) -> Column:
    """Map from class name to probability, as a serving answer shows it."""
    return F.create_map(F.lit(CLASS_NAMES[0]), p_healthy, F.lit(CLASS_NAMES[1]), score)


def insight_status(score: Column) -> Column:
    """``'bleaching_warning'`` when the score is strictly above 0.5, else ``'healthy'``."""
    return F.when(score > F.lit(WARNING_SCORE), F.lit("bleaching_warning")).otherwise(F.lit("healthy"))


def insight_reasons(score: Column, sst: Column, ph: Column, heatwave: Column) -> Column:
    """Reason codes given with a warning, in rule order; empty when healthy."""
    thermal = F.when(F.coalesce(heatwave, F.lit(False)) | (sst > F.lit(THERMAL_SST)),
                     F.lit("thermal_stress"))
    acid = F.when(ph < F.lit(ACIDIFICATION_PH), F.lit("acidification"))
    reasons = F.array_compact(F.array(thermal, acid))
    return F.when(score > F.lit(WARNING_SCORE), reasons).otherwise(
        F.array().cast("array<string>"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))
