"""Measuring prediction error: overall, per side of the holdout split, and per grade.

The error reports take counted (label, prediction) pairs.  ``grade_by_alcohol``
builds such pairs from the labelled samples alone, with a transparent
baseline predictor (the mean grade of samples with the same whole-number
alcohol), so the reports can be exercised and checked on any data without
a trained model.  One scan counts the samples per bucket, side and grade;
everything after that works on those few counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.numbers import is_number, to_number
from vintner.functions.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, is_test_side
from vintner.schema import LABEL, SAMPLE_KEY


def grade_by_alcohol(samples: DataFrame, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION) -> DataFrame:
    """Pairs (side, y, p) and how many samples, ``n``, have each.

    side: 'train' or 'test' by the seeded holdout split; y: the grade; p: the
    mean grade over samples with the same rounded alcohol.
    """
    counts = (
        samples.where(is_number(LABEL) & is_number("alcohol"))
        .groupBy(
            F.round(to_number("alcohol"), 0).alias("bucket"),  # HALF_UP rounding
            F.when(is_test_side(SAMPLE_KEY, seed, fraction), "test").otherwise("train").alias("side"),
            to_number(LABEL).alias("y"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bucket = Window.partitionBy("bucket")
    mean = F.sum(F.col("y") * F.col("n")).over(bucket) / F.sum("n").over(bucket)
    return counts.select("side", "y", mean.alias("p"), "n")


def error_summary(pairs: DataFrame, label: str = "y", prediction: str = "p", weight: str = "n") -> DataFrame:
    """One row: n, mse, mae and r2 over all pairs."""
    return pairs.agg(*M.regression_aggs(label, prediction, weight))


def error_by_side(pairs: DataFrame, label: str = "y", prediction: str = "p", weight: str = "n") -> DataFrame:
    """n, mse, mae and r2 per ``side`` of the holdout split."""
    return pairs.groupBy("side").agg(*M.regression_aggs(label, prediction, weight))


def error_by_grade(pairs: DataFrame, label: str = "y", prediction: str = "p", weight: str = "n") -> DataFrame:
    """Per true grade: n, mean prediction, mse, mae and bias (mean of prediction minus grade)."""
    y, p = F.col(label), F.col(prediction)
    return pairs.groupBy(y.alias("grade")).agg(
        M.n_pairs(F.lit(1), weight).alias("n"),
        M.mean(p, weight).alias("mean_prediction"),
        M.mse(y, p, weight).alias("mse"),
        M.mae(y, p, weight).alias("mae"),
        M.mean(p - y, weight).alias("bias"),
    )
