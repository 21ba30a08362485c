"""Monitoring scored intake against the data a model was trained on.

Per lot and feature: how far the lot's mean moved from the labelled
samples' mean (in training standard deviations) and what share of the
lot's rows fall outside the training range.  The training statistics are
one aggregate row (four numbers per feature), read once on the driver and
applied as literals; the per-lot pass is a single grouped aggregate with
partial aggregation, so a hot lot is summed in pieces.

Labelled exports also show the served model's error, file by file.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.numbers import is_number, to_number
from vintner.operators.features import normalized_name, sample_numbers, usable_samples
from vintner.operators.landing import parsed_rows
from vintner.operators.scoring import predict_numbers
from vintner.schema import FEATURES, MEASUREMENTS, TOTAL_ACIDITY


def training_ranges(samples: DataFrame) -> dict[str, tuple]:
    """Per feature: (min, max, mean, population std) over the usable labelled samples."""
    usable = usable_samples(samples)
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f), F.max(f), F.avg(f), F.stddev_pop(f)]
    row = usable.agg(*aggs).collect()[0]
    return {f: tuple(row[4 * i: 4 * i + 4]) for i, f in enumerate(FEATURES)}


def feature_drift_by_lot(scoring: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per (lot_code, feature): rows with a usable value, their mean, the training mean,
    the shift in training standard deviations, and the share of values outside the training range."""
    ranges = training_ranges(samples)
    values = {m: to_number(m) for m in MEASUREMENTS}
    values[TOTAL_ACIDITY] = F.when(~F.isnan(TOTAL_ACIDITY), F.col(TOTAL_ACIDITY))
    aggs = []
    for i, f in enumerate(FEATURES):
        lo, hi, _, _ = ranges[f]
        v = values[f]
        outside = F.when(v.isNotNull() & ((v < F.lit(lo)) | (v > F.lit(hi))), 1)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.count(outside).alias(f"o{i}")]
    per_lot = scoring.groupBy("lot_code").agg(*aggs)
    entries = []
    for i, f in enumerate(FEATURES):
        _, _, mean, sd = ranges[f]
        shift = F.when(F.lit(sd) > 0, (F.col(f"m{i}") - F.lit(mean)) / F.lit(sd))
        entries.append(F.struct(
            F.lit(f).alias("feature"),
            F.col(f"n{i}").alias("n_values"),
            F.col(f"m{i}").alias("lot_mean"),
            F.lit(mean).cast("double").alias("train_mean"),
            shift.alias("shift_sd"),
            F.when(F.col(f"n{i}") > 0, F.col(f"o{i}") / F.col(f"n{i}")).alias("share_outside"),
        ))
    return per_lot.select("lot_code", F.inline(F.array(*entries)))


def error_by_file(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Per landed export file: its rows, how many can be scored, mean grade and prediction, and the model's ``mse`` and ``mae``.

    Blank lines and those of wrong width are no rows.  A file without a header has no
    rows; one that lacks a needed column has none to score, and null means and errors.
    """
    parsed = parsed_rows(lines)
    numbers = sample_numbers(parsed.toDF(*[normalized_name(c) for c in parsed.columns]), key="file_name")
    scored = predict_numbers(numbers, model, [F.col(f) for f in FEATURES], "prediction")
    grade, guess = (F.when(F.col("usable"), F.col(c)) for c in ("label", "prediction"))
    per_file = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(grade).alias("n_scored"), F.avg(grade).alias("mean_grade"), F.avg(guess).alias("mean_prediction"),
        M.mse(grade, guess).alias("mse"), M.mae(grade, guess).alias("mae"),
    )
    return lines.select("file_name").distinct().join(per_file, "file_name", "left").fillna(0, ["n_rows", "n_scored"])
