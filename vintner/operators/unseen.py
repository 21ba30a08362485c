"""Judging samples and models by predictions for rows that the model never saw."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.split import DEFAULT_SEED, key_hash32
from vintner.operators.features import normalized_name, sample_numbers, usable_samples
from vintner.operators.landing import parsed_rows
from vintner.operators.scoring import predict_numbers
from vintner.operators.training import fit_random_forest, laid_out, model_inputs
from vintner.plans.scans import ordered_scan
from vintner.schema import FEATURES, SAMPLE_KEY
from vintner.session import shared_dir

#: Trees, least leaf size and depth of the forests that judge.
SETTINGS = (30, 5, 8)


def _predicted(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return predict_numbers(rows, model, [F.col(f) for f in FEATURES], "prediction")


def grade_audit(samples: DataFrame, folds: int = 5, settings: tuple[int, int, int] = SETTINGS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every usable sample with the grade that a model trained without its fold predicts, most doubtful grades first in rank.

    Columns: sample_ref, ``fold``, ``quality``, ``prediction``, ``error`` (quality minus
    prediction) and ``review_rank`` by absolute error; equal errors share a rank.  The fold
    comes from a hash of the sample's key, so no copy of a sample trains the model that
    judges it.  Rows with a missing or unreadable number are left out.
    """
    shared_dir(samples.sparkSession)
    rows = usable_samples(laid_out(samples)).withColumn("fold", (key_hash32(SAMPLE_KEY, seed) % folds).cast("int"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = []
        for fold in range(folds):
            others = model_inputs(rows.where(F.col("fold") != fold))
            if not others.isEmpty():
                judged.append(_predicted(rows.where(F.col("fold") == fold), fit_random_forest(others, *settings, seed=seed)))
        if not judged:
            judged = [rows.limit(0).withColumn("prediction", F.lit(None).cast("double"))]
        scored = reduce(DataFrame.union, judged).select(
            SAMPLE_KEY, "fold", F.col("label").alias("quality"), "prediction", (F.col("label") - F.col("prediction")).alias("error")
        )
        # Row numbers tell copies apart, so that many equal errors are still spread over tasks.
        scored = scored.withColumns({"_size": F.abs("error"), "_row": F.monotonically_increasing_id(), "_all": F.lit(0)}).checkpoint()
    finally:
        rows.unpersist()
    numbered = ordered_scan(scored, "_all", [F.col("_size").desc(), F.col("_row")], number_as="_at", number_type="bigint")
    ranks = numbered.groupBy("_size").agg(F.min("_at").alias("review_rank"))
    return scored.join(ranks, "_size").select(SAMPLE_KEY, "fold", "quality", "prediction", "error", "review_rank")


def landing_backtest(lines: DataFrame, settings: tuple[int, int, int] = SETTINGS, seed: int = DEFAULT_SEED) -> DataFrame:
    """How well a model trained on the exports landed before a month predicts the grades of that month and each later one.

    Columns: ``trained_before`` and ``tested_month`` (yyyy-MM), ``n_train``, ``n_test``, ``mse``
    and ``baseline_mse``, the error of always guessing the training rows' mean grade.  A file's month
    is that of its yyyyMMdd folder; files without one don't count.  One model is fitted
    per month after the first, each on its own copy of the layout, so later files never change earlier rows.
    """
    spark = lines.sparkSession
    day = F.try_to_timestamp(F.regexp_extract("file_name", r"(?:^|/)([0-9]{8})/", 1), F.lit("yyyyMMdd"))
    parsed = parsed_rows(lines)
    named = parsed.toDF(*[normalized_name(c) for c in parsed.columns]).withColumn("month", F.date_format(day, "yyyy-MM"))
    rows = sample_numbers(named.where("month is not null"), key="month").where("usable").drop("usable").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
        found = []
        for month in months[1:]:
            train = laid_out(rows.where(F.col("month") < month))
            n_train, guess = train.agg(F.count(F.lit(1)), F.avg("label")).collect()[0]
            later = _predicted(rows.where(F.col("month") >= month), fit_random_forest(model_inputs(train), *settings, seed=seed))
            errors = later.groupBy("month").agg(F.count(F.lit(1)).alias("n"), M.mse("label", "prediction").alias("mse"), M.mse("label", F.lit(guess)).alias("base"))
            found += [(month, r.month, n_train, r.n, r.mse, r.base) for r in errors.orderBy("month").collect()]
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "trained_before string, tested_month string, n_train bigint, n_test bigint, mse double, baseline_mse double")
