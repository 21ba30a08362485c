import hashlib

import pytest
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.functions.split import is_test_side
from vintner.operators import evaluation, samples


def _agg(spark, pairs):
    df = spark.createDataFrame(pairs, "y double, p double")
    return df.agg(*M.regression_aggs("y", "p")).collect()[0]


def test_metric_example(spark):
    r = _agg(spark, [(3.0, 2.5), (5.0, 5.0), (7.0, 8.0), (9.0, 8.5)])
    assert r.n == 4
    assert r.mse == pytest.approx(0.375)
    assert r.mae == pytest.approx(0.5)
    assert r.r2 == pytest.approx(0.925)


def test_r2_for_constant_labels_and_short_input(spark):
    assert _agg(spark, [(5.0, 5.0), (5.0, 5.0)]).r2 == 1.0
    assert _agg(spark, [(5.0, 5.0), (5.0, 6.0)]).r2 == 0.0
    assert _agg(spark, [(5.0, 4.0)]).r2 is None


def test_r2_can_be_negative_and_is_not_squared_correlation(spark):
    r = _agg(spark, [(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)])
    assert r.r2 == pytest.approx(1 - 8.0 / 2.0)


def _py_is_test(ref, seed=42, fraction=0.25):
    h = int(hashlib.md5(f"{seed}:{ref}".encode()).hexdigest()[:8], 16)
    return h < fraction * 2 ** 32


def test_split_matches_hash_rule_and_ignores_partitioning(spark):
    refs = [f"WS-{i:012d}" for i in range(400)] + ["WS-000000000001"] * 3
    df = spark.createDataFrame([(r,) for r in refs], "sample_ref string")
    one = {r.sample_ref: r.is_test for r in samples.holdout_split(df.coalesce(1)).collect()}
    four = {r.sample_ref: r.is_test for r in samples.holdout_split(df.repartition(4)).collect()}
    assert one == four
    assert len(one) == 400
    assert all(one[r] == _py_is_test(r) for r in one)
    assert 60 < sum(one.values()) < 140


def test_error_reports_by_side_and_grade(spark):
    rows = [("WS-%d" % i, str(3 + i % 4), "%.1f" % (9 + (i % 5) * 0.4)) for i in range(60)]
    df = spark.createDataFrame(rows, "sample_ref string, quality string, alcohol string")
    pairs = evaluation.grade_by_alcohol(df)
    overall = evaluation.error_summary(pairs).collect()[0]
    by_side = evaluation.error_by_side(pairs).collect()
    assert sum(r.n for r in by_side) == overall.n == 60
    by_grade = evaluation.error_by_grade(pairs).collect()
    assert sorted(r.grade for r in by_grade) == [3.0, 4.0, 5.0, 6.0]
    for r in by_grade:
        assert r.mae ** 2 <= r.mse + 1e-12
