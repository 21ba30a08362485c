"""Halving search, ranges, explanations, audits and monitoring, each against a plain recomputation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintner.operators import  monitoring, training, unseen
from vintner.operators.features import usable_samples
from vintner.operators.registry import NoProductionVersion
from vintner.schema import EXPORT_HEADER, FEATURES
from vintner.sources.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, data_root):
    return Lake(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def split(lake):
    made = training.training_split(lake.lab_samples)
    yield made
    made.unpersist()


def trees_of(model):
    return [t for s in model.stages if hasattr(s, "trees") for t in s.trees]


def test_audit_ranks_errors_and_never_uses_a_samples_own_grade(spark, lake):
    samples = lake.lab_samples
    samples = samples.union(samples.limit(20))
    before = unseen.grade_audit(samples, folds=3, settings=(3, 3, 3)).collect()
    assert Counter(r.sample_ref for r in before) == Counter(r.sample_ref for r in usable_samples(samples).collect())
    sizes = sorted((abs(r.error) for r in before), reverse=True)
    assert all(r.review_rank == 1 + sizes.index(abs(r.error)) and r.error == r.quality - r.prediction for r in before)
    one = before[0].sample_ref
    changed = samples.withColumn("quality", F.when(F.col("sample_ref") == one, "0").otherwise(F.col("quality")))
    after = unseen.grade_audit(changed, folds=3, settings=(3, 3, 3)).where(F.col("sample_ref") == one).collect()
    assert {r.prediction for r in after} == {r.prediction for r in before if r.sample_ref == one}
    assert unseen.grade_audit(samples.limit(0)).count() == 0


def export(name, n, seed, header=EXPORT_HEADER, top=True):
    """Lines of a made-up export in which alcohol settles the grade."""
    rnd = random.Random(seed)
    rows = [(name, 1, ";".join(header))] if top else []
    for i in range(n):
        grade = rnd.randint(3, 8)
        cells = {c: str(round(rnd.random(), 3)) for c in EXPORT_HEADER} | {"alcohol": str(grade + 4), "quality": str(grade)}
        rows.append((name, i + 2, ";".join(cells.get(c, "") for c in header)))
    return rows


def test_backtest_covers_all_later_months(spark):
    first = export("in/20260105/a.csv", 60, 1) + export("in/20260230/b.csv", 9, 2) + export("in/20260301/c.csv", 40, 3) + export("other.csv", 5, 4)
    lines = "file_name string, line_no int, line string"
    early = unseen.landing_backtest(spark.createDataFrame(first, lines), (5, 1, 4)).collect()
    both = unseen.landing_backtest(spark.createDataFrame(first + export("in/20260402/d.csv", 30, 5), lines), (5, 1, 4)).collect()
    assert [tuple(r)[:4] for r in both] == [("2026-03", "2026-03", 60, 40), ("2026-03", "2026-04", 60, 30), ("2026-04", "2026-04", 100, 30)]
    assert [(*r[:4], *map(pytest.approx, r[4:])) for r in early] == [tuple(r) for r in both[:1]]
    assert all(r.mse < r.baseline_mse / 2 for r in both)


def number_in(text):
    return float(text) if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()) else None
