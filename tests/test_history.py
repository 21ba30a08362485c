"""Scoring as of a past registry state, feature importance, and searches kept in the tracking store."""

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vintner.operators import  registry, scoring, training
from vintner.plans.joins import join_latest
from vintner.schema import FEATURES
from vintner.sources.lake import Lake

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
STATES = "written_at timestamp, name string, version bigint, current_stage string"


def at(hours):
    return DAY + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def models(spark, data_root, tmp_path_factory):
    """Two small forests, the second blind to everything but alcohol."""
    samples = Lake(spark, f"{data_root}/sf0.001").lab_samples
    split = training.training_split(samples)
    root = tmp_path_factory.mktemp("models")
    blind = split.train.select(*[F.lit(0.0).alias(c) if c.startswith("_in_") and c != "_in_alcohol" else F.col(c) for c in split.train.columns])
    for i, rows in enumerate((split.train, blind)):
        training.fit_random_forest(rows, 3 + i, 2, 4).write().overwrite().save(f"{root}/m{i}")
    split.unpersist()
    return [f"{root}/m{i}" for i in range(2)]


def test_latest_mark_before_each_time(spark):
    r = random.Random(2)
    marks = sorted({at(r.randrange(900)) for _ in range(40)})
    times = [at(r.uniform(-50, 1500)) for _ in range(500)] + marks + [None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    found = join_latest(rows, "t", spark.createDataFrame([(m,) for m in marks], "m timestamp"), "m")
    found = {x.i: x.m and x.m.astimezone(dt.timezone.utc) for x in found.select("i", "m").collect()}
    assert len(found) == len(times)
    for i, t in enumerate(times):
        k = bisect.bisect_right(marks, t) if t else 0
        assert found[i] == (marks[k - 1] if k else None)


def test_rows_are_scored_as_of_their_arrival(spark, data_root, models):
    made = [(0, 1, "Production"), (0, 2, "None"), (30, 1, "Archived"), (30, 2, "Production"), (50, 2, "Archived"), (700, 1, "Production"), (700, 2, "Production")]
    states = spark.createDataFrame([(at(1000 + h), "m", v, s) for h, v, s in made] + [(at(1040), "other", 9, "Production")], STATES)
    versions = spark.createDataFrame([("m", i + 1, p) for i, p in enumerate(models)], "name string, version int, source string")
    batches = Lake(spark, f"{data_root}/sf0.001").scoring_batches
    out = scoring.score_as_of(batches, states, versions, "m", None)
    assert out.count() == batches.count()
    serving = [(None, None), (1000, "1"), (1030, "2"), (1040, None), (1050, None), (1700, "2")]
    expected = {v: {tuple(r) for r in scoring.score_table(batches, scoring.load_model(p)).select("sample_ref", "received_at", "alcohol", "prediction").collect()} for v, p in zip("12", models)}
    rows = out.select("sample_ref", "received_at", "alcohol", "prediction", "state_at", "model_version").collect()
    for r in rows:
        hours = (r.received_at.astimezone(dt.timezone.utc) - DAY).total_seconds() / 3600
        start, version = [s for s in serving if s[0] is None or s[0] <= hours][-1]
        assert (r.state_at and r.state_at.astimezone(dt.timezone.utc), r.model_version) == (start and at(start), version)
        assert r.prediction is None if version is None else tuple(r)[:4] in expected[version]
    assert {r.model_version for r in rows} == {None, "1", "2"}
    later = states.unionByName(spark.createDataFrame([(at(99999), "m", 1, "Production")], STATES))
    assert scoring.score_as_of(batches, later, versions, "m", None).exceptAll(out).count() == 0
    with pytest.raises(LookupError, match="m"):
        scoring.score_as_of(batches, states, versions.where("version = 1"), "m", None)
