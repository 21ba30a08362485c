"""Distribution summaries against exact quantiles, and how sure model comparisons are."""

import bisect
from collections import defaultdict

import numpy as np
import pytest

from vintner.operators import features, scoring, training
from vintner.plans import jobs
from vintner.schema import FEATURES
from vintner.sources.lake import Lake


def test_summaries_keep_quantiles_and_distances(spark, data_root, tmp_dir):
    t = Lake(spark, f"{data_root}/sf0.01")
    out = jobs.distribution_drift_job(t.scoring_batches, t.lab_samples, f"{tmp_dir}/s").collect()
    values, base = defaultdict(list), defaultdict(list)
    columns, _ = features.scoring_numbers(t.scoring_batches)
    for r in t.scoring_batches.select("lot_code", *columns).collect():
        for f in FEATURES:
            if r[f] is not None and np.isfinite(r[f]):
                values[r.lot_code, f].append(r[f])
                values[None, f].append(r[f])
    for r in features.build_feature_table(t.lab_samples).select(*features.scoring_numbers(features.build_feature_table(t.lab_samples))[0]).collect():
        for f in FEATURES:
            base[f] += [r[f]] if r[f] is not None else []
    lots = t.scoring_batches.select("lot_code").distinct().count()
    assert len(out) == (lots + 1) * len(FEATURES)
    for r in out:
        own, other = np.sort(values[r.lot_code, r.feature]), np.sort(base[r.feature])
        assert r.n_values == len(own)
        if not len(own):
            assert (r.p05, r.p50, r.p95, r.distance) == (None,) * 4
            continue
        for q, found in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert bisect.bisect_left(own, found) / len(own) <= q + 0.01 and bisect.bisect_right(own, found) / len(own) >= q - 0.01
        points = np.concatenate((own, other))
        exact = np.abs(np.searchsorted(own, points, "right") / len(own) - np.searchsorted(other, points, "right") / len(other)).max()
        assert r.distance == pytest.approx(exact, abs=0.02)


def test_each_validated_version_reports_its_own_error(spark, data_root, tmp_dir, monkeypatch):
    samples = Lake(spark, f"{data_root}/sf0.001").lab_samples
    split = training.training_split(samples)
    for depth in range(3):
        training.fit_random_forest(split.train, 3, 2, depth).write().save(f"{tmp_dir}/{depth}")
    split.unpersist()
    registry = spark.createDataFrame(
        [("m", v + 1, None, None, "None", f"{tmp_dir}/{v}", None, "READY", None) for v in range(3)],
        "name string, version int, creation_time timestamp, last_updated_time timestamp, current_stage string, source string, run_id string, status string, description string")
    requests = spark.createDataFrame([(f"r{v}", None, "m", v) for v in range(1, 5)], "path string, committed_at timestamp, model_name string, model_version int")
    monkeypatch.setattr(jobs, "VERSIONS_PER_PASS", 2)
    report, _ = jobs.validate_requests(requests, registry, samples, None)
    found = {r.model_version: r.mse for r in report.collect()}
    for v in range(3):
        scored = scoring.score_samples(samples, scoring.load_model(f"{tmp_dir}/{v}")).collect()
        assert found[v + 1] == pytest.approx(sum((r.quality - r.prediction) ** 2 for r in scored) / len(scored))
    assert found[4] is None


def test_versions_that_share_an_artifact_are_scored_once(spark, data_root, tmp_dir, monkeypatch):
    samples = spark.read.parquet(f"{data_root}/sf0.001/lab_samples.parquet")
    split = training.training_split(samples, partitions=1)
    training.fit_random_forest(split.train, 3, 5, 3).save(f"{tmp_dir}/shared")
    split.unpersist()
    loaded, load = [], scoring.load_model
    monkeypatch.setattr(scoring, "load_model", lambda *a: loaded.append(a[0]) or load(*a))
    monkeypatch.setattr(jobs, "VERSIONS_PER_PASS", 2)
    found = jobs._version_mse(samples, [("m", v, f"{tmp_dir}/shared") for v in range(1, 8)], None).collect()
    assert loaded == [f"{tmp_dir}/shared"]
    assert sorted(r.model_version for r in found) == list(range(1, 8))
    assert len({r.mse for r in found}) == 1 and found[0].mse > 0
