import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintner.operators import registry

T0 = dt.datetime(2026, 1, 1)
VERSIONS_SCHEMA = (
    "name string, version int, creation_time timestamp, last_updated_time timestamp, current_stage string, "
    "source string, run_id string, status string, description string"
)


def _versions(spark, rows):
    return spark.createDataFrame(
        [(n, v, T0, T0, s, f"runs:/r{n}{v}/model", f"r{n}{v}", "READY", None) for n, v, s in rows], VERSIONS_SCHEMA
    )


def _files(spark, bodies):
    # Made-up release request files for the test.
    return spark.createDataFrame(
        [(f"releases/{i:03d}/model.json", T0 + dt.timedelta(days=i), b) for i, b in enumerate(bodies)],
        "path string, committed_at timestamp, body string",
    )


def test_release_parsing(spark):
    bodies = [
        '{\n  "model_name": "M",\n  "model_version": 2\n}',
        '{"model_name": "M", "model_version": "11"}',
        '{"model_name": "M", "model_version": 2,}',
        '{"model_name": "M", "model_ver',
        '{"model_name": 5, "model_version": 2}',
        '{"model_name": "M"}',
        '{"model_name": "M", "model_version": 2.5, "extra": [1]}',
        '[1, 2]',
    ]
    out = registry.parse_release_requests(_files(spark, bodies)).orderBy("path").collect()
    assert [(r.model_name, r.model_version, r.reason) for r in out] == [
        ("M", 2, None), ("M", 11, None), (None, None, "unparsable"), (None, None, "unparsable"),
        (None, 2, "no_name"), ("M", None, "no_version"), ("M", None, "no_version"), (None, None, "unparsable"),
    ]


def test_latest_version_compares_integers(spark):
    mv = _versions(spark, [("M", 9, "Production"), ("M", 11, "Production"), ("M", 2, "None")])
    rows = {(r.name, r.stage): (r.version, r.n_versions) for r in registry.latest_version_by_stage(mv).collect()}
    assert rows[("M", "Production")] == (11, 2)
    assert registry.serving_version(mv, "M")["version"] == 11


def test_no_production_version_names_the_model(spark):
    mv = _versions(spark, [("M", 1, "None")])
    with pytest.raises(registry.NoProductionVersion, match="'M'"):
        registry.serving_version(mv, "M")


def test_stage_gate_reasons(spark):
    mv = _versions(spark, [("M", 1, "None"), ("M", 2, "Staging"), ("M", 3, "Production"), ("M", 4, "Archived")])
    bodies = [f'{{"model_name": "M", "model_version": {v}}}' for v in (1, 2, 3, 4, 5)]
    out = registry.stage_gate(_files(spark, bodies), mv).orderBy("model_version").collect()
    assert [(r.eligible, r.reason) for r in out] == [
        (True, None), (True, None), (False, "in_production"), (False, "archived"), (False, "unknown_version"),
    ]


def test_promotion_first_then_rerun_changes_nothing(spark):
    mv = _versions(spark, [("M", 1, "Staging"), ("M", 2, "None")])
    files = _files(spark, ['{"model_name": "M", "model_version": 1}'])
    first = registry.apply_promotions(files, mv)
    assert {(r.version, r.current_stage, r.changed) for r in first.collect()} == {(1, "Production", True), (2, "None", False)}
    again = registry.apply_promotions(files, first.drop("changed"))
    assert not any(r.changed for r in again.collect())


def test_promotion_archives_previous_latest_production(spark):
    mv = _versions(spark, [("M", 1, "Production"), ("M", 2, "Production"), ("M", 3, "Staging")])
    files = _files(spark, ['{"model_name": "M", "model_version": 1}', '{"model_name": "M", "model_version": 3}'])
    plan = registry.promotion_plan(files, mv).collect()[0]
    assert (plan.requested_version, plan.previous_production, plan.action, plan.archived_version) == (3, 2, "promoted", 2)
    state = {r.version: r.current_stage for r in registry.apply_promotions(files, mv).collect()}
    assert state == {1: "Production", 2: "Archived", 3: "Production"}


def test_transition_moves_only_eligible(spark):
    mv = _versions(spark, [("M", 1, "None"), ("M", 2, "Production"), ("N", 1, "None")])
    files = _files(spark, ['{"model_name": "M", "model_version": 1}', '{"model_name": "M", "model_version": 2}'])
    state = {(r.name, r.version): (r.current_stage, r.changed) for r in registry.transition_stage(files, mv).collect()}
    assert state == {("M", 1): ("Staging", True), ("M", 2): ("Production", False), ("N", 1): ("None", False)}


def test_register_best_model_names_missing_search(spark, data_root):
    from vintner.sources.lake import Lake

    t = Lake(spark, f"{data_root}/sf0.001")
    with pytest.raises(registry.NoMatchingRun, match="no-such-search"):
        registry.register_best_model(
            t.experiments, t.runs, t.run_tags, t.run_metrics, t.model_versions,
            "/Shared/quality/wine-grade/experiments/v1", "no-such-search", "M",
        )


def test_register_best_model_starts_new_models_at_version_one(spark, data_root):
    from vintner.plans import catalog
    from vintner.sources.lake import Lake

    folder = f"{data_root}/sf0.01"
    t = Lake(spark, folder)
    name = catalog.latest_search_name(spark, folder)
    row = registry.register_best_model(
        t.experiments, t.runs, t.run_tags, t.run_metrics, t.model_versions,
        "/Shared/quality/wine-grade/experiments/v1", name, "a-brand-new-model",
    ).collect()[0]
    assert (row.version, row.current_stage) == (1, "None")
    assert row.source == f"runs:/{row.run_id}/model"


def _expected_request(body):
    """The parsing rule in plain Python: a strict JSON object, a string name, an integer or digit-text version."""
    import json

    try:
        obj = json.loads(body)
    except ValueError:
        return None, None, "unparsable"
    if not isinstance(obj, dict):
        return None, None, "unparsable"
    name = obj.get("model_name")
    name = name if isinstance(name, str) else None
    raw = obj.get("model_version")
    version = None
    if isinstance(raw, int) and not isinstance(raw, bool):
        version = raw
    elif isinstance(raw, str) and raw.isascii() and raw.isdigit():
        version = int(raw)
    if version is not None and not (-(2 ** 31) <= version < 2 ** 31):
        version = None
    if not name:
        return name, version, "no_name"
    if version is None:
        return name, version, "no_version"
    return name, version, None


def test_release_parsing_agrees_with_strict_json(spark):
    import itertools
    import json
    import random

    rnd = random.Random(11)
    names = ['"Wine-Grade"', '""', "5", "null", None, '"Wine-Grade "']
    versions = ["3", '"11"', '"1.5"', "2.5", "-3", "null", None, '"abc"', "true", "99999999999", "1e2"]
    bodies = []
    for n, v in itertools.product(names, versions):
        fields = []
        if n is not None:
            fields.append(f'"model_name": {n}')
        if v is not None:
            fields.append(f'"model_version": {v}')
        if rnd.random() < 0.3:
            fields.append('"note": {"by": "ci"}')
        body = "{\n  " + ",\n  ".join(fields) + "\n}"
        bodies.append(body)
        bodies.append(body[:-2] + ",\n}")  # a trailing comma
        bodies.append(body[: rnd.randrange(1, len(body))])  # truncated
    bodies += ["[1, 2]", '"text"', "42", json.dumps({"model_name": "M", "model_version": 7})]
    # Made-up release files for the test.
    rows = [(f"r/{i:04d}.json", T0, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "path string, committed_at timestamp, body string")
    got = {r.path: (r.model_name, r.model_version, r.reason) for r in registry.parse_release_requests(df).collect()}
    for path, _, body in rows:
        want = _expected_request(body)
        g = got[path]
        assert g[2] == want[2], body
        if want[2] is None:
            assert g[:2] == want[:2], body


@pytest.mark.parametrize("tail", [" junk", '{"model_name": "m"}', "}", ', "x"', '], "end-of-body"'])
def test_a_body_with_more_than_one_object_is_unparsable(spark, tail):
    # Bodies damaged on purpose for this test.
    body = '{"model_name": "m", "model_version": 3}'
    files = spark.createDataFrame([("a", body + tail), ("b", body + "\n")], "path string, body string").withColumn(
        "committed_at", F.current_timestamp()
    )
    reasons = {r.path: r.reason for r in registry.parse_release_requests(files).collect()}
    assert reasons == {"a": "unparsable", "b": None}
