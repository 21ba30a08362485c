import datetime as dt
import math

from pyspark.sql import functions as F

from vintner.operators import tracking

T0 = dt.datetime(2026, 3, 1)
NAN = float("nan")


def _store(spark, children, metric_rows):
    runs = spark.createDataFrame(
        [("P", 1, "u", "FINISHED", T0, T0, "active", "a")]
        + [(c, 1, "u", "FINISHED", T0 + dt.timedelta(minutes=i), T0, "active", "a") for i, c in enumerate(children)],
        "run_uuid string, experiment_id bigint, user_id string, status string, start_time timestamp, "
        "end_time timestamp, lifecycle_stage string, artifact_uri string",
    )
    tags = spark.createDataFrame(
        [("P", "mlflow.runName", "search")] + [(c, "mlflow.parentRunId", "P") for c in children]
        + [(children[0], "mlflow.parentRunId", "P")],  # an exact repeated tag row
        "run_uuid string, key string, value string",
    )
    metrics = spark.createDataFrame(metric_rows, "run_uuid string, key string, value double, logged_at timestamp, step bigint")
    return runs, tags, metrics


def test_best_child_ranks_null_and_nan_last_in_both_directions(spark):
    rows = [("a", "mse", 1.0, T0, 0), ("b", "mse", 2.0, T0, 0), ("d", "mse", NAN, T0, 0)]
    runs, tags, metrics = _store(spark, ["a", "b", "c", "d"], rows)
    asc = tracking.best_child_run(runs, tags, metrics, "mse", "ASC").collect()[0]
    desc = tracking.best_child_run(runs, tags, metrics, "mse", "DESC").collect()[0]
    assert (asc.run_uuid, asc.value, asc.n_children) == ("a", 1.0, 4)
    assert (desc.run_uuid, desc.value) == ("b", 2.0)


def test_latest_metric_prefers_step_then_time_then_nan(spark):
    rows = [
        ("a", "mse", 5.0, T0, 1), ("a", "mse", 1.0, T0 + dt.timedelta(hours=1), 0),
        ("b", "mse", 3.0, T0, 0), ("b", "mse", NAN, T0, 0), ("b", "mse", 3.0, T0, 0),
    ]
    runs, tags, metrics = _store(spark, ["a", "b"], rows)
    got = {(r.run_uuid): (r.value, r.n_logs) for r in tracking.latest_run_metrics(metrics).collect()}
    assert got["a"] == (5.0, 2)
    assert math.isnan(got["b"][0]) and got["b"][1] == 3


def test_failed_trials_and_parent_loss(spark):
    rows = [("a", "mse", 0.5, T0, 0), ("b", "mse", NAN, T0, 0), ("P", "loss", 0.9, T0, 0)]
    runs, tags, metrics = _store(spark, ["a", "b", "c"], rows)
    failed = {r.run_uuid: r.reason for r in tracking.failed_trials(runs, tags, metrics).collect()}
    assert failed == {"b": "nan", "c": "no_metric"}
    loss = tracking.parent_loss_from_children(runs, tags, metrics).collect()[0]
    assert (loss.n_children, loss.n_with_mse, loss.loss, loss.logged_loss) == (3, 1, 0.5, 0.9)


def test_search_progress_never_rises(spark):
    rows = [(c, "mse", v, T0, 0) for c, v in zip("abcd", [0.9, 0.7, 0.8, 0.6])]
    runs, tags, metrics = _store(spark, list("abcd"), rows)
    out = tracking.search_progress(runs, tags, metrics).orderBy("trial_order").collect()
    assert [r.best_so_far for r in out] == [0.9, 0.7, 0.7, 0.6]


def test_only_existing_parents_report_a_loss(spark):
    runs = spark.createDataFrame(
        [(r, 1, "active" if r != "gone" else "deleted") for r in ("p", "gone", "c1", "c2", "c3")],
        "run_uuid string, experiment_id long, lifecycle_stage string",
    ).selectExpr("*", "'FINISHED' as status", "timestamp'2026-01-01' as start_time", "timestamp'2026-01-01' as end_time")
    tags = spark.createDataFrame(
        [("c1", "mlflow.parentRunId", "p"), ("c2", "mlflow.parentRunId", "gone"), ("c3", "mlflow.parentRunId", "never")],
        "run_uuid string, key string, value string",
    )
    metrics = spark.createDataFrame([("c1", "mse", 0.5), ("c2", "mse", 0.1)], "run_uuid string, key string, value double").selectExpr(
        "*", "timestamp'2026-01-01' as logged_at", "0L as step"
    )
    found = tracking.parent_loss_from_children(runs, tags, metrics).collect()
    assert [(r.parent_run_id, r.n_children, r.loss) for r in found] == [("p", 1, 0.5)]


def _parents(spark):
    """Two experiments; in the first, three parents named ``nightly`` and one ``Nightly``, with children of two of them."""
    made = [("p1", 1, 0, "active"), ("p2", 1, 5, "active"), ("p3", 1, 9, "active"), ("p4", 1, 1, "active"), ("gone", 1, 2, "deleted"),
            ("q1", 2, 0, "active"), ("c1", 1, 3, "active"), ("c2", 1, 4, "active"), ("c3", 1, 6, "active")]
    runs = spark.createDataFrame(
        [(r, e, "u", "FINISHED", T0 + dt.timedelta(minutes=m), T0, s, "a") for r, e, m, s in made],
        "run_uuid string, experiment_id bigint, user_id string, status string, start_time timestamp, "
        "end_time timestamp, lifecycle_stage string, artifact_uri string")
    names = [(r, "mlflow.runName", "nightly") for r in ("p1", "p2", "p3", "gone", "q1", "c3")] + [("p4", "mlflow.runName", "Nightly")]
    links = [("c1", "mlflow.parentRunId", "p1"), ("c2", "mlflow.parentRunId", "p4"), ("c3", "mlflow.parentRunId", "p2")]
    tags = spark.createDataFrame(names + names[:1] + links, "run_uuid string, key string, value string")
    return runs, tags


def test_best_parent_by_hand(spark):
    runs, tags = _parents(spark)
    log = [("p1", "loss", 0.5, T0, 0), ("p1", "loss", 0.7, T0, 1), ("p2", "loss", 0.6, T0, 0), ("p3", "loss", NAN, T0, 0), ("gone", "loss", 0.1, T0, 0), ("c3", "loss", 0.0, T0, 0)]
    metrics = spark.createDataFrame(log, "run_uuid string, key string, value double, logged_at timestamp, step bigint")

    def best(direction):
        found = tracking.best_parent_run(runs, tags, metrics, "loss", direction).collect()
        return {(r.experiment_id, r.run_name): (r.run_uuid, r.loss, r.n_candidates) for r in found}

    others = {(1, "Nightly"): ("p4", None, 1), (2, "nightly"): ("q1", None, 1)}
    assert best("ASC") == {(1, "nightly"): ("p2", 0.6, 3), **others}
    assert best("DESC") == {(1, "nightly"): ("p1", 0.7, 3), **others}


def test_filter_runs_by_hand(spark):
    runs, tags = _parents(spark)
    experiments = spark.createDataFrame([(1, "wine", "active"), (2, "wine", "deleted"), (3, "wine ", "active")], "experiment_id bigint, name string, lifecycle_stage string")
    found = tracking.filter_runs(experiments, runs, tags, "wine", "nightly").collect()
    assert {(r.run_uuid, r.parent_run_id, r.run_name, r.is_parent) for r in found} == {
        ("p1", None, "nightly", True), ("p2", None, "nightly", True), ("p3", None, "nightly", True),
        ("c1", "p1", None, False), ("c3", "p2", "nightly", False),
    }
    assert len(found) == 5


def test_registration_passes_over_searches_without_trials(spark, data_root, tmp_dir):
    from vintner.plans import catalog, lifecycle

    source = f"{data_root}/sf0.001"
    before = catalog.latest_search_name(spark, source)
    assert catalog.latest_search_to_register(spark, source) == before
    for name in ("experiments", "runs", "run_metrics", "run_tags", "model_versions"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "runs":
            # A made-up search that broke off before its first trial, later than all others.
            known = table.join(spark.read.parquet(f"{source}/experiments.parquet").where(F.col("name") == catalog.DEFAULT_EXPERIMENT), "experiment_id", "left_semi")
            later = known.select(table.columns).limit(1).withColumns({"run_uuid": F.lit("broken"), "start_time": F.lit("2100-01-01").cast("timestamp"), "lifecycle_stage": F.lit("active")})
            table = table.unionByName(later)
        if name == "run_tags":
            table = table.unionByName(spark.createDataFrame([("broken", "mlflow.runName", "broken off")], "run_uuid string, key string, value string"))
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    assert catalog.latest_search_name(spark, tmp_dir) == "broken off"
    want = lifecycle.register_best_model(spark, source).collect()
    assert lifecycle.register_best_model(spark, tmp_dir).collect() == want
