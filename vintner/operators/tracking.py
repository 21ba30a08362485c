"""The tracking store as tables: runs, their tags, metric log and params.

A search is one parent run with one child run per trial.  Names and parent
links live in tags (``mlflow.runName``, ``mlflow.parentRunId``); metrics
are an append-only log in which a key can be logged many times.  Every
operator here reduces those logs with grouped aggregates that combine
partially on each partition before the shuffle, so a run or experiment
holding a third of all rows never lands whole in one task, and top-1
picks use ``min`` over an ordering struct instead of sorting groups.

Shared rules:

* a run is a ``runs`` row whose ``lifecycle_stage`` is ``active``;
* a child has a ``mlflow.parentRunId`` tag; a parent has none;
* exact repeated tag rows count once;
* a run's metric ``k`` is its log row for ``k`` with the greatest step, then
  logged_at, then value, NaN ranking above every number;
* rankings put null and NaN last, then the latest start_time, then run_uuid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.functions.numbers import to_number
from vintner.plans.scans import ordered_scan
from vintner.schema import TAG_PARENT_RUN, TAG_RUN_NAME


def active_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("lifecycle_stage") == "active")


def run_links(run_tags: DataFrame) -> DataFrame:
    """One row per tagged run: run_name, parent_run_id and is_child.

    Reduced by a grouped aggregate on run_uuid, so repeated tag rows count once.
    """
    tags = run_tags.where(F.col("key").isin(TAG_RUN_NAME, TAG_PARENT_RUN))
    return tags.groupBy("run_uuid").agg(
        F.max(F.when(F.col("key") == TAG_RUN_NAME, F.col("value"))).alias("run_name"),
        F.max(F.when(F.col("key") == TAG_PARENT_RUN, F.col("value"))).alias("parent_run_id"),
        F.max(F.col("key") == TAG_PARENT_RUN).alias("is_child"),
    )


def linked_runs(runs: DataFrame, run_tags: DataFrame) -> DataFrame:
    """Active runs with run_name, parent_run_id and is_child (false when untagged)."""
    return (
        active_runs(runs)
        .join(run_links(run_tags), "run_uuid", "left")
        .withColumn("is_child", F.coalesce(F.col("is_child"), F.lit(False)))
    )


def _latest_struct() -> Column:
    # Struct order is step, then logged_at, then value; Spark ranks NaN above every number.
    return F.struct("step", "logged_at", "value")


def latest_run_metrics(run_metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each (run_uuid, key)'s latest logged value, its step and time, and how often it was logged."""
    log = run_metrics if keys is None else run_metrics.where(F.col("key").isin(keys))
    return (
        log.groupBy("run_uuid", "key")
        .agg(F.max(_latest_struct()).alias("latest"), F.count(F.lit(1)).alias("n_logs"))
        .select(
            "run_uuid",
            "key",
            F.col("latest.value").alias("value"),
            F.col("latest.step").alias("step"),
            F.col("latest.logged_at").alias("logged_at"),
            "n_logs",
        )
    )


def metric_columns(run_metrics: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run that logged any of ``keys``, one column per key with its latest value."""
    latest = (
        run_metrics.where(F.col("key").isin(keys))
        .groupBy("run_uuid")
        .agg(
            *[
                F.max(F.when(F.col("key") == k, _latest_struct())).alias(f"_{k}")
                for k in keys
            ]
        )
    )
    return latest.select("run_uuid", *[F.col(f"_{k}.value").alias(k) for k in keys])


def metric_history(run_metrics: DataFrame) -> DataFrame:
    """Per (run_uuid, key): log count, NaN count, range, first and last log time, latest value."""
    v = F.col("value")
    return (
        run_metrics.groupBy("run_uuid", "key")
        .agg(
            F.count(F.lit(1)).alias("n_logs"),
            F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
            F.min(F.when(~F.isnan(v), v)).alias("min_value"),
            F.max(F.when(~F.isnan(v), v)).alias("max_value"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
            F.max(_latest_struct()).alias("latest"),
        )
        .select(
            "run_uuid", "key", "n_logs", "n_nan", "min_value", "max_value",
            "first_logged", "last_logged", F.col("latest.value").alias("latest_value"),
        )
    )


def _rank_struct(metric: Column, direction: str, *payload: Column) -> Column:
    """An ordering struct whose minimum is the best run.

    Null and NaN metrics rank last; ties go to the latest start_time, then
    the smallest run_uuid.  Payload fields follow the run_uuid, which is
    unique, so they never decide the order.
    """
    d = direction.upper()
    if d not in ("ASC", "DESC"):
        raise ValueError(f"direction must be ASC or DESC, not {direction!r}")
    bad = metric.isNull() | F.isnan(metric)
    signed = F.when(~bad, metric if d == "ASC" else -metric)
    return F.struct(
        bad.alias("bad"),
        signed.alias("m"),
        (-F.unix_micros(F.col("start_time"))).alias("t"),
        F.col("run_uuid").alias("run_uuid"),
        *payload,
    )


def best_parent_run(
    runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame,
    metric: str = "loss", direction: str = "ASC",
) -> DataFrame:
    """Per (experiment_id, run name) over named parents: the parent with the best metric."""
    parents = linked_runs(runs, run_tags).where(~F.col("is_child") & F.col("run_name").isNotNull())
    scored = parents.join(metric_columns(run_metrics, [metric]), "run_uuid", "left")
    return (
        scored.groupBy("experiment_id", "run_name")
        .agg(
            F.min(_rank_struct(F.col(metric), direction, F.col(metric).alias("v"))).alias("best"),
            F.count(F.lit(1)).alias("n_candidates"),
        )
        .select(
            "experiment_id", "run_name", F.col("best.run_uuid").alias("run_uuid"),
            F.col("best.v").alias(metric), "n_candidates",
        )
    )


def children_with_metric(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Active child runs with the latest value of each metric in ``keys`` (null when never logged)."""
    children = linked_runs(runs, run_tags).where(F.col("is_child"))
    return children.join(metric_columns(run_metrics, keys), "run_uuid", "left")


def best_child_run(
    runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame,
    metric: str = "mse", direction: str = "ASC",
) -> DataFrame:
    """Per parent id named by a child (existing or not): the child with the best metric."""
    children = children_with_metric(runs, run_tags, run_metrics, [metric]).where(F.col("parent_run_id").isNotNull())
    return (
        children.groupBy("parent_run_id")
        .agg(
            F.min(_rank_struct(F.col(metric), direction, F.col(metric).alias("v"))).alias("best"),
            F.count(F.lit(1)).alias("n_children"),
        )
        .select(
            "parent_run_id", F.col("best.run_uuid").alias("run_uuid"),
            F.col("best.v").alias("value"), "n_children",
        )
    )


def runs_tagged(run_tags: DataFrame, key: str, values) -> DataFrame:
    """Distinct run ids with a tag ``key`` whose value is one of ``values`` (a pushed-down scan filter)."""
    vals = [values] if isinstance(values, str) else list(values)
    return run_tags.where((F.col("key") == key) & F.col("value").isin(vals)).select("run_uuid").distinct()


def latest_metric_of(run_metrics: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """(run_uuid, key's latest value) for the candidate runs only, restricted before aggregating."""
    log = run_metrics.where(F.col("key") == key).join(candidates.select("run_uuid"), "run_uuid", "left_semi")
    return log.groupBy("run_uuid").agg(F.max(_latest_struct()).alias("_l")).select(
        "run_uuid", F.col("_l.value").alias(key)
    )


def best_of(candidates: DataFrame, run_metrics: DataFrame, metric: str, direction: str = "ASC") -> list:
    """The run ids of the candidates ranked first by ``metric`` (null and NaN last, latest start, run id)."""
    scored = candidates.join(latest_metric_of(run_metrics, candidates, metric), "run_uuid", "left")
    return scored.agg(F.min(_rank_struct(F.col(metric), direction)).alias("b")).select("b.run_uuid").collect()


class NoMatchingExperiment(LookupError):
    """Raised when an experiment name matches no active experiment."""


def filter_runs(
    experiments: DataFrame, runs: DataFrame, run_tags: DataFrame,
    experiment_name: str, run_name: str,
) -> DataFrame:
    """The parents named ``run_name`` in the named experiment, and their children.

    The experiment is resolved on the driver to its id (a single row of a
    table that does not grow with the data), so the run scan filters on a
    literal id and Parquet skips row groups that cannot hold it.
    """
    ids = [
        r[0]
        for r in experiments.where(
            (F.col("name") == experiment_name) & (F.col("lifecycle_stage") == "active")
        ).select("experiment_id").limit(2).collect()
    ]
    if len(ids) != 1:
        raise NoMatchingExperiment(
            f"experiment {experiment_name!r} matches {len(ids)} active experiments, expected one"
        )
    active = active_runs(runs)
    parents = (
        active.where(F.col("experiment_id") == F.lit(ids[0]))
        .join(runs_tagged(run_tags, TAG_RUN_NAME, run_name), "run_uuid", "left_semi")
        .join(run_tags.where(F.col("key") == TAG_PARENT_RUN).select("run_uuid"), "run_uuid", "left_anti")
        .withColumn("parent_run_id", F.lit(None).cast("string"))
        .withColumn("run_name", F.lit(run_name))
    )
    child_links = (
        run_tags.where(F.col("key") == TAG_PARENT_RUN)
        .select("run_uuid", F.col("value").alias("parent_run_id"))
        .join(parents.select(F.col("run_uuid").alias("parent_run_id")), "parent_run_id", "left_semi")
        .distinct()
    )
    names = run_tags.where(F.col("key") == TAG_RUN_NAME).select("run_uuid", F.col("value").alias("run_name")).distinct()
    children = active.join(child_links, "run_uuid", "inner").join(names, "run_uuid", "left")
    cols = ["run_uuid", "parent_run_id", "run_name", "status", "start_time"]
    return parents.select(*cols, F.lit(True).alias("is_parent")).unionByName(
        children.select(*cols, F.lit(False).alias("is_parent"))
    )


def param_columns(run_params: DataFrame, keys: list[str]) -> DataFrame:
    """One row per run with params, one numeric column per key (null when absent or unreadable)."""
    return (
        run_params.where(F.col("key").isin(keys))
        .groupBy("run_uuid")
        .agg(*[F.max(F.when(F.col("key") == k, to_number("value"))).alias(k) for k in keys])
    )


SEARCH_PARAMS = ["n_estimators", "min_samples_leaf", "max_depth"]
TRIAL_METRICS = ["mse", "mae", "r2"]


def _settings(prefix_cols: list[str]) -> list[Column]:
    # Drawn settings are floats; the learner truncates them toward zero.
    return [
        *[F.col(c) for c in prefix_cols],
        F.col("n_estimators").try_cast("int").alias("num_trees"),
        F.col("min_samples_leaf").try_cast("int").alias("min_leaf_size"),
        F.col("max_depth").try_cast("int").alias("max_depth"),
    ]


def trial_results(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """One row per child run: its truncated settings and latest holdout metrics."""
    children = children_with_metric(runs, run_tags, run_metrics, TRIAL_METRICS)
    with_params = children.join(param_columns(run_params, SEARCH_PARAMS), "run_uuid", "left")
    return with_params.select(
        *_settings(["run_uuid", "parent_run_id", "experiment_id", "status", "start_time"]),
        "mse", "mae", "r2",
    )


def top_trials_per_experiment(
    runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame, run_params: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` best children per experiment by numeric mse, with their settings."""
    children = children_with_metric(runs, run_tags, run_metrics, ["mse"]).where(
        F.col("mse").isNotNull() & ~F.isnan("mse")
    )
    w = Window.partitionBy("experiment_id").orderBy(
        F.col("mse").asc(), F.col("start_time").desc(), F.col("run_uuid").asc()
    )
    # row_number <= k lets Spark insert a per-partition group limit before the shuffle.
    top = children.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(param_columns(run_params, SEARCH_PARAMS), "run_uuid", "left").select(
        *_settings(["experiment_id", "rank", "run_uuid", "parent_run_id", "mse"])
    )


def parent_loss_from_children(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per active parent with children: the least numeric child mse beside the parent's own logged loss.

    Children that name a missing or deleted run, or another child, have no such parent.
    """
    nested = run_tags.where(F.col("key") == TAG_PARENT_RUN).select("run_uuid")
    parents = active_runs(runs).select("run_uuid").join(nested, "run_uuid", "left_anti").withColumnRenamed("run_uuid", "parent_run_id")
    children = children_with_metric(runs, run_tags, run_metrics, ["mse"]).join(parents, "parent_run_id", "left_semi")
    good = F.col("mse").isNotNull() & ~F.isnan("mse")
    per_parent = children.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("n_children"),
        F.count(F.when(good, 1)).alias("n_with_mse"),
        F.min(F.when(good, F.col("mse"))).alias("loss"),
    )
    logged = metric_columns(run_metrics, ["loss"]).select(
        F.col("run_uuid").alias("parent_run_id"), F.col("loss").alias("logged_loss")
    )
    return per_parent.join(logged, "parent_run_id", "left")


def search_progress(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per child with a numeric mse: its order in the search and the best mse so far.

    The order and running minimum come from a distributed prefix scan
    (``vintner.plans.scans``), so one search with a huge number of trials is
    still spread over many tasks.
    """
    children = children_with_metric(runs, run_tags, run_metrics, ["mse"]).where(
        F.col("mse").isNotNull() & ~F.isnan("mse")
    )
    scanned = ordered_scan(
        children.select("parent_run_id", "run_uuid", "start_time", "mse"),
        "parent_run_id",
        [F.col("start_time").asc(), F.col("run_uuid").asc()],
        number_as="trial_order",
        running_min_of="mse",
        running_min_as="best_so_far",
    )
    return scanned.select("parent_run_id", "run_uuid", "start_time", "trial_order", "mse", "best_so_far")


def failed_trials(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Children without a usable mse: no mse logged, or a NaN one."""
    children = children_with_metric(runs, run_tags, run_metrics, ["mse"])
    reason = F.when(F.col("mse").isNull(), "no_metric").when(F.isnan("mse"), "nan")
    return children.select("parent_run_id", "run_uuid", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def orphan_child_runs(runs: DataFrame, run_tags: DataFrame) -> DataFrame:
    """Active children whose parent id is not an active run: 'deleted' or 'missing'."""
    children = linked_runs(runs, run_tags).where(F.col("is_child"))
    parents = runs.select(
        F.col("run_uuid").alias("parent_run_id"),
        F.col("lifecycle_stage").alias("parent_stage"),
    )
    joined = children.join(parents, "parent_run_id", "left")
    return joined.where(F.coalesce(F.col("parent_stage") != "active", F.lit(True))).select(
        "run_uuid", "parent_run_id",
        F.when(F.col("parent_stage").isNull(), "missing").otherwise("deleted").alias("parent_state"),
    )


def duplicate_parent_names(runs: DataFrame, run_tags: DataFrame) -> DataFrame:
    """(experiment, name) pairs shared by two or more named parents."""
    parents = linked_runs(runs, run_tags).where(~F.col("is_child") & F.col("run_name").isNotNull())
    return (
        parents.groupBy("experiment_id", "run_name")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
        )
        .where(F.col("n_runs") >= 2)
    )


def experiment_summary(experiments: DataFrame, runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Per experiment (deleted and idle ones included): run counts, outcomes, best child mse, last start."""
    linked = linked_runs(runs, run_tags).join(metric_columns(run_metrics, ["mse"]), "run_uuid", "left")
    good_child_mse = F.when(F.col("is_child") & F.col("mse").isNotNull() & ~F.isnan("mse"), F.col("mse"))
    per_exp = linked.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(~F.col("is_child"), 1)).alias("n_parents"),
        F.count(F.when(F.col("is_child"), 1)).alias("n_children"),
        F.count(F.when(F.col("status") == "FINISHED", 1)).alias("n_finished"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("n_failed"),
        F.min(good_child_mse).alias("best_mse"),
        F.max("start_time").alias("last_start"),
    )
    counts = ["n_runs", "n_parents", "n_children", "n_finished", "n_failed"]
    return experiments.join(per_exp, "experiment_id", "left").select(
        "experiment_id", "name", "lifecycle_stage",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        "best_mse", "last_start",
    )


def run_log_snapshot(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """One flat row per active run: name, parent, numeric params map and latest-metrics map."""
    params = (
        run_params.select("run_uuid", "key", to_number("value").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("run_uuid")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "v"))).alias("params"))
    )
    metrics = (
        latest_run_metrics(run_metrics)
        .groupBy("run_uuid")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    )
    empty = F.create_map().cast("map<string,double>")
    return (
        linked_runs(runs, run_tags)
        .join(params, "run_uuid", "left")
        .join(metrics, "run_uuid", "left")
        .select(
            F.col("run_uuid").alias("run_id"), "experiment_id", "parent_run_id", "run_name",
            "start_time", "end_time", "status", "user_id", "artifact_uri",
            F.coalesce("params", empty).alias("params"),
            F.coalesce("metrics", empty).alias("metrics"),
        )
    )


def settings_effect(runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame, run_params: DataFrame) -> DataFrame:
    """How each search setting relates to holdout error across all trials.

    One row per (setting, value) over children with a numeric mse and that
    setting recorded: n_trials, mean_mse and best_mse.  Settings are the
    truncated num_trees, min_leaf_size and max_depth.
    """
    trials = trial_results(runs, run_tags, run_metrics, run_params).where(
        F.col("mse").isNotNull() & ~F.isnan("mse")
    )
    long = trials.select(
        "mse",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("setting"), F.col(s).alias("value"))
            for s in ("num_trees", "min_leaf_size", "max_depth")
        ])),
    ).where(F.col("value").isNotNull())
    return long.groupBy("setting", "value").agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("mse").alias("mean_mse"), F.min("mse").alias("best_mse")
    )
