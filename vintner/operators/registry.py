"""The model registry and release requests as tables.

A registry state is a DataFrame of model versions keyed by (name, version)
with a ``current_stage`` of exactly ``None``, ``Staging``, ``Production``
or ``Archived``.  Stage changes are computed for every model at once with
joins and grouped aggregates, and a new state is written to a new location
so the previous one stays readable.

Release requests are committed JSON files naming a model and a version.
They are parsed with Spark's VARIANT type: a body that is not one strict
JSON object (trailing comma, truncation, single quotes) does not parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.operators import tracking
from vintner.plans.scans import ordered_scan
from vintner.schema import STAGE_ARCHIVED, STAGE_NONE, STAGE_PRODUCTION, STAGE_STAGING, TAG_PARENT_RUN, TAG_RUN_NAME

ELIGIBLE_FOR_VALIDATION = (STAGE_NONE, STAGE_STAGING)


def parse_release_requests(release_files: DataFrame) -> DataFrame:
    """Every release file with its typed request and why it is malformed, if it is.

    model_name must be a JSON string; model_version a JSON integer or a
    string of digits.  reason: 'unparsable', 'no_name', 'no_version' or null.
    """
    # The parser ignores what follows the first value, so the body is read as the first of
    # two list items: anything after its object then breaks the list or shifts the end mark.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end-of-body"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == "end-of-body") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    body = F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))
    name_v = F.try_variant_get(body, "$.model_name", "variant")
    version_v = F.try_variant_get(body, "$.model_version", "variant")
    name_type = F.schema_of_variant(name_v)
    version_type = F.schema_of_variant(version_v)
    name = F.when(name_type == "STRING", F.try_variant_get(name_v, "$", "string"))
    version_text = F.try_variant_get(version_v, "$", "string")
    version = (
        F.when(version_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), version_text.try_cast("int"))
        .when((version_type == "STRING") & version_text.rlike(r"^[0-9]+\z"), version_text.try_cast("int"))
    )
    parsed = release_files.select(
        "path",
        "committed_at",
        F.when(is_object, name).alias("model_name"),
        F.when(is_object, version).alias("model_version"),
        is_object.alias("_is_object"),
    )
    reason = (
        F.when(~F.col("_is_object"), "unparsable")
        .when(F.col("model_name").isNull() | (F.col("model_name") == ""), "no_name")
        .when(F.col("model_version").isNull(), "no_version")
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_is_object")


def valid_requests(release_files: DataFrame) -> DataFrame:
    """Well-formed requests only: path, committed_at, model_name, model_version."""
    return parse_release_requests(release_files).where("valid").select(
        "path", "committed_at", "model_name", "model_version"
    )


def _version_keys(model_versions: DataFrame) -> DataFrame:
    return model_versions.select(
        F.col("name").alias("model_name"),
        F.col("version").alias("model_version"),
        "current_stage",
    )


def release_request_intake(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Every release file, typed, flagged, and looked up in the registry."""
    parsed = parse_release_requests(release_files)
    joined = parsed.join(_version_keys(model_versions), ["model_name", "model_version"], "left")
    return joined.select(
        "path", "committed_at", "model_name", "model_version", "valid", "reason",
        (F.col("valid") & F.col("current_stage").isNotNull()).alias("known"),
        F.when(F.col("valid"), F.col("current_stage")).alias("current_stage"),
    )


def gate_requests(requests: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Typed requests (path, model_name, model_version) judged on their own against the registry."""
    reqs = requests.join(_version_keys(model_versions), ["model_name", "model_version"], "left")
    stage = F.col("current_stage")
    eligible = F.coalesce(stage.isin(*ELIGIBLE_FOR_VALIDATION), F.lit(False))
    reason = (
        F.when(eligible, F.lit(None).cast("string"))
        .when(stage.isNull(), "unknown_version")
        .when(stage == STAGE_PRODUCTION, "in_production")
        .when(stage == STAGE_ARCHIVED, "archived")
        .otherwise("bad_stage")
    )
    return reqs.select("path", "model_name", "model_version", "current_stage",
                       eligible.alias("eligible"), reason.alias("reason"))


def stage_gate(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Each well-formed request judged on its own: only None or Staging versions may be validated."""
    return gate_requests(valid_requests(release_files), model_versions)


def transition_requests(requests: DataFrame, model_versions: DataFrame, to_stage: str = STAGE_STAGING) -> DataFrame:
    """The whole registry after moving every eligible requested version to ``to_stage``.

    Columns: every registry column, plus previous_stage and changed.
    """
    targets = (
        gate_requests(requests, model_versions)
        .where("eligible")
        .select(F.col("model_name").alias("name"), F.col("model_version").alias("version"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = model_versions.join(targets, ["name", "version"], "left")
    new_stage = F.when(F.col("_hit"), F.lit(to_stage)).otherwise(F.col("current_stage"))
    return (
        joined.withColumn("previous_stage", F.col("current_stage"))
        .withColumn("current_stage", new_stage)
        .withColumn("changed", F.col("current_stage") != F.col("previous_stage"))
        .drop("_hit")
    )


def transition_stage(release_files: DataFrame, model_versions: DataFrame, to_stage: str = STAGE_STAGING) -> DataFrame:
    """The whole registry after moving every eligible version named by a release file to ``to_stage``."""
    return transition_requests(valid_requests(release_files), model_versions, to_stage)


def latest_version_by_stage(model_versions: DataFrame) -> DataFrame:
    """Per (name, stage): the greatest version as an integer, and how many versions are in it."""
    return model_versions.groupBy("name", F.col("current_stage").alias("stage")).agg(
        F.max("version").alias("version"), F.count(F.lit(1)).alias("n_versions")
    )


class NoProductionVersion(LookupError):
    """Raised when a model has no version in Production."""


def serving_version(model_versions: DataFrame, model_name: str):
    """The registry row a Production lookup serves for one model: its greatest Production version.

    Resolved once, so the location and the version stamped on predictions
    come from the same row.  Raises ``NoProductionVersion`` naming the model.
    """
    rows = (
        model_versions.where(
            (F.col("name") == model_name) & (F.col("current_stage") == STAGE_PRODUCTION)
        )
        .orderBy(F.col("version").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise NoProductionVersion(f"model {model_name!r} has no version in stage Production")
    return rows[0]


def production_conflicts(model_versions: DataFrame) -> DataFrame:
    """Models with two or more Production versions, and the one a lookup serves."""
    prod = model_versions.where(F.col("current_stage") == STAGE_PRODUCTION)
    return (
        prod.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_production"),
            F.sort_array(F.collect_list("version")).alias("versions"),
            F.max("version").alias("serving_version"),
        )
        .where(F.col("n_production") >= 2)
    )


def registry_summary(model_versions: DataFrame) -> DataFrame:
    """Per model: version counts by stage, latest and serving version, ready count, last update."""
    stage = F.col("current_stage")

    def n_in(s: str) -> Column:
        return F.count(F.when(stage == s, 1))

    return model_versions.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max("version").alias("latest_version"),
        n_in(STAGE_NONE).alias("n_none"),
        n_in(STAGE_STAGING).alias("n_staging"),
        n_in(STAGE_PRODUCTION).alias("n_production"),
        n_in(STAGE_ARCHIVED).alias("n_archived"),
        F.max(F.when(stage == STAGE_PRODUCTION, F.col("version"))).alias("serving_version"),
        F.count(F.when(F.col("status") == "READY", 1)).alias("n_ready"),
        F.max("last_updated_time").alias("last_updated"),
    )


def latest_request_per_model(requests: DataFrame) -> DataFrame:
    """Per model name, the typed request committed last (ties: greatest path)."""
    return (
        requests.groupBy("model_name")
        .agg(F.max(F.struct("committed_at", "path", "model_version")).alias("r"))
        .select("model_name", F.col("r.model_version").alias("requested_version"), F.col("r.path").alias("path"))
    )


def plan_requests(requests: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Per model with a typed request: the requested version, the Production version before, the action and what gets archived."""
    reqs = latest_request_per_model(requests)
    prod = (
        model_versions.where(F.col("current_stage") == STAGE_PRODUCTION)
        .groupBy(F.col("name").alias("model_name"))
        .agg(F.max("version").alias("previous_production"))
    )
    requested = _version_keys(model_versions).withColumnRenamed("model_version", "requested_version")
    joined = reqs.join(requested, ["model_name", "requested_version"], "left").join(prod, "model_name", "left")
    action = (
        F.when(F.col("current_stage").isNull(), "unknown_version")
        .when(F.col("current_stage") == STAGE_PRODUCTION, "already_production")
        .otherwise("promoted")
    )
    return joined.select(
        "model_name", "requested_version", "previous_production", action.alias("action"),
        F.when(action == "promoted", F.col("previous_production")).alias("archived_version"),
    )


def promotion_plan(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """The promotion plan for the latest well-formed release file of each model."""
    return plan_requests(valid_requests(release_files), model_versions)


def promote_to_production(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """The promotion plan as a report: promote, no-op or reject per model."""
    return promotion_plan(release_files, model_versions)


def apply_plan(plan: DataFrame, model_versions: DataFrame) -> DataFrame:
    """The whole registry after a promotion plan: promoted versions to Production, the previous one Archived."""
    plan = plan.where(F.col("action") == "promoted")
    moves = plan.select(
        F.col("model_name").alias("name"), F.col("requested_version").alias("version"),
        F.lit(STAGE_PRODUCTION).alias("_to"),
    ).unionByName(
        plan.where(F.col("archived_version").isNotNull()).select(
            F.col("model_name").alias("name"), F.col("archived_version").alias("version"),
            F.lit(STAGE_ARCHIVED).alias("_to"),
        )
    )
    joined = model_versions.join(moves, ["name", "version"], "left")
    return (
        joined.withColumn("_before", F.col("current_stage"))
        .withColumn("current_stage", F.coalesce(F.col("_to"), F.col("current_stage")))
        .withColumn("changed", F.col("current_stage") != F.col("_before"))
        .drop("_to", "_before")
    )


def apply_promotions(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """The whole registry after applying each model's latest release request.

    The requested version becomes Production and the model's previous
    greatest Production version becomes Archived; everything else keeps its
    stage.  Applying the same requests to the result changes nothing.
    """
    return apply_plan(promotion_plan(release_files, model_versions), model_versions)


def typed_request(spark, model_name: str, version: int, path: str = "request", committed_at=None) -> DataFrame:
    """One typed request (path, committed_at, model_name, model_version), as a release step issues it."""
    when = committed_at or dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame(
        [(path, when, model_name, int(version))],
        "path string, committed_at timestamp, model_name string, model_version int",
    )


def dangling_versions(model_versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions whose run is unrecorded, missing or deleted."""
    run_state = runs.select(F.col("run_uuid").alias("run_id"), F.col("lifecycle_stage").alias("_run_stage"))
    joined = model_versions.join(run_state, "run_id", "left")
    problem = (
        F.when(F.col("run_id").isNull(), "no_run_id")
        .when(F.col("_run_stage").isNull(), "missing_run")
        .when(F.col("_run_stage") == "deleted", "deleted_run")
    )
    return joined.select("name", "version", "run_id", "current_stage", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def model_lineage(
    model_versions: DataFrame, runs: DataFrame, run_tags: DataFrame,
    run_metrics: DataFrame, experiments: DataFrame,
) -> DataFrame:
    """Every version traced to its run, the run's search and experiment, and its recorded mse."""
    linked = tracking.linked_runs(runs, run_tags)
    found = linked.select(
        F.col("run_uuid").alias("run_id"), "experiment_id", "parent_run_id", F.lit(True).alias("run_found")
    )
    searches = linked.select(F.col("run_uuid").alias("parent_run_id"), F.col("run_name").alias("search_name"))
    mse = tracking.metric_columns(run_metrics, ["mse"]).withColumnRenamed("run_uuid", "run_id")
    exps = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    joined = (
        model_versions.join(found, "run_id", "left")
        .join(searches, "parent_run_id", "left")
        .join(exps, "experiment_id", "left")
        .join(mse, "run_id", "left")
    )
    found_flag = F.coalesce(F.col("run_found"), F.lit(False))
    return joined.select(
        "name", "version", "current_stage", "run_id", found_flag.alias("run_found"),
        "parent_run_id", "search_name", "experiment_name",
        F.when(found_flag, F.col("mse")).alias("mse"),
    )


def registration_audit(model_versions: DataFrame, runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """For every version that came from a trial: how the trial ranks in its search by mse, and the best trial.

    Trials naming the same parent form one search, whether or not that run exists.
    Null and NaN mse rank last; ties go to the latest start, then the run id.
    """
    trials = tracking.children_with_metric(runs, run_tags, run_metrics, ["mse"]).where(F.col("parent_run_id").isNotNull())
    trials = trials.select("parent_run_id", "run_uuid", "start_time", "mse")
    # Only searches that a version came from are ranked.
    registered = model_versions.select(F.col("run_id").alias("run_uuid")).distinct()
    searches = trials.join(registered, "run_uuid", "left_semi").select("parent_run_id").distinct()
    trials = trials.join(searches, "parent_run_id", "left_semi")
    bad = F.col("mse").isNull() | F.isnan("mse")
    order = [bad.asc(), F.when(~bad, F.col("mse")).asc(), F.col("start_time").desc(), F.col("run_uuid").asc()]
    ranked = ordered_scan(trials, "parent_run_id", order, number_as="trial_rank")
    sizes = ranked.groupBy("parent_run_id").agg(F.count(F.lit(1)).alias("n_trials"))
    best = ranked.where(F.col("trial_rank") == 1).select("parent_run_id", F.col("run_uuid").alias("best_run_id"), F.col("mse").alias("best_mse"))
    found = ranked.join(sizes, "parent_run_id").join(best, "parent_run_id").withColumnRenamed("run_uuid", "run_id")
    return model_versions.join(found, "run_id").select(
        "name", "version", "current_stage", "run_id", "parent_run_id", "mse", "n_trials", "trial_rank",
        "best_run_id", "best_mse", (F.col("trial_rank") == 1).alias("was_best"),
    )


def version_leaderboard(model_versions: DataFrame, runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Each model's versions ranked by the mse of the active run they came from.

    Null and NaN mse rank last (tied, then by version descending).  Ranks
    come from a distributed prefix scan, so a model with a huge number of
    versions is still spread over many tasks.
    """
    active = tracking.active_runs(runs).select(F.col("run_uuid").alias("run_id"))
    mse = tracking.metric_columns(run_metrics, ["mse"]).withColumnRenamed("run_uuid", "run_id")
    run_mse = active.join(mse, "run_id", "inner")
    joined = model_versions.join(run_mse, "run_id", "left").select("name", "version", "current_stage", "mse")
    bad = F.col("mse").isNull() | F.isnan("mse")
    ranked = ordered_scan(
        joined, "name", [bad.asc(), F.when(~bad, F.col("mse")).asc(), F.col("version").desc()], number_as="rank"
    )
    return ranked.select("name", "version", "current_stage", "mse", "rank")


def release_audit(release_files: DataFrame, model_versions: DataFrame) -> DataFrame:
    """One row per release file: what intake, the stage gate and promotion each make of it.

    Columns: path, committed_at, model_name, model_version, valid, reason,
    current_stage (when the version is known), eligible (for validation),
    latest (the model's request promotion would apply) and promotion
    ('superseded' for an earlier request of the same model, else the
    promotion action; null when the file is malformed).
    """
    intake = release_request_intake(release_files, model_versions)
    plan = promotion_plan(release_files, model_versions).select(
        "model_name", F.col("requested_version").alias("_req"), "action"
    )
    latest = latest_request_per_model(valid_requests(release_files)).select(
        F.col("path"), F.lit(True).alias("latest")
    )
    joined = intake.join(latest, "path", "left").join(plan, "model_name", "left")
    is_latest = F.coalesce(F.col("latest"), F.lit(False))
    return joined.select(
        "path", "committed_at", "model_name", "model_version", "valid", "reason", "current_stage",
        (F.col("valid") & F.coalesce(F.col("current_stage").isin(*ELIGIBLE_FOR_VALIDATION), F.lit(False))).alias("eligible"),
        is_latest.alias("latest"),
        F.when(~F.col("valid"), F.lit(None).cast("string"))
        .when(is_latest, F.col("action"))
        .otherwise("superseded").alias("promotion"),
    )


class NoMatchingRun(LookupError):
    """Raised when no parent or child run matches a registration request."""


class AmbiguousExperiment(ValueError):
    """Raised when an experiment name stands for more than one active experiment."""


def active_experiment(experiments: DataFrame, name: str) -> int:
    """The id of the one active experiment of that name."""
    named = experiments.where((F.col("name") == name) & (F.col("lifecycle_stage") == "active"))
    ids = [r[0] for r in named.select("experiment_id").distinct().collect()]
    if len(ids) > 1:
        raise AmbiguousExperiment(f"{len(ids)} active experiments are named {name!r}")
    if not ids:
        raise NoMatchingRun(f"no active experiment named {name!r}")
    return ids[0]


def searches_named(runs: DataFrame, run_tags: DataFrame, experiment_id: int, search_name: str) -> DataFrame:
    """The active parent runs of that name in an experiment; the tag scans filter on key and value."""
    active = tracking.active_runs(runs).select("run_uuid", "start_time", "experiment_id")
    with_parent = run_tags.where(F.col("key") == TAG_PARENT_RUN).select("run_uuid")
    return (
        active.where(F.col("experiment_id") == experiment_id)
        .join(tracking.runs_tagged(run_tags, TAG_RUN_NAME, search_name), "run_uuid", "left_semi")
        .join(with_parent, "run_uuid", "left_anti")
    )


def register_best_model(
    experiments: DataFrame, runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame,
    model_versions: DataFrame, experiment_name: str, search_name: str, model_name: str,
    metric: str = "mse", direction: str = "ASC", artifact_name: str = "model",
) -> DataFrame:
    """The new registry row for the best child of the named search: next version, stage None.

    Among parents named ``search_name`` in the experiment, the first by
    ``loss`` ascending; among its children, the first by ``metric``.
    Raises ``NoMatchingRun`` when there is no such parent or child, and
    ``AmbiguousExperiment`` when several active experiments share the name.
    """
    experiment_id = active_experiment(experiments, experiment_name)
    # Metrics are reduced for the few candidate runs only.
    parents = searches_named(runs, run_tags, experiment_id, search_name)
    active = tracking.active_runs(runs).select("run_uuid", "start_time", "experiment_id")
    parent = tracking.best_of(parents, run_metrics, "loss", "ASC")
    if not parent or parent[0][0] is None:
        raise NoMatchingRun(f"no parent run named {search_name!r} in experiment {experiment_name!r}")
    parent_id = parent[0][0]
    children = active.join(tracking.runs_tagged(run_tags, TAG_PARENT_RUN, parent_id), "run_uuid", "left_semi")
    child = tracking.best_of(children, run_metrics, metric, direction)
    if not child or child[0][0] is None:
        raise NoMatchingRun(f"search {search_name!r} in experiment {experiment_name!r} has no child runs")
    child_id = child[0][0]
    latest = model_versions.where(F.col("name") == model_name).agg(F.max("version").alias("v")).collect()[0][0]
    spark = model_versions.sparkSession
    return spark.createDataFrame(
        [(model_name, (latest or 0) + 1, STAGE_NONE, f"runs:/{child_id}/{artifact_name}", child_id, parent_id)],
        "name string, version int, current_stage string, source string, run_id string, parent_run_id string",
    )
