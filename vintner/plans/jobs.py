"""End-to-end jobs of the model lifecycle.

* ``feature_job``: landed lab exports to the feature table.
* ``training_job``: seeded forest search on the labelled samples, every
  trial recorded as a run, the best registered as the model's next version.
* ``validation_job`` / ``validate_candidates``: gate release requests on
  stage, score the labelled table, report MSE, move eligible versions to
  Staging.
* ``promotion_job``: apply each model's latest release request.
* ``inference_job``: score a table with the latest Production version.

Jobs take their inputs as DataFrames and their outputs as locations.  A
``Workspace`` is a folder (normally under the cluster's shared checkpoint
folder) holding model artifacts, recorded runs and registry states.  A
registry change never rewrites the state it read: each new state goes to
a new location, so the previous one stays readable.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.functions import metrics as M
from vintner.operators import distributions, halving, landing, leaves, monitoring, registry, scoring, tracking, training
from vintner.operators.features import build_feature_table, usable_samples
from vintner.schema import STAGE_NONE, STAGE_STAGING, TAG_PARENT_RUN
from vintner.session import new_work_dir
from vintner.sources.tables import append_table, overwrite_table, scan_csv
from vintner.sources.tracking_store import Run, TrackingStore

REGISTRY_COLUMNS = [
    "name", "version", "creation_time", "last_updated_time", "current_stage",
    "source", "run_id", "status", "description",
]


@dataclass
class Workspace:
    """Locations of one lifecycle's artifacts, runs and registry states."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str = "lifecycle") -> "Workspace":
        return cls(new_work_dir(spark, purpose))

    @property
    def artifacts(self) -> str:
        return f"{self.root}/artifacts"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    def new_registry_location(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/registry/state-{stamp}-{uuid.uuid4().hex[:8]}"


def write_registry_state(state: DataFrame, workspace: Workspace) -> str:
    """Writes a new registry state to a new location and returns that location."""
    path = workspace.new_registry_location()
    overwrite_table(state, path)
    return path


# --- features -------------------------------------------------------------------------------

def feature_job(lines: DataFrame, table_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Landed export lines to the feature table at ``table_path``, replacing its contents.

    Lines with a wrong field count go to ``quarantine_path`` when given.
    Refuses to overwrite a table the job itself reads.  Lines are classified once for
    both tables.  Returns the feature table as stored.
    """
    classified = landing.classified_lines(lines)
    if quarantine_path:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_table(landing.features_of(classified), table_path)
        if quarantine_path:
            overwrite_table(landing.quarantined(classified), quarantine_path)
    finally:
        classified.unpersist()
    return lines.sparkSession.read.parquet(table_path)


def csv_feature_job(spark: SparkSession, input_path: str, output_path: str, sep: str = ";") -> DataFrame:
    """One delimited export with a header (every column read as text) to the feature table.

    For a single file or files sharing one header; landed exports whose
    headers vary go through ``feature_job`` instead, which maps cells by
    each file's own header.
    """
    overwrite_table(build_feature_table(scan_csv(spark, input_path, sep=sep)), output_path)
    return spark.read.parquet(output_path)


# --- training -------------------------------------------------------------------------------

def experiment_id_for(name: str) -> int:
    """A stable positive id for an experiment name."""
    return int(hashlib.md5(name.encode("utf-8")).hexdigest()[:15], 16)


@dataclass
class TrainingOutcome:
    trials: DataFrame
    version: int
    run_name: str
    search_id: str
    registry_path: str
    best_run_id: str


def training_job(
    spark: SparkSession,
    samples: DataFrame,
    model_versions: DataFrame,
    model_name: str,
    experiment_name: str,
    workspace: Workspace,
    now: dt.datetime | None = None,
    n_trials: int = training.DEFAULT_TRIALS,
    parallelism: int = training.DEFAULT_PARALLELISM,
    seed: int = training.DEFAULT_SEED,
    partitions: int | None = None,
) -> TrainingOutcome:
    """Search forest settings, record every trial, register the lowest-mse trial as the next version.

    The parent run is named after the start minute (``yyyyMMdd-HHmm``).
    Returns the trial rows (with is_best and the new version), the new
    registry state's location and the registered run.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    run_name = now.strftime("%Y%m%d-%H%M")
    search_id = uuid.uuid4().hex
    settings = [r.asDict() for r in training.draw_settings(spark, n_trials, seed).collect()]
    split = training.training_split(samples, seed=seed, partitions=partitions)
    try:
        result = training.hyperparameter_search(
            split, settings, search_id, artifact_root=workspace.artifacts, parallelism=parallelism, seed=seed
        )
    finally:
        split.unpersist()
    trials = result.to_df(spark)
    exp_id = experiment_id_for(experiment_name)
    append_table(training.record_runs(trials, exp_id, run_name, search_id), workspace.runs)

    best = training.best_trial(result.trials)
    best_run = training.child_run_id(search_id, best["trial_index"])
    latest = model_versions.where(F.col("name") == model_name).agg(F.max("version")).collect()[0][0]
    version = (latest or 0) + 1
    new_row = spark.createDataFrame(
        [(model_name, version, now, now, STAGE_NONE, f"runs:/{best_run}/model", best_run, "READY", None)],
        "name string, version int, creation_time timestamp, last_updated_time timestamp, "
        "current_stage string, source string, run_id string, status string, description string",
    )
    state = model_versions.select(*REGISTRY_COLUMNS).unionByName(new_row)
    registry_path = write_registry_state(state, workspace)
    out = trials.withColumn("is_best", F.col("trial_index") == F.lit(best["trial_index"])).withColumn(
        "version", F.lit(version).cast("int")
    ).drop("status")
    return TrainingOutcome(out, version, run_name, search_id, registry_path, best_run)


def halving_search_job(samples: DataFrame, model_path: str, n_trials: int = training.DEFAULT_TRIALS) -> DataFrame:
    """Searches settings by successive halving and saves the model kept to the end at ``model_path``; one row per round and trial."""
    spark = samples.sparkSession
    settings = [r.asDict() for r in training.draw_settings(spark, n_trials).collect()]
    split = training.training_split(samples)
    try:
        found = halving.halving_search(split, settings)
    finally:
        split.unpersist()
    found.winner.write().save(model_path)
    return found.to_df(spark)


class SearchNameTaken(ValueError):
    """Raised when an experiment already has a search of the name a new one asks for."""


def search_registration_job(
    samples: DataFrame, experiments: DataFrame, store: TrackingStore, model_versions: DataFrame,
    experiment_name: str, search_name: str, model_name: str, workspace: Workspace,
    metric: str = "mse", direction: str = "ASC", artifact_name: str = "model",
    n_trials: int = training.DEFAULT_TRIALS, seed: int = training.DEFAULT_SEED, user: str = "vintner",
) -> tuple[DataFrame, str]:
    """Searches forest settings, records the search in the tracking store, and registers the winner found there.

    The parent run carries the name and the least mse as ``loss``; every trial is a child
    with its settings, its metrics (none if it failed) and its model.  The winner is then
    looked up in the stored tables by experiment, search name and metric, and becomes the model's
    next version.  Returns the trials as read back from the store, the winner with
    its version and source, and the location of the new registry state.
    """
    spark = samples.sparkSession
    experiment_id = registry.active_experiment(experiments, experiment_name)
    if not registry.searches_named(store.runs, store.run_tags, experiment_id, search_name).isEmpty():
        raise SearchNameTaken(f"experiment {experiment_name!r} already has a search named {search_name!r}")
    started, search_id = dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex
    settings = [r.asDict() for r in training.draw_settings(spark, n_trials, seed).collect()]
    split = training.training_split(samples, seed=seed)
    try:
        found = training.hyperparameter_search(split, settings, search_id, workspace.artifacts, seed=seed, artifact_name=artifact_name)
    finally:
        split.unpersist()
    ended = dt.datetime.now(dt.timezone.utc)

    def run(run_id: str, status: str, **more) -> Run:
        return Run(run_id, experiment_id, status, started, ended, f"{workspace.artifacts}/{run_id}", **more)

    loss = training.best_trial(found.trials)["mse"]
    store.add([run(search_id, "FINISHED", name=search_name, metrics={"loss": loss}), *[
        run(
            training.child_run_id(search_id, t["trial_index"]), "FINISHED" if t["status"] == "ok" else "FAILED", parent_run_id=search_id,
            params={"n_estimators": t["num_trees"], "min_samples_leaf": t["min_leaf_size"], "max_depth": t["max_depth"]},
            metrics={m: t[m] for m in ("mse", "mae", "r2") if t[m] is not None},
        ) for t in found.trials
    ]], user)
    version, location = register_best_model(
        experiments, store.runs, store.run_tags, store.run_metrics, model_versions,
        experiment_name, search_name, model_name, workspace, metric=metric, direction=direction, artifact_name=artifact_name,
    )
    won = version.collect()[0]
    ids = [r[0] for r in tracking.runs_tagged(store.run_tags, TAG_PARENT_RUN, won.parent_run_id).collect()]
    of_search = F.col("run_uuid").isin(ids)
    trials = tracking.trial_results(*[t.where(of_search) for t in (store.runs, store.run_tags, store.run_metrics, store.run_params)])
    is_won = F.col("run_uuid") == won.run_id
    return trials.select(
        F.col("run_uuid").alias("run_id"), "parent_run_id", "experiment_id", "num_trees", "min_leaf_size", "max_depth", "mse", "mae", "r2",
        is_won.alias("registered"), F.when(is_won, won.version).cast("int").alias("version"), F.when(is_won, won.source).alias("source"),
    ), location


# --- inference ------------------------------------------------------------------------------

def inference_job(
    table: DataFrame, model_versions: DataFrame, model_name: str,
    artifact_root: str | None, output_path: str,
) -> DataFrame:
    """Scores every row with the latest Production version and replaces the prediction table."""
    scored = scoring.score_table_with_version(table, model_versions, model_name, artifact_root)
    overwrite_table(scored, output_path)
    return table.sparkSession.read.parquet(output_path)


def interval_scoring_job(
    table: DataFrame, samples: DataFrame, model_versions: DataFrame, model_name: str,
    artifact_root: str | None, output_path: str, level: float = 0.9,
) -> tuple[DataFrame, float | None]:
    """Scores every row with the latest Production version and a range around each grade, replacing the prediction table.

    ``samples`` are those the model was trained on.  Also returns the share of their holdout grades that lie within their range.
    """
    row = registry.serving_version(model_versions, model_name)
    model = scoring.load_model(row["source"], artifact_root)
    split = training.training_split(samples)
    try:
        shares = leaves.grade_shares(split.train, model)
        within = leaves.share_within(split, model, shares, level)
    finally:
        split.unpersist()
    scored = leaves.score_with_ranges(table, model, shares, level).withColumn("model_version", F.lit(str(row["version"])))
    return write_table(scored, output_path), within


def explained_scoring_job(table: DataFrame, model_versions: DataFrame, model_name: str, artifact_root: str | None) -> DataFrame:
    """Every row scored with the latest Production version, and how far each feature moved its prediction."""
    row = registry.serving_version(model_versions, model_name)
    place = scoring.artifact_path(row["source"], artifact_root)
    scored = leaves.score_with_reasons(table, scoring.load_model(place), place)
    return scored.withColumn("model_version", F.lit(str(row["version"])))


# --- monitoring -----------------------------------------------------------------------------

def production_monitoring_job(lines: DataFrame, model_versions: DataFrame, model_name: str, artifact_root: str | None) -> DataFrame:
    """The latest Production version's error on every landed export file."""
    row = registry.serving_version(model_versions, model_name)
    errors = monitoring.error_by_file(lines, scoring.load_model(row["source"], artifact_root))
    return errors.withColumn("model_version", F.lit(str(row["version"])))


def distribution_drift_job(batches: DataFrame, samples: DataFrame, summary_path: str) -> DataFrame:
    """Stores a summary of every lot's features and compares lots, and all lots together, with the labelled samples.

    Rows for all lots (null ``lot_code``) come from the stored summaries.  Columns: lot_code, feature, n_values,
    p05, p50, p95 and distance.
    """
    lots = write_table(distributions.summarise(batches, "lot_code"), summary_path)
    both = lots.unionByName(distributions.merge(lots).withColumn("lot_code", F.lit(None).cast("string")))
    baseline = distributions.summarise(build_feature_table(samples))
    return distributions.compare(both, baseline).select("lot_code", "feature", "n_values", "p05", "p50", "p95", "distance")


# --- validation -----------------------------------------------------------------------------

VERSIONS_PER_PASS = 8


def _version_mse(samples: DataFrame, targets: list, artifact_root: str | None) -> DataFrame:
    """mse of each (name, version) in ``targets`` over all usable samples.

    The parsed samples are persisted once.  Versions with the same artifact share
    its error, so each artifact scores the samples once.  Artifacts are taken in groups
    of ``VERSIONS_PER_PASS``: every model of a group scores each row in the same
    projection and one aggregate computes all of the group's errors, so a
    group costs a single pass over the samples and the plan stays small
    however many versions are requested.  Only one row per artifact reaches
    the driver.
    """
    spark = samples.sparkSession
    schema = "model_name string, model_version int, n_scored bigint, mse double"
    if not targets:
        return spark.createDataFrame([], schema)
    places = [scoring.artifact_path(source, artifact_root) for _, _, source in targets]
    distinct = list(dict.fromkeys(places))
    parsed = scoring.usable_numbers(samples).persist(StorageLevel.MEMORY_AND_DISK)
    errors: dict[str, tuple] = {}
    try:
        for start in range(0, len(distinct), VERSIONS_PER_PASS):
            group = distinct[start:start + VERSIONS_PER_PASS]
            scored = parsed
            for i, place in enumerate(group):
                scored = scoring.score_samples_prepared(scored, scoring.load_model(place)).withColumnRenamed("prediction", f"_p{i}")
            found = scored.agg(
                F.count(F.lit(1)).alias("n"),
                *[M.mse("quality", f"_p{i}").alias(f"_m{i}") for i in range(len(group))],
            ).collect()[0]
            errors |= {place: (found["n"], found[f"_m{i}"]) for i, place in enumerate(group)}
    finally:
        parsed.unpersist()
    return spark.createDataFrame([(name, version, *errors[p]) for (name, version, _), p in zip(targets, places, strict=True)], schema)


def validate_requests(
    requests: DataFrame, model_versions: DataFrame, samples: DataFrame, artifact_root: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Typed requests gated on stage; eligible versions scored on all usable samples and moved to Staging.

    Returns (report, new registry state).  The report has path, model_name,
    model_version, stage_before, eligible, reason, mse and stage_after.
    """
    gate = registry.gate_requests(requests, model_versions)
    eligible = (
        gate.where("eligible").select("model_name", "model_version").distinct()
        .join(
            model_versions.select(
                F.col("name").alias("model_name"), F.col("version").alias("model_version"), "source"
            ),
            ["model_name", "model_version"],
        )
        .collect()
    )
    mses = _version_mse(samples, [(r[0], r[1], r[2]) for r in eligible], artifact_root)
    report = gate.join(mses, ["model_name", "model_version"], "left").select(
        "path", "model_name", "model_version",
        F.col("current_stage").alias("stage_before"),
        "eligible",
        F.when(F.col("reason").isin("in_production", "archived"), "bad_stage")
        .otherwise(F.col("reason")).alias("reason"),
        F.when(F.col("eligible"), F.col("mse")).alias("mse"),
        F.when(F.col("eligible"), F.lit(STAGE_STAGING)).otherwise(F.col("current_stage")).alias("stage_after"),
    )
    state = registry.transition_requests(requests, model_versions).select(*REGISTRY_COLUMNS)
    return report, state


def validate_candidates(
    release_files: DataFrame, model_versions: DataFrame, samples: DataFrame,
    artifact_root: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Every well-formed release file validated at once; see ``validate_requests``."""
    return validate_requests(registry.valid_requests(release_files), model_versions, samples, artifact_root)


def validation_job(
    release_files: DataFrame, path: str, model_versions: DataFrame, samples: DataFrame,
    artifact_root: str | None, workspace: Workspace | None = None,
) -> tuple[DataFrame, str | None]:
    """One release file validated: stage gate, mse over all usable samples, move to Staging.

    Returns the one-row report and, when the request was eligible and a
    workspace is given, the location of the new registry state.  The
    scored rows are the training data, so the mse is not a holdout score.
    """
    spark = samples.sparkSession
    one = release_files.where(F.col("path") == path)
    parsed = registry.parse_release_requests(one).collect()
    if not parsed:
        raise LookupError(f"no release file at {path!r}")
    req = parsed[0]
    n_scored = usable_samples(samples).count()
    schema = (
        "path string, model_name string, model_version int, stage_before string, eligible boolean, "
        "reason string, n_scored bigint, mse double, stage_after string"
    )
    if not req["valid"]:
        row = (path, req["model_name"], req["model_version"], None, False, "malformed", n_scored, None, None)
        return spark.createDataFrame([row], schema), None
    report, state = validate_candidates(one, model_versions, samples, artifact_root)
    r = report.collect()[0]
    row = (path, r["model_name"], r["model_version"], r["stage_before"], r["eligible"], r["reason"],
           n_scored, r["mse"], r["stage_after"])
    location = write_registry_state(state, workspace) if (workspace and r["eligible"]) else None
    return spark.createDataFrame([row], schema), location


# --- promotion ------------------------------------------------------------------------------

def promotion_job(release_files: DataFrame, model_versions: DataFrame, workspace: Workspace) -> tuple[DataFrame, str]:
    """Applies each model's latest release request and writes the new registry to a new location.

    Returns the new registry (with ``changed``) as stored, and its location.
    """
    state = registry.apply_promotions(release_files, model_versions)
    path = workspace.new_registry_location()
    overwrite_table(state, path)
    return model_versions.sparkSession.read.parquet(path), path


# --- prediction table upserts ---------------------------------------------------------------

def merge_predictions(
    scored: DataFrame, current_path: str | None, merge_seq: int, workspace: Workspace
) -> str:
    """Merges scored rows into the prediction table and writes the result to a new location.

    ``current_path`` is the table's current location (None for the first
    load).  Returns the new location; the previous state stays readable.
    """
    spark = scored.sparkSession
    current = spark.read.parquet(current_path) if current_path else None
    merged = scoring.upsert_predictions(current, scored, merge_seq)
    path = f"{workspace.root}/predictions/state-{merge_seq:06d}-{uuid.uuid4().hex[:8]}"
    overwrite_table(merged, path)
    return path


# --- registry and table writes --------------------------------------------------------------

def registry_with_new_version(model_versions: DataFrame, new_version: DataFrame, now: dt.datetime) -> DataFrame:
    """The registry with a registered version appended (stage None, status READY)."""
    row = new_version.select(
        "name", "version",
        F.lit(now).cast("timestamp").alias("creation_time"),
        F.lit(now).cast("timestamp").alias("last_updated_time"),
        "current_stage", "source", "run_id",
        F.lit("READY").alias("status"),
        F.lit(None).cast("string").alias("description"),
    )
    return model_versions.select(*REGISTRY_COLUMNS).unionByName(row)


def register_best_model(
    experiments: DataFrame, runs: DataFrame, run_tags: DataFrame, run_metrics: DataFrame,
    model_versions: DataFrame, experiment_name: str, search_name: str, model_name: str,
    workspace: Workspace, now: dt.datetime | None = None,
    metric: str = "mse", direction: str = "ASC", artifact_name: str = "model",
) -> tuple[DataFrame, str]:
    """Registers the named search's best child as the model's next version and writes the new registry.

    The best child is the first by ``metric`` in ``direction``; its artifact ``artifact_name`` becomes the version's source.
    Returns the new version's row and the new registry state's location.
    """
    row = registry.register_best_model(
        experiments, runs, run_tags, run_metrics, model_versions, experiment_name, search_name, model_name,
        metric, direction, artifact_name,
    )
    state = registry_with_new_version(model_versions, row, now or dt.datetime.now(dt.timezone.utc))
    return row, write_registry_state(state, workspace)


def transition_to_staging(release_files: DataFrame, model_versions: DataFrame, workspace: Workspace) -> tuple[DataFrame, str]:
    """Moves eligible requested versions to Staging and writes the new registry to a new location.

    Returns the stored new state (with previous_stage and changed) and its location.
    """
    path = workspace.new_registry_location()
    overwrite_table(registry.transition_stage(release_files, model_versions), path)
    return model_versions.sparkSession.read.parquet(path), path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replaces the table at ``path`` with ``df`` and returns it as stored."""
    overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)
