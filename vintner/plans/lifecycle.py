"""Lifecycle runs over a data folder: each takes (spark, folder) and returns a DataFrame.

Unlike the read-only reports in ``catalog``, these train, save models or
write tables.  Everything they write goes to a new folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``), so no run
overwrites another's output and the input tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.operators import features, registry, repair, tracking, training, unseen
from vintner.plans import jobs
from vintner.plans.catalog import DEFAULT_EXPERIMENT, DEFAULT_MODEL, latest_search_to_register
from vintner.session import new_work_dir
from vintner.sources.lake import Lake
from vintner.sources.tables import OverwriteOfSourceError, overwrite_table as overwrite
from vintner.sources.tracking_store import TrackingStore

# Settings of the single-candidate reports.
DEFAULT_TREES = 20
DEFAULT_MIN_LEAF = 5
DEFAULT_DEPTH = 6


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all samples to a fresh location, then overwrites it with the even-digit refs, twice.

    Also checks that overwriting the location with rows read from it is refused.
    """
    samples = Lake(spark, folder).lab_samples
    target = new_work_dir(spark, "overwrite")
    overwrite(samples, target)
    even = samples.where(F.col("sample_ref").rlike("[02468]$"))
    overwrite(even, target)
    overwrite(even, target)
    try:
        overwrite(spark.read.parquet(target), target)
        raise AssertionError("overwriting a table with rows read from it was not refused")
    except OverwriteOfSourceError:
        pass
    return spark.read.parquet(target)


def feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table built from the landed lab exports."""
    lines = Lake(spark, folder).lab_csv_lines
    work = new_work_dir(spark, "features")
    return jobs.feature_job(lines, f"{work}/features", f"{work}/quarantine")


def _split(spark: SparkSession, folder: str) -> training.Split:
    return training.training_split(Lake(spark, folder).lab_samples)


def fit_random_forest(
    spark: SparkSession, folder: str,
    num_trees: int = DEFAULT_TREES, min_leaf_size: int = DEFAULT_MIN_LEAF, max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Fits one forest on the train side; one row describing the fitted model and its training error."""
    split = _split(spark, folder)
    try:
        model = training.fit_random_forest(split.train, num_trees, min_leaf_size, max_depth)
        m = training.holdout_metrics(model, split.train)
    finally:
        split.unpersist()
    forest = model.stages[-1]
    importances = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(num_trees, min_leaf_size, max_depth, m["n"], forest.getNumTrees, forest.totalNumNodes,
          m["mse"], dict(zip(training.FEATURES, importances)))],
        "num_trees int, min_leaf_size int, max_depth int, n_train bigint, n_fitted_trees int, "
        "n_nodes int, train_mse double, feature_importance map<string,double>",
    )


def evaluate_trial(
    spark: SparkSession, folder: str,
    num_trees: int = DEFAULT_TREES, min_leaf_size: int = DEFAULT_MIN_LEAF, max_depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """One candidate fitted on the train side and scored on the holdout."""
    split = _split(spark, folder)
    try:
        n_train = split.train.count()
        _, m = training.evaluate_trial(split, num_trees, min_leaf_size, max_depth)
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(num_trees, min_leaf_size, max_depth, n_train, m["n_test"], m["mse"], m["mae"], m["r2"], m["loss"], m["status"])],
        "num_trees int, min_leaf_size int, max_depth int, n_train bigint, n_test bigint, "
        "mse double, mae double, r2 double, loss double, status string",
    )


def _search(spark: SparkSession, folder: str, workspace: jobs.Workspace) -> training.SearchResult:
    settings = [r.asDict() for r in training.draw_settings(spark).collect()]
    split = training.training_split(Lake(spark, folder).lab_samples)
    try:
        return training.hyperparameter_search(
            split, settings, search_id=jobs.uuid.uuid4().hex, artifact_root=workspace.artifacts
        )
    finally:
        split.unpersist()


def hyperparameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded ten-trial search; each trial's model saved under its child run."""
    ws = jobs.Workspace.create(spark, "search")
    result = _search(spark, folder, ws)
    trials = result.to_df(spark)
    jobs.append_table(
        training.record_runs(trials, jobs.experiment_id_for(DEFAULT_EXPERIMENT), "search", result.search_id), ws.runs
    )
    return trials


def record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded search recorded as one parent and one child run per trial, appended to a runs table."""
    ws = jobs.Workspace.create(spark, "runs")
    result = _search(spark, folder, ws)
    now = dt.datetime.now(dt.timezone.utc)
    rows = training.record_runs(
        result.to_df(spark), jobs.experiment_id_for(DEFAULT_EXPERIMENT), now.strftime("%Y%m%d-%H%M"), result.search_id
    )
    jobs.append_table(rows, ws.runs)
    return spark.read.parquet(ws.runs)


def training_job(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The full training job: search, record runs, register the best trial as the next version."""
    t = Lake(spark, folder)
    ws = jobs.Workspace.create(spark, "training")
    outcome = jobs.training_job(spark, t.lab_samples, t.model_versions, model_name, DEFAULT_EXPERIMENT, ws)
    return outcome.trials


def search_registration_job(
    spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT, search_name: str | None = None, model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """A search recorded in the tracking store and its winner, found there, registered as the model's next version."""
    t = Lake(spark, folder)
    ws = jobs.Workspace.create(spark, "search-registration")
    name = search_name or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d-%H%M%S-%f")
    store = TrackingStore.create(spark, folder, f"{ws.root}/tracking")
    return jobs.search_registration_job(t.lab_samples, t.experiments, store, t.model_versions, experiment_name, name, model_name, ws)[0]


def halving_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten trials that start with small forests, of which the better half grows on in each round."""
    return jobs.halving_search_job(Lake(spark, folder).lab_samples, f"{new_work_dir(spark, 'halving')}/model")


def grade_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled samples ranked by how far their grade lies from what a model without them predicts."""
    return unseen.grade_audit(Lake(spark, folder).lab_samples)


def landing_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors on each month's exports of models trained on earlier months."""
    return unseen.landing_backtest(Lake(spark, folder).lab_csv_lines)


def measurement_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring rows with their single missing or unreadable measurement estimated from the other ones."""
    t, ws = Lake(spark, folder), jobs.Workspace.create(spark, "repair")
    jobs.write_table(repair.fit_repairs(t.lab_samples, ws.artifacts), f"{ws.root}/errors")
    return repair.repaired(t.scoring_batches, ws.artifacts)


def distribution_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each lot's feature distributions lie from those of the labelled samples."""
    t = Lake(spark, folder)
    return jobs.distribution_drift_job(t.scoring_batches, t.lab_samples, f"{new_work_dir(spark, 'drift')}/summaries")


def promotion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the committed release requests; the new registry goes to a new location."""
    t = Lake(spark, folder)
    state, _ = jobs.promotion_job(t.release_files, t.model_versions, jobs.Workspace.create(spark, "promotion"))
    return state.select("name", "version", "creation_time", "current_stage", "source", "run_id", "status", "changed")


def assemble_rejected_count(spark: SparkSession, folder: str) -> int:
    """How many labelled samples were set aside for a missing or unreadable value."""
    return features.assemble_features(Lake(spark, folder).lab_samples).rejected_count()


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table from the labelled samples, written to a new table location."""
    path = f"{new_work_dir(spark, 'features')}/features"
    return jobs.write_table(features.build_feature_table(Lake(spark, folder).lab_samples), path)


def run_log_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened runs table, written (replacing any previous contents) and read back."""
    t = Lake(spark, folder)
    path = f"{new_work_dir(spark, 'runs')}/runs"
    return jobs.write_table(tracking.run_log_snapshot(t.runs, t.run_tags, t.run_metrics, t.run_params), path)


def transition_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible requested versions moved to Staging; the new registry goes to a new location."""
    t = Lake(spark, folder)
    state, _ = jobs.transition_to_staging(t.release_files, t.model_versions, jobs.Workspace.create(spark, "staging"))
    return state.select("name", "version", "previous_stage", "current_stage", "changed")


def register_best_model(
    spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT,
    search_name: str | None = None, model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """The best child of the named search registered as the model's next version; the registry is rewritten to a new location.

    Without a name, the latest search that has trials is taken.
    """
    t = Lake(spark, folder)
    name = search_name if search_name is not None else latest_search_to_register(spark, folder, experiment_name)
    if name is None:
        raise registry.NoMatchingRun(f"no named search with trials in experiment {experiment_name!r}")
    row, _ = jobs.register_best_model(
        t.experiments, t.runs, t.run_tags, t.run_metrics, t.model_versions,
        experiment_name, name, model_name, jobs.Workspace.create(spark, "register"),
    )
    return row


def release_cycle(spark: SparkSession, folder: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """The whole lifecycle on one data folder, with real artifacts throughout.

    Seeded search on the labelled samples, the best trial registered as the
    model's next version, that version validated (MSE over all usable
    samples) and moved to Staging, promoted to Production (the previous
    Production version archived), and the scoring batches scored with it.
    Every registry state goes to a new location.  Returns the prediction
    table, every row stamped with the new version.
    """
    t = Lake(spark, folder)
    ws = jobs.Workspace.create(spark, "release-cycle")
    trained = jobs.training_job(spark, t.lab_samples, t.model_versions, model_name, DEFAULT_EXPERIMENT, ws)
    registered = spark.read.parquet(trained.registry_path)
    request = registry.typed_request(spark, model_name, trained.version, path=f"release/{trained.run_name}")
    _, staged = jobs.validate_requests(request, registered, t.lab_samples, ws.artifacts)
    staged = spark.read.parquet(jobs.write_registry_state(staged, ws))
    promoted = registry.apply_plan(registry.plan_requests(request, staged), staged).drop("changed")
    promoted = spark.read.parquet(jobs.write_registry_state(promoted, ws))
    return jobs.inference_job(t.scoring_batches, promoted, model_name, ws.artifacts, f"{ws.root}/predictions")
