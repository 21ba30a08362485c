"""Ready-made reports over a data folder: each takes (spark, folder) and returns a DataFrame.

These bind the operators to the named tables of a data folder (see
``vintner.sources.lake``) with the lifecycle's default parameters, so a
report can be run, scheduled or compared without further wiring.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintner.operators import evaluation, features, history, landing, monitoring, registry, samples, tracking
from vintner.sources.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "/Shared/quality/wine-grade/experiments/v1"
DEFAULT_MODEL = "Wine-Grade-RF-000001"


# --- landed files --------------------------------------------------------------------------

def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_quarantine(Lake(spark, folder).lab_csv_lines)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_header_check(Lake(spark, folder).lab_csv_lines)


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return features.normalize_column_names(landing.parsed_rows(Lake(spark, folder).lab_csv_lines))


# --- labelled samples ----------------------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    from vintner.sources.tables import scan_table as scan
    return scan(spark, Lake(spark, folder).path("lab_samples"))


def derive_sum_feature(spark: SparkSession, folder: str) -> DataFrame:
    return features.derive_sum_feature(Lake(spark, folder).lab_samples)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_feature_table(Lake(spark, folder).lab_samples)


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_profile(Lake(spark, folder).lab_samples)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The usable labelled samples as feature arrays; logs how many others were set aside."""
    assembled = features.assemble_features(Lake(spark, folder).lab_samples)
    log.warning("assemble_features: %d labelled samples set aside for a missing or unreadable value", assembled.rejected_count())
    return assembled.rows


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return samples.holdout_split(Lake(spark, folder).lab_samples)


def duplicate_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples.duplicate_samples(Lake(spark, folder).lab_samples)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.grade_by_alcohol(Lake(spark, folder).lab_samples)


def metric_mse(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_summary(_pairs(spark, folder)).select("n", "mse")


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_summary(_pairs(spark, folder)).select("n", "mae")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_summary(_pairs(spark, folder)).select("n", "r2")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_by_side(_pairs(spark, folder))


def error_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_by_grade(_pairs(spark, folder))


# --- scoring intake ------------------------------------------------------------------------

def unscorable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features.unscorable_rows(Lake(spark, folder).scoring_batches)


def latest_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    return samples.latest_scoring_rows(Lake(spark, folder).scoring_batches)


def lot_intake_summary(spark: SparkSession, folder: str) -> DataFrame:
    return samples.lot_intake_summary(Lake(spark, folder).scoring_batches)


# --- tracking store ------------------------------------------------------------------------

def latest_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.latest_run_metrics(Lake(spark, folder).run_metrics)


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    return tracking.metric_history(Lake(spark, folder).run_metrics)


def run_log_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.run_log_snapshot(t.runs, t.run_tags, t.run_metrics, t.run_params)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.registry_history(Lake(spark, folder).registry_states)


def registration_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.registration_audit(t.model_versions, t.runs, t.run_tags, t.run_metrics)


def latest_search_name(spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT) -> str | None:
    """The name of the most recently started named parent run in an active experiment."""
    t = Lake(spark, folder)
    exp = t.experiments.where((F.col("name") == experiment_name) & (F.col("lifecycle_stage") == "active"))
    parents = (
        tracking.linked_runs(t.runs, t.run_tags)
        .join(exp.select("experiment_id"), "experiment_id", "left_semi")
        .where(~F.col("is_child") & F.col("run_name").isNotNull())
    )
    row = parents.orderBy(F.col("start_time").desc(), F.col("run_uuid")).select("run_name").limit(1).collect()
    return row[0][0] if row else None


def latest_search_to_register(spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT) -> str | None:
    """The name of the most recent search whose best parent run, by loss, has trials to choose from.

    A search that broke off at once has a parent run and no trials.
    """
    t = Lake(spark, folder)
    exp = t.experiments.where((F.col("name") == experiment_name) & (F.col("lifecycle_stage") == "active"))
    runs = t.runs.join(exp.select("experiment_id"), "experiment_id", "left_semi")
    trials = tracking.linked_runs(t.runs, t.run_tags).where("is_child").select(F.col("parent_run_id").alias("run_uuid"))
    names = tracking.best_parent_run(runs, t.run_tags, t.run_metrics).join(trials, "run_uuid", "left_semi").select("run_name")
    parents = tracking.linked_runs(runs, t.run_tags).where(~F.col("is_child")).join(names, "run_name", "left_semi")
    row = parents.orderBy(F.col("start_time").desc(), F.col("run_uuid")).select("run_name").limit(1).collect()
    return row[0][0] if row else None


def filter_runs(spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT, run_name: str | None = None) -> DataFrame:
    t = Lake(spark, folder)
    name = run_name if run_name is not None else latest_search_name(spark, folder, experiment_name)
    return tracking.filter_runs(t.experiments, t.runs, t.run_tags, experiment_name, name)


def best_parent_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.best_parent_run(t.runs, t.run_tags, t.run_metrics)


def best_child_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.best_child_run(t.runs, t.run_tags, t.run_metrics)


def trial_results(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.trial_results(t.runs, t.run_tags, t.run_metrics, t.run_params)


def top_trials_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.top_trials_per_experiment(t.runs, t.run_tags, t.run_metrics, t.run_params)


def parent_loss_from_children(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.parent_loss_from_children(t.runs, t.run_tags, t.run_metrics)


def search_progress(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.search_progress(t.runs, t.run_tags, t.run_metrics)


def failed_trials(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.failed_trials(t.runs, t.run_tags, t.run_metrics)


def orphan_child_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.orphan_child_runs(t.runs, t.run_tags)


def duplicate_parent_names(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.duplicate_parent_names(t.runs, t.run_tags)


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.experiment_summary(t.experiments, t.runs, t.run_tags, t.run_metrics)


# --- registry and release requests ---------------------------------------------------------

def latest_version_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return registry.latest_version_by_stage(Lake(spark, folder).model_versions)


def production_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return registry.production_conflicts(Lake(spark, folder).model_versions)


def registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registry_summary(Lake(spark, folder).model_versions)


def release_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.release_request_intake(t.release_files, t.model_versions)


def stage_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.stage_gate(t.release_files, t.model_versions)


def transition_stage(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.transition_stage(t.release_files, t.model_versions).select(
        "name", "version", "previous_stage", "current_stage", "changed"
    )


def promote_to_production(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.promote_to_production(t.release_files, t.model_versions)


def release_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.release_audit(t.release_files, t.model_versions)


def dangling_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.dangling_versions(t.model_versions, t.runs)


def model_lineage(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.model_lineage(t.model_versions, t.runs, t.run_tags, t.run_metrics, t.experiments)


def version_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return registry.version_leaderboard(t.model_versions, t.runs, t.run_metrics)


def register_best_model(
    spark: SparkSession, folder: str, experiment_name: str = DEFAULT_EXPERIMENT,
    search_name: str | None = None, model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    t = Lake(spark, folder)
    name = search_name if search_name is not None else latest_search_name(spark, folder, experiment_name)
    return registry.register_best_model(
        t.experiments, t.runs, t.run_tags, t.run_metrics, t.model_versions,
        experiment_name, name, model_name,
    )


# --- monitoring -----------------------------------------------------------------------------

def feature_drift_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return monitoring.feature_drift_by_lot(t.scoring_batches, t.lab_samples)


def settings_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = Lake(spark, folder)
    return tracking.settings_effect(t.runs, t.run_tags, t.run_metrics, t.run_params)
