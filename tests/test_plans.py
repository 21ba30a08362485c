"""The physical plans keep the properties the library relies on at scale."""

import contextlib
import io

from vintner.operators import scoring, training
from vintner.plans import catalog


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_metric_filters_reach_the_scan(spark, data_root):
    plan = plan_of(catalog.best_child_run(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(key,mse)" in plan
    assert "EqualTo(lifecycle_stage,active)" in plan


def test_top_trials_limits_each_experiment_before_the_shuffle(spark, data_root):
    plan = plan_of(catalog.top_trials_per_experiment(spark, f"{data_root}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit below the exchange, a final one above


def test_grouped_reductions_aggregate_partially_before_shuffling(spark, data_root):
    plan = plan_of(catalog.latest_run_metrics(spark, f"{data_root}/sf0.01"))
    exchange = plan.index("Exchange")
    assert "Aggregate" in plan[exchange:]  # the partial aggregate sits below the exchange


def test_registry_history_shuffles_the_states_once(spark, data_root):
    plan = plan_of(catalog.registry_history(spark, f"{data_root}/sf0.01"))
    shuffled = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert sum("version" in line for line in shuffled) == 1  # for the windows; repeated rows go without another one
    assert not any("current_stage" in line for line in shuffled)


def test_scoring_adds_no_shuffle_for_large_inputs(spark, data_root, tmp_dir):
    samples = spark.read.parquet(f"{data_root}/sf0.01/lab_samples.parquet")
    split = training.training_split(samples, partitions=2)
    try:
        model = training.fit_random_forest(split.train, 3, 5, 3)
    finally:
        split.unpersist()
    # Stored as many files, as a large table is, so the scan already has enough partitions.
    batches = spark.read.parquet(f"{data_root}/sf0.01/scoring_batches.parquet")
    batches.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(f"{tmp_dir}/batches")
    plan = plan_of(scoring.score_table(spark.read.parquet(f"{tmp_dir}/batches"), model))
    assert "Exchange" not in plan
