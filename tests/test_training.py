import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vintner.operators import scoring, training
from vintner.schema import MEASUREMENTS


@pytest.fixture(scope="module")
def samples(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/lab_samples.parquet")


def test_draws_follow_the_seeded_hash(spark):
    got = training.draw_settings(spark, 10, 42).orderBy("trial_index").collect()
    for r in got:
        def u(q):
            return int(hashlib.md5(f"42:{r.trial_index}:{q}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r.num_trees == int(10 + 90 * u("n_estimators"))
        assert r.min_leaf_size == int(1 + 19 * u("min_samples_leaf"))
        assert r.max_depth == int(2 + 8 * u("max_depth"))
        assert 10 <= r.num_trees <= 99 and 1 <= r.min_leaf_size <= 19 and 2 <= r.max_depth <= 9


def test_forest_beats_the_mean_and_stays_in_label_range(spark, samples, tmp_dir):
    split = training.training_split(samples, partitions=4)
    try:
        model, m = training.evaluate_trial(split, 15, 5, 5)
        train_mean = split.train.agg(F.avg("label")).collect()[0][0]
        base = split.test.agg(F.avg((F.col("label") - F.lit(train_mean)) ** 2)).collect()[0][0]
        assert m["mse"] < base
        assert m["mae"] ** 2 <= m["mse"] + 1e-12
        lo, hi = split.train.agg(F.min("label"), F.max("label")).collect()[0]
        pred = model.transform(split.test).agg(F.min("prediction"), F.max("prediction")).collect()[0]
        assert lo <= pred[0] and pred[1] <= hi
        model.write().overwrite().save(f"{tmp_dir}/m")
    finally:
        split.unpersist()
    loaded = scoring.load_model(f"{tmp_dir}/m")
    a = scoring.score_samples(samples, model).orderBy("sample_ref", "prediction").collect()
    b = scoring.score_samples(samples, loaded).orderBy("sample_ref", "prediction").collect()
    assert a == b


def test_scoring_binds_by_name_and_nulls_bad_rows(spark, samples, tmp_dir, data_root):
    split = training.training_split(samples, partitions=4)
    try:
        model = training.fit_random_forest(split.train, 10, 5, 4)
    finally:
        split.unpersist()
    batches = spark.read.parquet(f"{data_root}/sf0.01/scoring_batches.parquet")
    a = scoring.score_table(batches, model)
    b = scoring.score_table(batches.select(*reversed(batches.columns)), model)
    key = ["sample_ref", "received_at", "lot_code", *MEASUREMENTS, "total_acidity"]
    ra = Counter((tuple(r[k] for k in key), r.prediction) for r in a.collect())
    rb = Counter((tuple(r[k] for k in key), r.prediction) for r in b.collect())
    assert ra == rb
    assert a.count() == batches.count()
    n_null = a.where(F.col("prediction").isNull()).count()
    from vintner.operators.features import unscorable_rows
    assert n_null == unscorable_rows(batches).count()


def test_scoring_parses_every_cell_once(spark, samples, data_root):
    split = training.training_split(samples, partitions=2)
    try:
        model = training.fit_random_forest(split.train, 2, 5, 2)
    finally:
        split.unpersist()
    batches = spark.read.parquet(f"{data_root}/sf0.01/scoring_batches.parquet")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = scoring.score_table(batches, model)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.upper().count("RLIKE") == len(MEASUREMENTS)


def test_search_records_failures_without_stopping(spark, samples):
    split = training.training_split(samples, partitions=4)
    try:
        settings = [
            {"trial_index": 0, "num_trees": 5, "min_leaf_size": 5, "max_depth": 3},
            {"trial_index": 1, "num_trees": 5, "min_leaf_size": 5, "max_depth": 99},  # depth beyond MLlib's limit
        ]
        result = training.hyperparameter_search(split, settings, "s", parallelism=2)
    finally:
        split.unpersist()
    status = {t["trial_index"]: t["status"] for t in result.trials}
    assert status == {0: "ok", 1: "failed"}
    assert training.best_trial(result.trials)["trial_index"] == 0
    runs = training.record_runs(result.to_df(spark), 7, "20260101-0000", "s").collect()
    parent = [r for r in runs if r.parent_run_id is None][0]
    assert parent.metrics == {"loss": result.trials[0]["mse"]}
    failed = [r for r in runs if r.status == "FAILED"][0]
    assert failed.metrics == {} and failed.params["max_depth"] == 99.0


def test_trial_r2_follows_mse_and_test_variance(spark, samples):
    split = training.training_split(samples, partitions=2)
    try:
        _, m = training.evaluate_trial(split, 8, 5, 4)
        var = split.test.agg(F.var_pop("label")).collect()[0][0]
    finally:
        split.unpersist()
    assert m["r2"] == pytest.approx(1 - m["mse"] / var, rel=1e-9)


def test_holdout_predictions_cover_usable_test_rows(spark, samples, tmp_dir):
    from vintner.functions.split import is_test_side
    from vintner.operators.features import usable_samples

    split = training.training_split(samples, partitions=2)
    try:
        model = training.fit_random_forest(split.train, 5, 5, 3)
    finally:
        split.unpersist()
    out = scoring.holdout_predictions(samples, model)
    want = usable_samples(samples).where(is_test_side("sample_ref")).count()
    assert out.count() == want
    assert out.where(F.abs(F.col("error") - (F.col("prediction") - F.col("quality"))) > 1e-12).count() == 0


def test_exact_forest_predicts_cell_means(spark):
    # Made-up rows: two binary features that both move the label; the other inputs are constant.
    import random

    rnd = random.Random(7)
    rows = [
        (f"s{i}", a, b, 3.0 + 2 * a + b + rnd.choice([0.0, 1.0]))
        for i, (a, b) in enumerate([(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)] * 50)
    ]
    df = spark.createDataFrame(rows, "sample_ref string, a double, b double, label double")
    inputs = [F.col("a") if f == "fixed_acidity" else F.col("b") if f == "alcohol" else F.lit(0.0) for f in training.FEATURES]
    train = df.select("sample_ref", "a", "b", "label", *[c.alias(training.input_name(f)) for c, f in zip(inputs, training.FEATURES)])
    model = training.fit_random_forest(train, 3, 1, 2, bootstrap=False)
    scored = model.transform(train).select("a", "b", "label", "prediction")
    means = {(r.a, r.b): r.m for r in df.groupBy("a", "b").agg(F.avg("label").alias("m")).collect()}
    for r in scored.collect():
        assert r.prediction == pytest.approx(means[(r.a, r.b)], abs=1e-12)
    m = training.holdout_metrics(model, train)
    brute = sum((r.label - means[(r.a, r.b)]) ** 2 for r in scored.collect()) / scored.count()
    assert m["mse"] == pytest.approx(brute, abs=1e-12)


def test_partitions_grow_slower_than_large_tables():
    assert [training.partitions_for(n) for n in (0, 1, 25_000, 60_000, 300_000)] == [1, 1, 1, 3, 12]
    assert training.partitions_for(30_000_000) == 120
    # A level of a forest shuffles every node's statistics once per partition.
    assert training.partitions_for(30_000_000) <= 4 * training.partitions_for(3_000_000)


def test_fits_store_no_node_ids(spark):
    forest = training.forest_pipeline(3, 1, 2).getStages()[-1]
    assert not forest.getCacheNodeIds()


def test_large_fits_run_one_by_one(spark):
    assert training.fits_at_once(spark, 1, 4) == 4
    assert training.fits_at_once(spark, 100 * spark.sparkContext.defaultParallelism, 4) == 1
