import pytest
from pyspark.sql import functions as F

from vintner.operators import features
from vintner.schema import FEATURES, LABEL, MEASUREMENTS


def test_sum_feature_matches_exact_doubles(spark):
    df = spark.createDataFrame([(2.8, 3.1), (0.0, 20.2)]).toDF("fixed acidity", "volatile acidity")
    out = features.derive_sum_feature(df, "fixed acidity", "volatile acidity").collect()
    assert [tuple(r) for r in out] == [(2.8, 3.1, 5.9), (0.0, 20.2, 20.2)]


def test_sum_feature_text_cases(spark):
    rows = [("1.5", "0.25"), ("x", "1"), ("1,5", "1"), (None, "1"), (" 2.8", "3.1 ")]
    df = spark.createDataFrame(rows, "fixed_acidity string, volatile_acidity string")
    got = [r.total_acidity for r in features.derive_sum_feature(df).collect()]
    assert got[0] == 1.75 and got[1] is None and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(5.9)


def test_normalize_names_keeps_case_and_order(spark):
    df = spark.createDataFrame([("1", "2")], "`free sulfur dioxide` string, pH string")
    assert features.normalize_column_names(df).columns == ["free_sulfur_dioxide", "pH"]


def test_normalize_names_rejects_collisions(spark):
    df = spark.createDataFrame([("1", "2")], "`a b` string, a_b string")
    with pytest.raises(features.ColumnNameCollision):
        features.normalize_column_names(df)


def _sample(ref, values, grade):
    return (ref, *values, grade)


def test_assemble_binds_by_name_and_sets_aside_bad_rows(spark):
    cols = ["sample_ref", *MEASUREMENTS, LABEL]
    good = [str(i + 1) for i in range(11)]
    bad = list(good)
    bad[3] = "n/a"
    rows = [_sample("A", good, "6"), _sample("B", bad, "5"), _sample("C", good, None), _sample("A", good, " 6.0")]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    assembled = features.assemble_features(df)
    out = assembled.rows.orderBy("label").collect()
    assert [r.sample_ref for r in out] == ["A", "A"]
    assert out[0].features == [float(i + 1) for i in range(11)] + [3.0]
    assert out[0].label == 6.0
    assert assembled.rejected_count() == 2
    reordered = df.select(*reversed(cols))
    out2 = features.assemble_features(reordered).rows.orderBy("label").collect()
    assert [tuple(r) for r in out2] == [tuple(r) for r in out]


def test_unscorable_names_bad_columns_in_table_order(spark):
    cols = ["sample_ref", "lot_code", "received_at", *MEASUREMENTS, "total_acidity"]
    ok = [str(i + 1) for i in range(11)]
    bad = list(ok)
    bad[0], bad[10] = "7,1", None
    schema = "sample_ref string, lot_code string, received_at timestamp, " + ", ".join(f"{m} string" for m in MEASUREMENTS) + ", total_acidity double"
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([("a", "L", t, *ok, 3.0), ("b", "L", t, *bad, float("nan")), ("c", "L", t, *ok, None)], schema)
    got = {r.sample_ref: r.bad_columns for r in features.unscorable_rows(df).collect()}
    assert got == {"b": ["fixed_acidity", "alcohol", "total_acidity"], "c": ["total_acidity"]}


def test_profile_counts_add_up(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "x"), ("c", None), ("d", " 3 ")], "sample_ref string, v string")
    row = features.feature_profile(df).collect()[0]
    assert (row.n_rows, row.n_null, row.n_invalid, row.n_valid) == (4, 1, 1, 2)
    assert (row.min_value, row.max_value, row.mean_value) == (1.0, 3.0, 2.0)


def test_sample_cells_are_parsed_once(spark, data_root):
    samples = spark.read.parquet(f"{data_root}/sf0.001/lab_samples.parquet")
    plan = features.sample_numbers(samples)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(MEASUREMENTS) + 1
