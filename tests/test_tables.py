import pytest
from pyspark.sql import functions as F

from vintner.sources.tables import OverwriteOfSourceError, overwrite_table


def _ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


def test_overwrite_replaces_and_keeps_the_replaced_rows(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    assert overwrite_table(spark.range(10), path) is None
    replaced = overwrite_table(spark.range(3), path)
    assert _ids(spark, replaced) == list(range(10))
    overwrite_table(spark.range(3), path)
    assert _ids(spark, path) == [0, 1, 2]


def test_overwrite_refuses_rows_read_from_the_table(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    overwrite_table(spark.range(10), path)
    stored = spark.read.parquet(path)
    persisted = stored.where("id > 0").persist()
    persisted.count()
    stored.createOrReplaceTempView("stored_ids")
    reads = [
        stored.where("id > 0"),
        persisted,
        persisted.where("id > 5"),
        spark.range(4).join(stored, "id"),
        spark.sql("SELECT * FROM range(20) WHERE id IN (SELECT id FROM stored_ids)"),
    ]
    for df in reads:
        with pytest.raises(OverwriteOfSourceError):
            overwrite_table(df, path)
        assert _ids(spark, path) == list(range(10))
    persisted.unpersist()


def test_failed_overwrite_leaves_the_table(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    overwrite_table(spark.range(10), path)
    # Made up to fail while some rows have already been written.
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken row")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken row"):
        overwrite_table(broken, path)
    assert _ids(spark, path) == list(range(10))


def test_csv_feature_job_reads_text_and_derives(spark, tmp_dir):
    from vintner.plans.jobs import csv_feature_job

    # A made-up two-sample export for the test.
    csv = f"{tmp_dir}/export.csv"
    with open(csv, "w") as f:
        f.write('"fixed acidity";"volatile acidity";"pH";"quality"\n2.8;3.1;3.2;6\n0.0;20.2;;5\n7,4;0.7;3.5;5\n')
    out = csv_feature_job(spark, csv, f"{tmp_dir}/features").collect()
    assert [r.asDict() for r in out] == [
        {"fixed_acidity": "2.8", "volatile_acidity": "3.1", "pH": "3.2", "quality": "6", "total_acidity": 5.9},
        {"fixed_acidity": "0.0", "volatile_acidity": "20.2", "pH": None, "quality": "5", "total_acidity": 20.2},
        {"fixed_acidity": "7,4", "volatile_acidity": "0.7", "pH": "3.5", "quality": "5", "total_acidity": None},
    ]


def test_locations_match_however_spelled():
    from vintner.sources.tables import _path_part

    assert _path_part("hdfs://nn:8020/data/t/part-0.parquet").startswith(_path_part("hdfs:///data/t") + "/")
    assert _path_part("file:/tmp/x/") == _path_part("/tmp/x")
