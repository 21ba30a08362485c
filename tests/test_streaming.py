import datetime as dt
import math

from vintner.streaming import streams

T0 = dt.datetime(2026, 2, 1)
SCHEMA = "run_uuid string, key string, value double, logged_at timestamp, step bigint"


def test_latest_metrics_stream_survives_restarts(spark, tmp_dir):
    src, table, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/latest", f"{tmp_dir}/ckpt"
    waves = [
        [("a", "mse", 0.5, T0, 1), ("b", "mse", 0.7, T0, 0)],
        [("a", "mse", 0.9, T0 + dt.timedelta(days=1), 0),  # late row with a lower step: never wins
         ("b", "mse", float("nan"), T0, 0)],
        [("a", "r2", 0.1, T0, 0)],
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        streams.start_latest_metrics(spark, src, schema, table, ckpt).awaitTermination()
    streams.start_latest_metrics(spark, src, schema, table, ckpt).awaitTermination()
    got = {(r.run_uuid, r.key): (r.value, r.step, r.n_logs) for r in streams.latest_metrics_table(spark, table).collect()}
    assert got[("a", "mse")] == (0.5, 1, 2)
    assert math.isnan(got[("b", "mse")][0]) and got[("b", "mse")][2] == 2
    assert got[("a", "r2")] == (0.1, 0, 1)
    compacted = streams.compact_latest_metrics(spark, table, f"{tmp_dir}/compacted")
    assert sorted(repr(tuple(r)) for r in compacted.collect()) == sorted(
        repr(tuple(r)) for r in streams.latest_metrics_table(spark, table).collect()
    )


def test_ingest_stream_writes_each_line_once(spark, tmp_dir):
    from vintner.operators import landing
    from vintner.schema import EXPORT_HEADER

    header = ";".join(f'"{c}"' for c in EXPORT_HEADER)
    row = ";".join(str(i + 1) for i in range(12))
    schema_ddl = "file_name string, line_no int, line string"
    src, table, quarantine, ckpt = (f"{tmp_dir}/{x}" for x in ("src", "t", "q", "c"))
    files = [[("f1", 1, header), ("f1", 2, row), ("f1", 3, "1;2")], [("f2", 1, header), ("f2", 2, row), ("f2", 3, row)]]
    schema = spark.createDataFrame([], schema_ddl).schema
    for rows in files:
        spark.createDataFrame(rows, schema_ddl).coalesce(1).write.mode("append").parquet(src)
        streams.start_feature_ingest(spark, src, schema, table, quarantine, ckpt).awaitTermination()
        streams.start_feature_ingest(spark, src, schema, table, quarantine, ckpt).awaitTermination()
    out = streams.read_batches(spark, table)
    keys = sorted((r.file_name, r.line_no) for r in out.collect())
    assert keys == [("f1", 2), ("f2", 2), ("f2", 3)]
    assert streams.read_batches(spark, quarantine).count() == 1
    all_lines = spark.createDataFrame([r for f in files for r in f], schema_ddl)
    assert sorted(map(tuple, landing.feature_rows(all_lines).collect())) == sorted(map(tuple, out.select(*landing.feature_rows(all_lines).columns).collect()))


def test_ingest_waits_for_a_header_that_lands_later(spark, tmp_dir):
    from vintner.operators import landing
    from vintner.schema import EXPORT_HEADER

    header = ";".join(f'"{c}"' for c in EXPORT_HEADER)
    row = ";".join(str(i + 1) for i in range(12))
    schema_ddl = "file_name string, line_no int, line string"
    src, table, quarantine, ckpt = (f"{tmp_dir}/{x}" for x in ("src", "t", "q", "c"))
    # The data lines of f1 land before its header; f2 lands whole with the header.
    waves = [
        [("f1", 2, row), ("f1", 3, "1;2")],
        [("f2", 1, header), ("f2", 2, row)],
        [("f1", 1, header), ("f1", 4, row)],
    ]
    schema = spark.createDataFrame([], schema_ddl).schema
    for rows in waves:
        spark.createDataFrame(rows, schema_ddl).coalesce(1).write.mode("append").parquet(src)
        streams.start_feature_ingest(spark, src, schema, table, quarantine, ckpt).awaitTermination()
    streams.start_feature_ingest(spark, src, schema, table, quarantine, ckpt).awaitTermination()
    all_lines = spark.createDataFrame([r for w in waves for r in w], schema_ddl)
    want = landing.feature_rows(all_lines)
    got = streams.read_batches(spark, table).select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert [(r.file_name, r.line_no) for r in streams.read_batches(spark, quarantine).collect()] == [("f1", 3)]


def test_unreadable_log_is_not_taken_for_an_empty_one(spark, tmp_dir):
    import pytest
    from pyspark.errors import AnalysisException

    schema = spark.range(0).schema
    assert streams._read_or_empty(spark, f"{tmp_dir}/none", schema).count() == 0
    spark.range(3).write.parquet(f"{tmp_dir}/log")
    twice = type(schema)([*schema.fields, *schema.fields])  # a schema that no table can be read with
    with pytest.raises(AnalysisException):
        streams._read_or_empty(spark, f"{tmp_dir}/log", twice)
