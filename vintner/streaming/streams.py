"""Structured Streaming versions of the ingest, scoring and metric jobs.

Each stream reads a folder of Parquet files as they land, keeps its
progress in a checkpoint location, and writes each micro-batch through
``foreachBatch`` into a table partitioned by ``batch_id`` with dynamic
partition overwrite.  A batch that is replayed after a failure (written
but not yet committed to the checkpoint) rewrites its own partition, so
restarts neither lose nor repeat rows.  Files already processed are
recorded in the checkpoint and never read again.  A batch takes all files
that have landed; ``max_files`` sets a limit where batches must stay small.

* ``start_feature_ingest``: landed lab-export lines to the feature table;
  lines that arrive before their file's header wait in a per-batch
  snapshot until it lands.
* ``start_scoring``: scoring rows to predictions, each batch scored with
  the Production version current when it runs.
* ``start_latest_metrics``: the metric log to each (run, key)'s latest
  value, kept in Spark's state store; late rows with a lower step or older
  time never replace a newer value.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from vintner.operators import landing, scoring
from vintner.operators.registry import serving_version

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Writes one micro-batch as its own partition; a replay of the same batch replaces it."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A batch-partitioned table without its batch column."""
    return spark.read.parquet(path).drop(BATCH_COL)


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(stream: DataFrame, fn: Callable, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise  # rows that are there but can't be read must not pass for none
        return spark.createDataFrame([], schema)


def start_feature_ingest(
    spark: SparkSession, source: str, schema: StructType, table_path: str,
    quarantine_path: str, checkpoint: str, max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Streams landed lines into the feature table and wrong-width lines into the quarantine.

    A line is parsed once its file's header has arrived, in the same batch
    or an earlier one.  Headers are logged per batch (``<checkpoint>/headers``);
    data lines still waiting for their header are kept in a per-batch
    snapshot (``<checkpoint>/pending``) and resolved by a later batch.  Both
    are written as the batch's own partition, so a replayed batch rebuilds
    exactly what it wrote before.
    """
    headers_path, pending_path = f"{checkpoint}/headers", f"{checkpoint}/pending"
    line_schema = StructType([schema["file_name"], schema["line_no"], schema["line"]])
    logged_schema = StructType([*line_schema.fields, StructField(BATCH_COL, LongType())])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_name", "line_no", "line")
        earlier_headers = _read_or_empty(spark, headers_path, logged_schema).where(F.col(BATCH_COL) < batch_id)
        # Every batch writes a snapshot with one marker row, so the previous batch's snapshot exists.
        waiting_before = (
            _read_or_empty(spark, pending_path, logged_schema)
            .where((F.col(BATCH_COL) == batch_id - 1) & F.col("file_name").isNotNull())
        )
        new_headers = lines.where(F.col("line_no") == 1)
        write_batch(new_headers, batch_id, headers_path)
        headers = earlier_headers.drop(BATCH_COL).unionByName(new_headers)
        data = lines.where(F.col("line_no") > 1).unionByName(waiting_before.drop(BATCH_COL))
        known = headers.select("file_name").distinct()
        ready = data.join(known, "file_name", "left_semi")
        waiting = data.join(known, "file_name", "left_anti")
        parse_input = ready.unionByName(headers.join(ready.select("file_name").distinct(), "file_name", "left_semi"))
        write_batch(landing.feature_rows(parse_input), batch_id, table_path)
        write_batch(landing.csv_quarantine(parse_input), batch_id, quarantine_path)
        marker = spark.createDataFrame([(None, None, None)], line_schema)
        write_batch(waiting.unionByName(marker), batch_id, pending_path)

    return _start(_source(spark, source, schema, max_files), per_batch, checkpoint, available_now, "feature_ingest")


def start_scoring(
    spark: SparkSession, source: str, schema: StructType, registry: Callable[[], DataFrame],
    model_name: str, artifact_root: str | None, output_path: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Streams scoring rows to predictions stamped with the version that scored them.

    ``registry`` returns the current registry state; it is read once per
    batch, and the model location and stamp come from one row of it.  A
    batch fails, naming the model, when there is no Production version.
    """
    models: dict[str, object] = {}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        row = serving_version(registry(), model_name)
        path = scoring.artifact_path(row["source"], artifact_root)
        if path not in models:
            models[path] = scoring.load_model(row["source"], artifact_root)
        scored = scoring.score_table(batch, models[path]).withColumn("model_version", F.lit(str(row["version"])))
        write_batch(scored, batch_id, output_path)

    return _start(_source(spark, source, schema, max_files), per_batch, checkpoint, available_now, "scoring")


def latest_metric_updates(metrics: DataFrame) -> DataFrame:
    """The streaming aggregate: per (run_uuid, key) the latest row and the number of rows seen."""
    return metrics.groupBy("run_uuid", "key").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("latest"),
        F.count(F.lit(1)).alias("n_logs"),
    )


def start_latest_metrics(
    spark: SparkSession, source: str, schema: StructType, table_path: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keeps each run's latest metric values while the metric log streams in.

    Each batch appends the keys it changed (update mode); ``latest_metrics_table``
    reads the newest entry per key.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table_path)

    stream = latest_metric_updates(_source(spark, source, schema, max_files))
    w = (
        stream.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("latest_metrics")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_metrics_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted latest-metrics table: per (run_uuid, key) the entry of the newest batch."""
    updates = spark.read.parquet(table_path)
    newest = updates.groupBy("run_uuid", "key").agg(
        F.max(F.struct(BATCH_COL, "latest", "n_logs")).alias("u")
    )
    return newest.select(
        "run_uuid", "key",
        F.col("u.latest.value").alias("value"),
        F.col("u.latest.step").alias("step"),
        F.col("u.latest.logged_at").alias("logged_at"),
        F.col("u.n_logs").alias("n_logs"),
    )


def compact_latest_metrics(spark: SparkSession, table_path: str, out_path: str) -> DataFrame:
    """Writes the current latest-metrics table (one row per run and key) to ``out_path``.

    The update log keeps one partition per batch, so readers reduce a
    growing log; a compacted copy lets them read the result directly.
    The log itself is left in place.
    """
    latest_metrics_table(spark, table_path).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
