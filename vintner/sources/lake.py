"""Loading the named tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the lab tables (lab_csv_lines, lab_samples, scoring_batches), the tracking
store (experiments, runs, run_tags, run_metrics, run_params), the registry
(model_versions), the release requests (release_files) and the corpus tables
(documents, pages, benchmark, labels, conversations).  Past states of the
registry are in registry_states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder."""
    return spark.read.parquet(table_path(folder, name))


class Lake:
    """Lazy access to the tables of one data folder: ``Lake(spark, folder).runs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
