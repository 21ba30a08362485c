"""Spreading small inputs over the available cores.

A table stored as one large row group (or one unsplittable file) is
scanned by a single task, which then does all of the row-level work
before the first shuffle: parsing text cells, checking them, scoring.
``spread`` round-robins such an input over the session's default
parallelism.  An input that already arrives in at least that many
partitions, as any large table does, is returned unchanged, so no extra
shuffle is added at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``partitions`` partitions (default: the cores), reshuffled only if it has fewer."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
