"""Connected components of a link table, wholly in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) per node named in ``links`` (``a``, ``b``); the root is the least node reachable.

    Every round takes the least label among a node's neighbours and then that
    label's own label, so chains shorten by doubling.  A hub costs no more than
    its links: minima are pre-aggregated before the shuffle.  Links with a null
    end are ignored; an empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    both = (
        links.select("a", "b")
        .union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where("a is not null and b is not null")
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        nearer = labels.join(heard, "node").select("node", "root", F.least("root", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("root").alias("far"))
        after = (
            nearer.join(jump, "near")
            .select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved"))
            .checkpoint()
        )
        labels = after.select("node", "root")
        if after.where("moved").isEmpty():
            return labels
