"""Session settings and the shared working folder.

Jobs that must cut lineage or keep artifacts (models, stream progress,
registry states) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  A local session without one (a laptop or a test)
gets a fresh folder of its own; a cluster session must set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "vintner",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the session time zone pinned to UTC."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without one (a laptop or a test) gets a fresh folder of
    its own; on a cluster a machine-local folder would not be shared, so the
    setting is required there.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="vintner-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
