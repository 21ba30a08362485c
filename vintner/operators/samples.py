"""Sample-level reductions: the seeded split, duplicate detection and intake summaries.

All are grouped aggregates keyed by sample or lot.  They combine partially
on each partition before the shuffle, so a lot holding a large share of
all rows is summed in pieces rather than gathered into one task, and the
exact distinct counts shuffle on (lot, sample) pairs, which spreads a hot lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintner.functions.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, is_test_side
from vintner.operators.features import bad_feature_columns
from vintner.plans.layout import spread
from vintner.schema import SAMPLE_KEY


def holdout_split(
    samples: DataFrame, seed: int = DEFAULT_SEED, fraction: float = DEFAULT_TEST_FRACTION
) -> DataFrame:
    """One row per distinct sample_ref with its side: is_test from a seeded hash of the ref."""
    return samples.select(SAMPLE_KEY).distinct().withColumn("is_test", is_test_side(SAMPLE_KEY, seed, fraction))


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Refs recorded more than once: row count, distinct stored versions, and whether they conflict."""
    versions = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(SAMPLE_KEY)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .select(SAMPLE_KEY, "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))
    )


def latest_scoring_rows(scoring: DataFrame) -> DataFrame:
    """Per sample_ref, the row received last (any one on ties) and how many rows were received."""
    others = [c for c in scoring.columns if c not in (SAMPLE_KEY, "received_at")]
    latest = spread(scoring).groupBy(SAMPLE_KEY).agg(
        F.max(F.struct("received_at", *others)).alias("_r"), F.count(F.lit(1)).alias("n_received")
    )
    return latest.select(*[F.col(f"_r.{c}").alias(c) if c != SAMPLE_KEY else F.col(c) for c in scoring.columns], "n_received")


def lot_intake_summary(scoring: DataFrame) -> DataFrame:
    """Per lot: rows, distinct samples, unscorable rows, first measurement, last arrival and worst delay."""
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("measured_at")).cast("double") / F.lit(1_000_000.0)
    ).cast("bigint")
    unscorable = F.size(bad_feature_columns(scoring)) > 0
    return spread(scoring).groupBy("lot_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(SAMPLE_KEY).alias("n_samples"),
        F.count(F.when(unscorable, 1)).alias("n_unscorable"),
        F.min("measured_at").alias("first_measured"),
        F.max("received_at").alias("last_received"),
        F.max(delay).alias("max_delay_seconds"),
    )
