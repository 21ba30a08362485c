"""Small summaries of feature distributions that can be stored, merged and compared.

A summary is a KLL quantile sketch (Karnin, Lang and Liberty, 2016): a few kilobytes
per lot and feature whatever the lot's size, off by about 0.3% of the ranks.  Summaries
of lots add up to the summary of all lots, so rows are read once and never again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.operators.features import scoring_numbers
from vintner.plans.layout import spread
from vintner.schema import FEATURES
from vintner.session import shared_dir

SKETCH_SIZE = 1000
#: Distributions are compared at quantiles this far apart.
STEP = 0.008


def summarise(table: DataFrame, *keys: str) -> DataFrame:
    """Per group and feature of a feature table: ``n_values`` valid numbers and their ``sketch`` (null without any).

    All features are summarised in one aggregate, so rows are not multiplied.
    """
    values, _ = scoring_numbers(table)
    # Cells are parsed once, before the numbers are judged.
    numbers = table.select(*keys, *[v.alias(f) for f, v in zip(FEATURES, values)])
    rows = numbers.select(*keys, *[F.when(~F.isnan(f) & (F.abs(f) != float("inf")), F.col(f)).alias(f) for f in FEATURES])
    found = rows.groupBy(*keys).agg(
        *[F.count(f).alias(f"_n_{f}") for f in FEATURES], *[F.kll_sketch_agg_double(f, SKETCH_SIZE).alias(f"_s_{f}") for f in FEATURES]
    )
    each = [F.struct(F.lit(f).alias("feature"), F.col(f"_n_{f}").alias("n_values"), F.when(F.col(f"_n_{f}") > 0, F.col(f"_s_{f}")).alias("sketch")) for f in FEATURES]
    return found.select(*keys, F.inline(F.array(*each)))


def merge(summaries: DataFrame) -> DataFrame:
    """One summary per feature for all groups together."""
    return summaries.groupBy("feature").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch").alias("sketch"))


def _places(baseline: DataFrame) -> dict[str, Column]:
    """Where each feature's distributions are compared: at the baseline's quantiles and just below them.

    Between two such places the baseline's share hardly changes, and the other's lies between its shares at both.
    """
    steps = round(1 / STEP)
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / steps) for i in range(steps + 1)]))
    found = baseline.where("n_values > 0").select("feature", quantiles.alias("at")).collect()  # one row per feature
    each = {r.feature: sorted({x for q in r["at"] for x in (q, math.nextafter(q, -math.inf))}) for r in found}
    return {f: F.split(F.lit(",".join(map(repr, xs))), ",").cast("array<double>") for f, xs in each.items()}


def compare(summaries: DataFrame, baseline: DataFrame) -> DataFrame:
    """Adds ``p05``, ``p50``, ``p95`` and ``distance``, the greatest difference of cumulative shares from the baseline's.

    ``baseline`` has one summary per feature.  All are null for a group without values, the distance also without a baseline.
    """
    shared_dir(baseline.sparkSession)
    baseline = baseline.checkpoint()
    shares = F.lit(None).cast("array<double>")
    for feature, places in _places(baseline).items():
        shares = F.when((F.col("n_values") > 0) & (F.col("feature") == feature), F.kll_sketch_get_rank_double("sketch", places)).otherwise(shares)
    base = baseline.select("feature", shares.alias("_base")).checkpoint()  # one row per feature
    joined = spread(summaries).withColumn("_own", shares).join(F.broadcast(base), "feature", "left")
    some = F.col("n_values") > 0
    distance = F.array_max(F.zip_with("_own", "_base", lambda a, b: F.abs(a - b)))
    points = {n: F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for n, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))}
    return joined.withColumns({**points, "distance": distance}).drop("_own", "_base", "sketch")
