"""Ordered scans within groups that a single hot group cannot stall.

A window ``partitionBy(group).orderBy(...)`` sorts and scans each group
inside one task, so a group holding a third of all rows is handled by one
core.  ``ordered_scan`` computes the same row numbers (and optionally a
running minimum) as a distributed prefix scan:

1. range-partition the rows by (group, order), so a hot group is cut into
   consecutive slices on several partitions, and record each row's slice;
2. checkpoint that layout to the shared checkpoint folder, so both passes
   below see the same slices (range bounds come from sampling);
3. summarise each (slice, group): row count and minimum -- at most one row
   per slice for any group, so the summary is never skewed;
4. carry into each slice the count and minimum of the group's earlier slices;
5. number the rows within their slice and add the carried values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintner.session import shared_dir

SLICE = "_slice"


def ordered_scan(
    df: DataFrame,
    group: str,
    order: list[Column],
    number_as: str,
    running_min_of: str | None = None,
    running_min_as: str | None = None,
    partitions: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """``df`` with ``number_as`` = 1, 2, ... within ``group`` by ``order`` (which must be total).

    With ``running_min_of``, also ``running_min_as`` = the least value of that
    column over the group's rows up to and including this one.  Groups of more than
    2 billion rows need ``number_type`` bigint.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_first(), *order]
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(SLICE, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    if running_min_of:
        aggs.append(F.min(running_min_of).alias("_m"))
    summary = sliced.groupBy(SLICE, group).agg(*aggs)
    earlier = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")]
    if running_min_of:
        carried.append(F.min("_m").over(earlier).alias("_carry_min"))
    carry = summary.select(F.col(SLICE).alias("_c_slice"), F.col(group).alias("_c_group"), *carried)
    # Null-safe on the group, so rows whose group is null are numbered too.
    on = (F.col(SLICE) == F.col("_c_slice")) & F.col(group).eqNullSafe(F.col("_c_group"))
    joined = sliced.join(carry, on, "inner").drop("_c_slice", "_c_group")
    within = Window.partitionBy(SLICE, group).orderBy(*order)
    out = joined.withColumn(number_as, (F.row_number().over(within) + F.col("_offset")).cast(number_type))
    if running_min_of:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # least() skips nulls, so the first slice of a group keeps its own running minimum.
        out = out.withColumn(running_min_as, F.least(F.min(running_min_of).over(upto), F.col("_carry_min")))
    return out.drop(SLICE, "_offset", "_carry_min")
