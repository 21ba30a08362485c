"""Join helpers that keep broadcasts bounded.

A side is broadcast only after a cheap check proves it small: counting at
most ``max_rows + 1`` rows stops early and never scans a large side
whole.  Otherwise the plain shuffle join stands, and adaptive execution
can still switch it to a broadcast from measured sizes or split skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_latest(df: DataFrame, time: str, marks: DataFrame, mark: str) -> DataFrame:
    """Each row of ``df`` with the row of ``marks`` that was the latest at its ``time``; nulls if none was that early.

    ``marks`` has one row per value of ``mark``.  A mark holds until the next one,
    and is listed under every day it holds on, so rows meet the few marks of
    their own day by an equality join instead of all marks by a comparison.
    Times after the last mark count as its day.
    """
    def day(c):
        return F.expr(f"unix_micros(`{c}`) div 86400000000")

    last = marks.agg(F.max(day(mark))).collect()[0][0]
    holds = marks.withColumn("_until", F.lead(mark).over(Window.orderBy(mark)))
    holds = holds.withColumn("_day", F.explode(F.sequence(day(mark), F.coalesce(day("_until"), day(mark)))))
    during = (F.col(time) >= F.col(mark)) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    rows = df.withColumn("_row_day", F.least(day(time), F.lit(last).cast("long")))
    rows = rows.withColumn("_row_day", F.when(F.col(time).isNotNull(), F.col("_row_day")))
    return rows.join(bounded_broadcast(holds), (F.col("_row_day") == F.col("_day")) & during, "left").drop("_row_day", "_day", "_until")
