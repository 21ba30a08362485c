import contextlib
import io

from vintner.plans.joins import bounded_broadcast
from vintner.plans.layout import spread


def _plan(df, extended: bool = False) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=extended)
    return out.getvalue()


def test_spread_only_reshuffles_inputs_with_too_few_partitions(spark):
    small = spark.range(100).coalesce(1)
    assert spread(small, 4).rdd.getNumPartitions() == 4
    wide = spark.range(100).repartition(8)
    assert spread(wide, 4) is wide


def test_broadcast_only_under_the_bound(spark):
    small = bounded_broadcast(spark.range(10), max_rows=10)
    large = bounded_broadcast(spark.range(50), max_rows=10)
    assert "broadcast" in _plan(small, extended=True).lower()
    assert "broadcast" not in _plan(large, extended=True).lower()
