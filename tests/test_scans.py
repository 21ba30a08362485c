from pyspark.sql import Window
from pyspark.sql import functions as F

from vintner.plans.scans import ordered_scan


def test_hot_group_spread_over_slices_numbers_like_a_window(spark):
    # One hot group with most rows, a few small ones, and a group whose key is null.
    rows = [("hot", i, float((i * 7919) % 1000)) for i in range(3000)]
    rows += [(f"g{k}", i, float(i % 5)) for k in range(20) for i in range(3)]
    rows += [(None, i, float(10 - i)) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, t int, v double")
    got = ordered_scan(df, "g", [F.col("t").asc()], "n", "v", "best", partitions=8)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select(
        "g", "t", "v",
        F.row_number().over(w).alias("n"),
        F.min("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("best"),
    )
    assert sorted(map(tuple, got.select("g", "t", "v", "n", "best").collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr
    )


def test_hot_group_really_spans_several_slices(spark):
    df = spark.createDataFrame([("hot", i) for i in range(2000)], "g string, t int")
    sliced = df.repartitionByRange(8, "g", "t").withColumn("s", F.spark_partition_id())
    assert sliced.select("s").distinct().count() > 1


def test_descending_multi_key_order_matches_a_window(spark):
    rows = [("big", i, None if i % 7 == 0 else float(i % 13)) for i in range(2500)]
    rows += [("small", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, version int, mse double")
    bad = F.col("mse").isNull()
    order = [bad.asc(), F.col("mse").asc(), F.col("version").desc()]
    got = ordered_scan(df, "g", order, "rank", partitions=6)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "version", "mse", "rank").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "version", "mse", "rank").collect()), key=repr
    )
