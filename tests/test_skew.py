"""Joins with a hot key: same rows as a plain join, and no task gets the whole key."""

from pyspark.sql import functions as F

from shiftwise.operators.skew import hot_keys, split_join


def test_hot_key_is_split_and_rows_stay_the_same(spark):
    left = spark.range(20000).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None)
                                     .otherwise(F.concat(F.lit("k"), F.col("id") % 4000)).alias("k"), F.col("id").alias("x"))
    right = left.select("k").distinct().union(spark.createDataFrame([("hot",)], "k string")).withColumn("y", F.hash("k"))
    for how in ("left", "inner"):
        got, plain = split_join(left, right, ["k"], hot_keys(left, "k"), ["x"], how), left.join(right, "k", how)
        assert got.columns == plain.columns
        assert got.exceptAll(plain).isEmpty() and plain.exceptAll(got).isEmpty()
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold",
                                                      "spark.sql.shuffle.partitions")}
    try:
        for name, value in zip(before, ("false", "-1", "40")):
            spark.conf.set(name, value)
        tasks = split_join(left, right, ["k"], hot_keys(left, "k"), ["x"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in tasks) < 2500  # the hot key has 13334 joined rows
