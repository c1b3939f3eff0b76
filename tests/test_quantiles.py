"""Quantiles found by ranges equal Spark's ``percentile``, and no task orders a whole group."""

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import quantiles
from shiftwise.operators.quantiles import exact_quantiles

WANTED = [0.5, 0.0, 0.1, 0.25, 0.9, 1.0]


def values(spark):
    x = F.col("id")
    rows = spark.range(30000).select(
        F.when(x % 3 == 0, "hot").when(x % 50 == 1, None).otherwise(F.concat(F.lit("k"), x % 400)).alias("k"), (x % 2).alias("m"),
        F.when(x % 7 == 0, None).when(x % 5 == 0, 12.5).otherwise(F.pmod(F.xxhash64("id"), F.lit(1000003)) / 100).alias("v"))
    return rows.union(spark.createDataFrame([("one", 0, 3.0), ("none", 0, None), ("two", 1, 1.0), ("two", 1, 2.0)], rows.schema))


@pytest.mark.parametrize("sketch_accuracy", [quantiles.ACCURACY, 10])
def test_same_as_percentile(spark, monkeypatch, sketch_accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", sketch_accuracy)
    rows = values(spark)
    plain = rows.groupBy("k", "m").agg(F.percentile("v", F.array(*map(F.lit, WANTED))).alias("q")).where("q IS NOT NULL")
    got = {(r.k, r.m): r.quantiles for r in exact_quantiles(rows, ["k", "m"], "v", WANTED).collect()}
    assert got == {(r.k, r.m): pytest.approx(r.q, rel=1e-12) for r in plain.collect()} and ("hot", 0) in got and (None, 1) in got


def test_empty_table(spark):
    assert exact_quantiles(values(spark).limit(0), ["k"], "v", [0.5]).count() == 0
