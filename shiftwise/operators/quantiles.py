"""Exact quantiles of groups of any size, without one task holding a group's values.

A sketch brackets every wanted rank between two values.  Each value then falls into one of a
few ranges, which are counted exactly, and only the ranges that hold a wanted rank are put in
order: about a thousandth of a group.  The sketch decides how much is ordered, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 4000
PIECES = 32


def exact_quantiles(df: DataFrame, keys: list[str], value: Column | str, probabilities: list[float],
                    name: str = "quantiles") -> DataFrame:
    """Per group with any non-null value: ``keys`` and ``name``, an array of its quantiles in the order asked for.

    Equal to ``percentile``: a quantile between two ranks is interpolated.  Null keys form a group; NaN is the
    largest value.  ``PIECES`` is how many parts every group is dealt into where its values meet its ranges.
    """
    value = F.col(value) if isinstance(value, str) else value
    edges = sorted({min(1.0, max(0.0, p + side * 2 / ACCURACY)) for p in probabilities for side in (-1, 1)})
    rows = df.select(F.struct(*keys).alias("g"), value.cast("double").alias("v")).where("v IS NOT NULL")
    # A struct of keys equals another with nulls in the same places, so groups with null keys join as well.
    brackets = (rows.groupBy("g").agg(F.percentile_approx("v", edges, ACCURACY).alias("edges"))
                .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))))
    counted = rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")).withColumn("piece", F.pmod(F.hash("v"), F.lit(PIECES)))
    ranged = (counted.join(brackets, ["g", "piece"])
              .select("g", "v", "n", F.size(F.filter("edges", lambda e: e < F.col("v"))).alias("range")))

    by_range = Window.partitionBy("g").orderBy("range")
    sizes = (ranged.groupBy("g", "range").agg(F.sum("n").alias("size"))
             .withColumn("start", F.sum("size").over(by_range) - F.col("size"))
             .withColumn("last", F.sum("size").over(Window.partitionBy("g")) - 1))
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.col("last") * F.lit(float(p))).alias("at"))
                       for i, p in enumerate(probabilities)])
    ranks = F.flatten(F.transform(places, lambda p: F.array(
        F.struct(p["i"].alias("i"), p["at"].alias("at"), F.floor(p["at"]).alias("rank"), F.lit(True).alias("lower")),
        F.struct(p["i"].alias("i"), p["at"].alias("at"), F.ceil(p["at"]).alias("rank"), F.lit(False).alias("lower")))))
    opened = (sizes.withColumn("ranks", F.filter(ranks, lambda r: (r["rank"] >= F.col("start"))
                                                 & (r["rank"] < F.col("start") + F.col("size"))))
              .where(F.size("ranks") > 0).select("g", "range", "start", "ranks")
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))))

    ordered = Window.partitionBy("g", "range").orderBy("v")
    found = (ranged.withColumn("piece", F.pmod(F.hash("v"), F.lit(PIECES))).join(opened, ["g", "range", "piece"])
             .withColumn("end", F.col("start") + F.sum("n").over(ordered))
             .select("g", "v", F.explode(F.filter("ranks", lambda r: (r["rank"] < F.col("end"))
                                                  & (r["rank"] >= F.col("end") - F.col("n")))).alias("r")))
    low, high = F.max(F.when(F.col("r.lower"), F.col("v"))), F.max(F.when(~F.col("r.lower"), F.col("v")))
    at = F.first("r.at")
    between = F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)
    return (found.groupBy("g", "r.i").agg(between.alias("q"))
            .groupBy("g").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda x: x["q"]).alias(name))
            .select(*[F.col("g")[k].alias(k) for k in keys], name))


def with_quantiles(grouped: DataFrame, df: DataFrame, keys: list[str], value: Column | str, quantiles: dict[str, float]) -> DataFrame:
    """``grouped``, one row per group of ``keys`` (none null), with a column for each named quantile of ``value`` in ``df``."""
    found = exact_quantiles(df, keys, value, list(quantiles.values()), "__q")
    return (grouped.join(found, keys, "left")
            .withColumns({name: F.get("__q", F.lit(i)) for i, name in enumerate(quantiles)}).drop("__q"))
