"""Small helpers shared by the operators: row identity, saved intermediate tables, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.session import checkpoint_root, run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files every executor can reach instead of
    recomputing, also after executors are lost.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, purpose)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_checkpoints(df: DataFrame) -> None:
    """Point ``checkpoint()`` at the session's shared folder."""
    checkpoint_root(df.sparkSession)


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(text)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component), the component its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Rounds
    grow with the logarithm of the longest path.  Each step is a partially
    aggregated minimum and an equi-join, checkpointed.  Null ends and loops
    are ignored.
    """
    ensure_checkpoints(links)
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where((F.col("a") != F.col("b"))).distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(smallest, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smaller = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(smaller, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .union(smaller.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b"), F.col("b")).distinct()))
