"""Equi-joins that split hot keys, whatever the session's settings.

A placeholder id can hold a tenth of all rows.  The join counts the rows per key in one narrow
pass.  Every key above a thousandth of them is dealt into pieces of about that share, by a
hash of other columns, and the matching right-hand rows are repeated once per piece.  The list
of such keys has under a thousand rows at any data size, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1000
PIECE = "__piece"


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` with over a thousandth of all rows, and into how many pieces to deal each."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__hot")).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("n")).scalar()
    return (counts.where(F.col("__n") * SHARES > total)
            .select("__hot", F.ceil(F.col("__n") * SHARES / total).cast("int").alias("__pieces")))


def _pieces() -> Column:
    return F.coalesce("__pieces", F.lit(1))


def deal(left: DataFrame, key: str, hot: DataFrame, spread: list[str]) -> DataFrame:
    """``left`` with a column ``PIECE`` that splits the rows of each ``hot`` value of ``key`` by the columns ``spread``."""
    return _with_piece(left, key, hot, F.pmod(F.hash(*spread), _pieces()))


def repeat(right: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """``right`` with a row for every ``PIECE`` of its ``key``."""
    return _with_piece(right, key, hot, F.explode(F.sequence(F.lit(0), _pieces() - 1)))


def _with_piece(df: DataFrame, key: str, hot: DataFrame, piece: Column) -> DataFrame:
    return (df.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left")
            .withColumn(PIECE, piece).drop("__hot", "__pieces"))


def split_join(left: DataFrame, right: DataFrame, on: list[str], hot: DataFrame, spread: list[str], how: str = "left") -> DataFrame:
    """``left.join(right, on, how)`` (``left`` or ``inner``) with ``hot`` values of the first key split by the columns ``spread``.

    Repeated matches multiply rows and null keys match nothing, as in any join.
    """
    return deal(left, on[0], hot, spread).join(repeat(right, on[0], hot), [*on, PIECE], how).drop(PIECE)
