"""Repairing misspelt store ids and department names, so that their rows count for the right store and department.

Two texts are alike when they are equal but for case and for spaces, tabs and
line breaks at both ends.  Spellings are counted per table first, so
everything but the final repair works on one row per distinct spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFORMED_COLUMNS = ("store_id", "department")


def _alike(col: str) -> Column:
    return F.lower(F.btrim(F.col(col), F.lit(" \t\r\n"))).alias("alike")


def _spellings(tables: dict[str, DataFrame], column: str) -> DataFrame:
    frames = [df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("found_value"))
              .agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    return frames[0].unionByName(frames[1]).withColumn("column_name", F.lit(column))


def key_repairs(employees: DataFrame, outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per table, column and spelling that changes: the new value and the rows that carry the old one.

    A store id that no store has becomes the one alike to it (the smallest, if
    several), or stays.  A department becomes the spelling that most rows of
    both tables carry, ties to the smallest.
    """
    tables = {"employees": employees, "business_outcomes": outcomes}
    ids = stores.where(F.col("store_id").isNotNull()).select(F.col("store_id").alias("found_value")).distinct()
    true_ids = ids.groupBy(_alike("found_value")).agg(F.min("found_value").alias("repaired_value"))
    store_ids = (_spellings(tables, "store_id").join(ids, "found_value", "left_anti")
                 .withColumn("alike", _alike("found_value")).join(true_ids, "alike"))
    found = _spellings(tables, "department")
    names = (found.groupBy("found_value").agg(F.sum("row_count").alias("n")).groupBy(_alike("found_value"))
             .agg(F.min_by("found_value", F.struct(-F.col("n"), F.col("found_value"))).alias("repaired_value")))
    departments = (found.withColumn("alike", _alike("found_value")).join(names, "alike")
                   .where(F.col("found_value") != F.col("repaired_value")))
    return store_ids.unionByName(departments).select("table_name", "column_name", "found_value", "repaired_value", "row_count")


def repair_keys(df: DataFrame, repairs: DataFrame, table: str) -> DataFrame:
    """``df`` with the repairs of ``table`` applied; every row and column stays."""
    for column in CONFORMED_COLUMNS:
        new = (repairs.where((F.col("table_name") == table) & (F.col("column_name") == column))
               .select(F.col("found_value").alias("__found"), F.col("repaired_value").alias("__repaired")))
        df = (df.join(new, F.col(column) == F.col("__found"), "left")
              .withColumn(column, F.coalesce("__repaired", column)).drop("__found", "__repaired"))
    return df
