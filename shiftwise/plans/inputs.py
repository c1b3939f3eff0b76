"""Loading the staged inputs of a query straight from the raw extracts.

Every query in the catalog reads the five raw extracts under one folder and
stages them lazily; Spark prunes the columns a query does not use down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.operators.staging import DEFAULT_AS_OF, stage_table
from shiftwise.sources.raw import find_raw, read_raw


def raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    return read_raw(spark, find_raw(spark, raw_dir, table), table)


def staged(spark: SparkSession, raw_dir: str, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stage_table(table, raw(spark, raw_dir, table), as_of)
