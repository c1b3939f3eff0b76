"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a hot key also where that costs the aggregation above the join an extra exchange
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


# Parquet files of the library: a third smaller than with Spark's default codec, and read by all common tools.
PARQUET_CODEC = "zstd"


# For joins of whole tables.  Rows of 64 MB as shuffled, Spark's usual task, take over 700 MB when two tables are sorted to be joined,
# and what finds no room is spilled.  The second setting lets a join by employee and month keep rows that already lie together by employee.
JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(master: str | None = None, app_name: str = "shiftwise", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_like(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session with all settings of ``spark`` but those given, for one step that needs them."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (required for lineage cuts and run outputs)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/shiftwise/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back.

    Later steps then start from files every executor can reach, also after executors
    are lost.  Unlike ``checkpoint()``, this leaves the optimiser no long list of what
    the filters and projections of ``df`` imply, which can outgrow the driver's memory.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
