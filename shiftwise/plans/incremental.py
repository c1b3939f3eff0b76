"""Incremental merges of new extract batches into published tables.

Each merge stages the batch, holds out rows whose key is incomplete in a
``<table>_quarantine`` table, and merges the rest into the month-partitioned
latest-version table (latest extract wins; replaying a batch changes
nothing), rewriting only the months the batch touches.

The clean fact is stored partitioned by month.  After a performance or KPI
batch, only the months the batch touched are recomputed and replaced in
one commit; after an employee batch, the months that hold rows of its
employees are.  Other months are not rewritten.

Several jobs may merge into the same tables at once (see ``sources.partitioned``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import dedup
from shiftwise.operators.staging import DEFAULT_AS_OF, stage_table
from shiftwise.operators.totals import drilldown_totals
from shiftwise.session import JOIN_CONF, saved, session_like
from shiftwise.sources.partitioned import FOLDER, PartRewrite, month_folder, prepare_latest, prepare_merge, read_partitioned
from shiftwise.sources.raw import raw_schema
from shiftwise.sources.tables import TableStore

LATEST_TABLES = {
    "monthly_performance": ("performance_latest", dedup.PERFORMANCE_KEY),
    "role_kpis": ("role_kpis_latest", dedup.KPI_KEY),
    "business_outcomes": ("business_outcomes_latest", dedup.OUTCOME_KEY),
}


def latest_path(table_root: str, source_table: str) -> str:
    """Folder of the month-partitioned latest-version table of ``source_table``."""
    return f"{table_root.rstrip('/')}/{LATEST_TABLES[source_table][0]}"


def read_latest(spark: SparkSession, table_root: str, source_table: str) -> DataFrame:
    """The latest-version table of ``source_table`` in staged column order."""
    columns = stage_table(source_table, _empty_raw(spark, source_table)).columns
    return read_partitioned(spark, latest_path(table_root, source_table), columns)


def _empty_raw(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], raw_schema(table))


class BatchMerge:
    """One raw batch of ``source_table`` merged into its latest-version table, visible after ``publish``.

    Only the months present in the batch are rewritten.  Rows with an incomplete key go to the
    quarantine table as a set, filed by the month they were extracted in, so that a new batch
    leaves earlier ones alone and a replayed batch adds nothing.
    """

    def __init__(self, spark: SparkSession, table_root: str, source_table: str, raw_batch: DataFrame):
        name, keys = LATEST_TABLES[source_table]
        path = latest_path(table_root, source_table)
        staged = saved(stage_table(source_table, raw_batch), f"{name}-batch")
        good = staged.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
        self.months = good.select("year_month").distinct()
        self.held = prepare_merge(spark, f"{path}_quarantine", dedup.quarantined(staged, keys), DataFrame.distinct,
                                  "trunc(Extracted_At, 'MM')")
        self.merged = prepare_latest(spark, path, good, keys)

    def publish(self) -> DataFrame:
        """Publish the quarantined and the merged rows; returns the touched months."""
        self.held.publish()
        self.merged.publish()
        return self.months


def merge_batch(spark: SparkSession, table_root: str, source_table: str, raw_batch: DataFrame) -> DataFrame:
    """Merge one raw batch of ``source_table`` into its latest-version table; returns the touched months."""
    return BatchMerge(spark, table_root, source_table, raw_batch).publish()


def merge_employee_batch(spark: SparkSession, table_root: str, raw_batch: DataFrame, as_of=DEFAULT_AS_OF,
                         buckets: int = 32) -> DataFrame:
    """Merge a raw employee batch into all snapshots, the current employee dimension and the type-2 history.

    Returns the ids in the batch, whose rows in the clean fact ``months_of`` finds.

    The three tables are divided into ``buckets`` by employee (set by the first batch), and a batch
    rewrites only the buckets of its employees.  Dimension and history of a bucket are
    derived from all its snapshots, so late snapshots that arrive out of order still
    open and close the right versions.
    """
    root, bucket = table_root.rstrip("/"), f"pmod(hash(employee_id), {buckets})"
    staged = saved(stage_table("employees", raw_batch, as_of), "employee-batch")
    prepare_merge(spark, f"{root}/employee_snapshots", staged, DataFrame.distinct, bucket).publish()
    bucket = TableStore(spark, root).current("employee_snapshots")["part"]
    for name, derive in (("employees_current", dedup.current_employees), ("employee_history", dedup.employee_history)):
        PartRewrite(spark, f"{root}/{name}", bucket, staged,
                    lambda parts: derive(read_partitioned(spark, f"{root}/employee_snapshots", parts=parts))).publish()
    return staged.select("employee_id").distinct()


def months_of(spark: SparkSession, table_root: str, employees: DataFrame) -> DataFrame:
    """The months with performance rows of ``employees`` (employee_id): those whose clean fact holds their attributes."""
    return (read_latest(spark, table_root, "monthly_performance").join(employees, "employee_id", "left_semi")
            .select("year_month").distinct())


def refresh_clean_fact(spark: SparkSession, table_root: str, fact_path: str, months: DataFrame | None = None) -> None:
    """Recompute the clean fact for ``months`` (all months when None) and replace only those partitions.

    Performance and KPI rows are shuffled by employee once, for both joins, and each task writes its
    share of every month.  The wide rows of the fact are neither shuffled nor sorted: both joins keep
    them in the order of the months they are written to.  A month has up to one file per task.
    """
    session = session_like(spark, JOIN_CONF)

    def fact(parts: list[str]) -> DataFrame:
        perf, kpis = [read_partitioned(session, latest_path(table_root, t), parts=parts).drop("year", "month")
                      .repartition("employee_id").withColumn(FOLDER, month_folder()) for t in ("monthly_performance", "role_kpis")]
        # One row per employee: a task's share is small enough to look up, which needs no order by employee.
        employees = TableStore(session, table_root).read("employees_current").hint("shuffle_hash")
        perf = perf.withColumns({"year": F.year("year_month"), "month": F.month("year_month")})
        return dedup.clean_fact(perf, kpis, employees, [FOLDER])

    if months is None:
        months = read_latest(spark, table_root, "monthly_performance").select("year_month").distinct()
    PartRewrite(spark, fact_path, "year_month", months, fact).publish()


def refresh_month_totals(spark: SparkSession, fact_path: str, totals_path: str, months: DataFrame) -> None:
    """Recompute the totals of ``months`` from the clean fact's rows of these months alone.

    ``operators.totals.view_from_totals`` turns the table into the averaged views.
    """
    PartRewrite(spark, totals_path, "year_month", months,
                lambda parts: drilldown_totals(read_partitioned(spark, fact_path, parts=parts))).publish()
