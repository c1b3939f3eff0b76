"""Latest-version tables: restated extracts collapse to one row per key.

The exports restate rows: the same employee and month is exported again
later with a revised value, and exact repeats occur.  The latest extract
wins.  When two rows tie on ``Extracted_At`` and still differ, the winner is
the greatest row comparing the remaining columns in output order, nulls
lowest, so the result depends only on the set of rows, never on their
order, partitioning or batch split.  That makes every merge idempotent:
replaying a batch leaves the table unchanged.

All reductions are ``max`` over a struct, a declarative aggregate that
Spark combines partially on the map side, so a hot key (the agency
placeholder employee) is reduced before the shuffle instead of piling up
in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.model import (
    DIM_EMPLOYEE_COLUMNS,
    EMPLOYEE_ATTRIBUTES,
    FACT_COLUMNS,
    KPI_COLUMNS,
)

VERSION_COLUMN = "Extracted_At"

PERFORMANCE_KEY = ["employee_id", "year_month"]
KPI_KEY = ["employee_id", "year_month"]
OUTCOME_KEY = ["store_id", "department", "year_month"]
EMPLOYEE_KEY = ["employee_id"]

# Organisational attributes whose changes open a new history version.
TRACKED_EMPLOYEE_COLUMNS = [
    "department", "job_role", "job_level", "employment_type", "base_salary_annual", "store_id",
    "manager_id", "exit_date",
]


def _non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: list[str], version: str = VERSION_COLUMN) -> DataFrame:
    """One row per key: the latest ``version``, ties to the greatest row; columns in input order."""
    rest = [c for c in df.columns if c not in keys and c != version]
    winner = F.max(F.struct(F.col(version).alias("__v"), *[F.col(f"`{c}`").alias(f"__c{i}") for i, c in enumerate(rest)]))
    reduced = df.groupBy(*keys).agg(winner.alias("__w"))
    picked = {version: F.col("__w.__v")}
    picked.update({c: F.col(f"__w.__c{i}") for i, c in enumerate(rest)})
    return reduced.select(*[(F.col(c) if c in keys else picked[c]).alias(c) for c in df.columns])


def latest_performance(staged_performance: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Staged performance rows with a parsed month, one per (employee_id, year_month).

    With ``measures`` the result stops at the last of these columns.  Later ones
    only settle ties between rows that agree in all earlier ones, so the
    values are the same and the scan leaves the rest unread.
    """
    if measures:
        columns = staged_performance.columns
        kept = columns[:max(columns.index(m) for m in measures) + 1]
        staged_performance = staged_performance.select(
            *kept, *[c for c in (VERSION_COLUMN, "year", "month") if c not in kept])
    return latest_per_key(_non_null_keys(staged_performance, PERFORMANCE_KEY), PERFORMANCE_KEY)


def latest_role_kpis(staged_kpis: DataFrame) -> DataFrame:
    """Staged KPI rows with a parsed month, one per (employee_id, year_month)."""
    return latest_per_key(_non_null_keys(staged_kpis, KPI_KEY), KPI_KEY)


def latest_business_outcomes(staged_outcomes: DataFrame) -> DataFrame:
    """Staged outcome rows with a full key, one per (store_id, department, year_month)."""
    return latest_per_key(_non_null_keys(staged_outcomes, OUTCOME_KEY), OUTCOME_KEY)


def current_employees(staged_employees: DataFrame) -> DataFrame:
    """The current employee dimension: each employee's latest snapshot, dimension columns plus Extracted_At."""
    cols = DIM_EMPLOYEE_COLUMNS + [VERSION_COLUMN]
    return latest_per_key(_non_null_keys(staged_employees, EMPLOYEE_KEY).select(*cols), EMPLOYEE_KEY)


def quarantined(staged: DataFrame, keys: list[str]) -> DataFrame:
    """Rows a latest-version merge leaves out because a key part is null."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return staged.where(cond)


def merge_latest(existing: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a staged batch into a latest-version table; replaying a batch changes nothing."""
    batch = _non_null_keys(batch, keys)
    union = batch if existing is None else existing.select(*batch.columns).unionByName(batch)
    return latest_per_key(union, keys)


def clean_fact(latest_perf: DataFrame, latest_kpis: DataFrame, employees_now: DataFrame, parts: Sequence[str] = ()) -> DataFrame:
    """One fact row per deduplicated employee-month, with that month's KPIs and current attributes.

    Deduplication has already reduced every employee to at most one row per
    calendar month, so no employee key can be hot in these joins (the
    placeholder id keeps one row per month) and plain equi-joins suffice.

    ``parts`` are columns of both monthly tables that follow from the month.  They lead the join's keys and are kept.
    """
    kpis = latest_kpis.select(*parts, *KPI_KEY, *KPI_COLUMNS)
    with_kpis = latest_perf.drop(VERSION_COLUMN).join(kpis, [*parts, *KPI_KEY], "left")
    attrs = employees_now.select("employee_id", *EMPLOYEE_ATTRIBUTES)
    return with_kpis.join(attrs, "employee_id", "left").select(*FACT_COLUMNS, *parts)


def employee_history(staged_employees: DataFrame) -> DataFrame:
    """Type-2 history of organisational attributes: one row per version with its validity interval.

    Snapshots are first reduced to one per (employee_id, Extracted_At); a
    version opens at the first snapshot and wherever the tracked values
    differ from the previous snapshot (nulls equal to nulls).
    """
    from pyspark.sql import Window

    snaps = (_non_null_keys(staged_employees, ["employee_id", VERSION_COLUMN])
             .groupBy("employee_id", VERSION_COLUMN)
             .agg(F.max(F.struct(*TRACKED_EMPLOYEE_COLUMNS)).alias("t")))
    by_time = Window.partitionBy("employee_id").orderBy(VERSION_COLUMN)
    starts = (snaps.withColumn("prev", F.lag("t").over(by_time))
              .where(F.col("prev").isNull() | ~F.col("t").eqNullSafe(F.col("prev"))))
    versions = starts.withColumn("valid_to", F.lead(VERSION_COLUMN).over(by_time))
    return versions.select(
        "employee_id", F.col(VERSION_COLUMN).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"t.{c}").alias(c) for c in TRACKED_EMPLOYEE_COLUMNS])


def history_as_of(history: DataFrame, on_date: dt.date = dt.date(2025, 1, 31)) -> DataFrame:
    """The version of each employee that held at the end (midnight UTC) of ``on_date``; later extracts don't matter."""
    end = F.lit(dt.datetime.combine(on_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    return (history.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
            .select("employee_id", "valid_from", *TRACKED_EMPLOYEE_COLUMNS))
