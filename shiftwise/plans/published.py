"""Catalog queries that publish their table before returning it.

Each function takes ``(spark, raw_dir)``, builds one table from the raw
extracts, publishes it under a fresh folder in ``spark.checkpoint.dir`` and
returns the published rows.  Plain tables go out as Parquet and CSV; latest-version
tables go through the batch merges, which hold out rows with incomplete keys.
``plans.queries`` has the same tables as lazy results to build on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import conform, quality, release
from shiftwise.operators.staging import DEFAULT_AS_OF
from shiftwise.operators.totals import AVERAGED_VIEWS, view_from_totals
from shiftwise.plans import incremental, layers, queries, retention
from shiftwise.plans.changes import view_figures
from shiftwise.plans.inputs import raw, staged
from shiftwise.session import run_folder
from shiftwise.sources.partitioned import read_partitioned
from shiftwise.sources.raw import RAW_TABLES, find_raw, read_extract
from shiftwise.sources.tables import TableStore


def publish_table(spark: SparkSession, raw_dir: str, root: str, name: str) -> DataFrame:
    """Build the table ``name`` of ``plans.queries``, publish it under ``root`` as Parquet and CSV, and read it back in order."""
    store, order = TableStore(spark, root), layers.csv_order(name)
    store.publish(name, getattr(queries, name)(spark, raw_dir), **layers.csv_copy(name))
    rows = store.read(name)
    return rows.orderBy(*order) if order else rows


def _publishing(name: str):
    def query(spark: SparkSession, raw_dir: str) -> DataFrame:
        return publish_table(spark, raw_dir, run_folder(spark, "tables"), name)
    query.__name__ = name
    query.__doc__ = f"Publish {name} as Parquet and CSV and return the published rows."
    return query


stage_employees = _publishing("stage_employees")
stage_stores = _publishing("stage_stores")
stage_monthly_performance = _publishing("stage_monthly_performance")
stage_role_kpis = _publishing("stage_role_kpis")
stage_business_outcomes = _publishing("stage_business_outcomes")
dim_employee = _publishing("dim_employee")
dim_store = _publishing("dim_store")
dim_manager = _publishing("dim_manager")
dim_date = _publishing("dim_date")
fact_employee_monthly = _publishing("fact_employee_monthly")
v_turnover_by_department = _publishing("v_turnover_by_department")
v_salary_by_job_level = _publishing("v_salary_by_job_level")
v_performance_by_month = _publishing("v_performance_by_month")
v_manager_team_performance = _publishing("v_manager_team_performance")
v_training_vs_performance = _publishing("v_training_vs_performance")
v_store_revenue = _publishing("v_store_revenue")
v_satisfaction_by_department = _publishing("v_satisfaction_by_department")
v_productivity_by_role = _publishing("v_productivity_by_role")
v_promotion_candidates = _publishing("v_promotion_candidates")
v_age_vs_performance = _publishing("v_age_vs_performance")
quarantine_raw_rows = _publishing("quarantine_raw_rows")
drilldown_totals = _publishing("drilldown_totals")


def _merged(spark: SparkSession, raw_dir: str, root: str, table: str) -> DataFrame:
    return incremental.merge_batch(spark, root, table, raw(spark, raw_dir, table))


def clean_fact_employee_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge all extracts into their latest versions and write the clean fact by month."""
    root = run_folder(spark, "clean-fact")
    incremental.merge_employee_batch(spark, root, raw(spark, raw_dir, "employees"))
    _merged(spark, raw_dir, root, "role_kpis")
    months = _merged(spark, raw_dir, root, "monthly_performance")
    incremental.refresh_clean_fact(spark, root, f"{root}/clean_fact", months)
    return read_partitioned(spark, f"{root}/clean_fact")


def incremental_month_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the performance extract by employee and month, then rebuild the clean fact for the touched months."""
    root = run_folder(spark, "month-refresh")
    incremental.merge_employee_batch(spark, root, raw(spark, raw_dir, "employees"))
    _merged(spark, raw_dir, root, "role_kpis")
    months = _merged(spark, raw_dir, root, "monthly_performance")
    incremental.refresh_clean_fact(spark, root, f"{root}/clean_fact", months)
    return incremental.read_latest(spark, root, "monthly_performance")


def upsert_role_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the KPI extract into its latest-version table."""
    root = run_folder(spark, "kpis")
    _merged(spark, raw_dir, root, "role_kpis")
    return incremental.read_latest(spark, root, "role_kpis")


def upsert_business_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the outcomes extract into its latest-version table."""
    root = run_folder(spark, "outcomes")
    _merged(spark, raw_dir, root, "business_outcomes")
    return incremental.read_latest(spark, root, "business_outcomes")


def upsert_dim_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the employee extract into the current employee dimension."""
    root = run_folder(spark, "employees")
    incremental.merge_employee_batch(spark, root, raw(spark, raw_dir, "employees"))
    return TableStore(spark, root).read("employees_current")


def scd2_employee_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the employee extract into the type-2 history."""
    root = run_folder(spark, "history")
    incremental.merge_employee_batch(spark, root, raw(spark, raw_dir, "employees"))
    return TableStore(spark, root).read("employee_history")


def concurrent_extract_merge(spark: SparkSession, raw_dir: str, backfill_from: str = "2024-07-01 00:00:00+00:00") -> DataFrame:
    """Two jobs merge a regular and a backfill batch into the same tables, each unaware of the other; count what is left of each.

    Both jobs write their merge of a table before either publishes it, and the
    second to publish merges again what the first one changed.  The backfill batch holds the rows
    extracted from ``backfill_from`` on.
    """
    root = run_folder(spark, "concurrent-merge")
    late = F.col("Extracted_At") >= F.lit(backfill_from).cast("timestamp")
    counts = []
    for table in incremental.LATEST_TABLES:
        rows = raw(spark, raw_dir, table)
        merges = [incremental.BatchMerge(spark, root, table, rows.where(batch)) for batch in (~late, late)]
        for merge in merges:
            merge.publish()
        counts.append(incremental.read_latest(spark, root, table).groupBy(F.lit(table).alias("table_name"), "year_month").agg(
            F.count_if(~late).alias("regular_rows"), F.count_if(late).alias("backfill_rows")))
    return reduce(DataFrame.unionByName, counts)


def refreshed_month_views(spark: SparkSession, raw_dir: str, backfill_from: str = "2024-07-01 00:00:00+00:00") -> DataFrame:
    """The averaged views' figures over deduplicated employee-months, kept up to date by month totals.

    The rows extracted from ``backfill_from`` on arrive as a second batch, after which clean fact and totals are
    recomputed for the months it touches only.
    """
    root = run_folder(spark, "month-totals")
    incremental.merge_employee_batch(spark, root, raw(spark, raw_dir, "employees"))
    _merged(spark, raw_dir, root, "role_kpis")
    rows, late = raw(spark, raw_dir, "monthly_performance"), F.col("Extracted_At") >= F.lit(backfill_from).cast("timestamp")
    for batch in (~late, late):
        months = incremental.merge_batch(spark, root, "monthly_performance", rows.where(batch))
        incremental.refresh_clean_fact(spark, root, f"{root}/clean_fact", months)
        incremental.refresh_month_totals(spark, f"{root}/clean_fact", f"{root}/month_totals", months)
    totals = read_partitioned(spark, f"{root}/month_totals")
    return view_figures({name: view_from_totals(totals, name) for name in AVERAGED_VIEWS})


def anonymised_release(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    """Publish employee-months without ids, names and people whose profile fewer than ``k`` share."""
    store = TableStore(spark, run_folder(spark, "release"))
    fact = queries.clean_fact_employee_monthly(spark, raw_dir)
    store.publish("employee_months", release.anonymised_release(fact, k), with_csv=False)
    return store.read("employee_months")


def publish_one_table(spark: SparkSession, raw_dir: str, root: str | None = None, name: str = "dim_employee",
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish one of the twenty tables of the refresh by name and return the rows of its CSV copy.

    Other tables under ``root`` (default: a new folder) stay as they are.  An
    unknown name is an error and writes nothing.
    """
    if name not in (*RAW_TABLES, *layers.ANALYTICS_TABLES):
        raise ValueError(f"no table is called {name!r}")
    store, order = TableStore(spark, root or run_folder(spark, "tables")), layers.csv_order(name)
    store.publish(name, layers.build_table(name, {t: staged(spark, raw_dir, t, as_of) for t in RAW_TABLES}), **layers.csv_copy(name))
    rows = store.read_csv(name)
    return rows.orderBy(*order) if order else rows


def stage_layer_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the raw rows that staging can't key, and their number per table and reason."""
    store = TableStore(spark, run_folder(spark, "unkeyed"))
    store.publish("unkeyed_rows", quality.unkeyed_rows(
        {t: read_extract(spark, find_raw(spark, raw_dir, t)) for t in RAW_TABLES}))
    rows = store.read("unkeyed_rows")
    store.publish("unkeyed_row_counts", rows.groupBy("table_name", "reason").count().withColumnRenamed("count", "row_count"))
    return rows


def conform_staged_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish employees and outcomes with repaired store ids and departments; return the repairs."""
    store = TableStore(spark, run_folder(spark, "conformed"))
    tables = {t: staged(spark, raw_dir, t) for t in ("employees", "business_outcomes")}
    store.publish("key_repairs", conform.key_repairs(*tables.values(), staged(spark, raw_dir, "stores")))
    repairs = store.read("key_repairs")
    for name, df in tables.items():
        store.publish(name, conform.repair_keys(df, repairs, name))
    return repairs


def erase_expired_leavers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the staged tables without employees who left over two years ago; return what was erased."""
    tables = {t: staged(spark, raw_dir, t) for t in retention.PERSONAL_TABLES}
    return retention.erase_expired_leavers(spark, tables, run_folder(spark, "erased"))
