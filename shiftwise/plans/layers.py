"""Layer jobs: staging, analytics, the full refresh, its restart and the BI export.

Tables are published through ``sources.tables.TableStore``: each write is a
new version folder made visible by one atomic commit record, so readers
never see a half-written table and a rerun fully replaces what readers
see.  Each commit carries a fingerprint of the raw inputs; a restarted
refresh keeps every table already committed with the same fingerprint and
rebuilds only the rest.

The fact is written once and the views that derive from it read the
written copy, so its two joins run a single time per refresh.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise import __version__
from shiftwise.operators import model, views
from shiftwise.operators.staging import DEFAULT_AS_OF, stage_table
from shiftwise.session import JOIN_CONF, session_like
from shiftwise.sources.raw import RAW_TABLES, find_raw, read_raw
from shiftwise.sources.tables import TableStore

ANALYTICS_TABLES = (
    "dim_employee", "dim_store", "dim_manager", "dim_date", "fact_employee_monthly",
    "v_turnover_by_department", "v_salary_by_job_level", "v_performance_by_month",
    "v_manager_team_performance", "v_training_vs_performance", "v_store_revenue",
    "v_satisfaction_by_department", "v_productivity_by_role", "v_promotion_candidates",
    "v_age_vs_performance",
)

# Row order of each sorted table, re-applied to its CSV copy: (column, descending).
CSV_ORDER = {
    "dim_date": [("year_month", False)],
    "v_turnover_by_department": [("turnover_rate_pct", True), ("department", False)],
    "v_salary_by_job_level": [("job_level", False), ("avg_salary", True), ("department", False)],
    "v_performance_by_month": [("year_month", False)],
    "v_manager_team_performance": [("avg_performance", True), ("manager_id", False)],
    "v_training_vs_performance": [("training_bucket", False)],
    "v_store_revenue": [("total_sales_actual", True), ("store_id", False)],
    "v_satisfaction_by_department": [("avg_satisfaction", True), ("department", False)],
    "v_productivity_by_role": [("avg_productivity", True), ("job_role", False)],
    "v_promotion_candidates": [("promotion_score", True)] + [
        (c, False) for c in ("employee_id", "full_name", "department", "job_role", "job_level", "base_salary_annual")],
    "v_age_vs_performance": [("age_band", False)],
}


# How each analytics table is made from the staged tables and, for most views, the written fact.
BUILDERS = {
    "dim_employee": lambda t: model.dim_employee(t["employees"]),
    "dim_store": lambda t: model.dim_store(t["stores"]),
    "dim_manager": lambda t: model.dim_manager(t["employees"]),
    "dim_date": lambda t: model.dim_date(t["monthly_performance"]),
    "fact_employee_monthly": lambda t: model.fact_employee_monthly(t["monthly_performance"], t["role_kpis"], t["employees"]),
    "v_turnover_by_department": lambda t: views.v_turnover_by_department(t["employees"]),
    "v_salary_by_job_level": lambda t: views.v_salary_by_job_level(t["employees"]),
    "v_performance_by_month": lambda t: views.v_performance_by_month(t["fact_employee_monthly"]),
    "v_manager_team_performance": lambda t: views.v_manager_team_performance(t["fact_employee_monthly"], t["employees"]),
    "v_training_vs_performance": lambda t: views.v_training_vs_performance(t["fact_employee_monthly"]),
    "v_store_revenue": lambda t: views.v_store_revenue(t["business_outcomes"], t["stores"]),
    "v_satisfaction_by_department": lambda t: views.v_satisfaction_by_department(t["fact_employee_monthly"]),
    "v_productivity_by_role": lambda t: views.v_productivity_by_role(t["fact_employee_monthly"]),
    "v_promotion_candidates": lambda t: views.v_promotion_candidates(t["fact_employee_monthly"], t["employees"]),
    "v_age_vs_performance": lambda t: views.v_age_vs_performance(t["fact_employee_monthly"]),
}


def build_table(name: str, staged: dict[str, DataFrame]) -> DataFrame:
    """One of the twenty tables of the two layers, from the staged tables."""
    if name in staged:
        return staged[name]
    return BUILDERS[name]({**staged, "fact_employee_monthly": BUILDERS["fact_employee_monthly"](staged)})


def csv_order(name: str) -> list | None:
    """Sort columns for the CSV copy of ``name`` (nulls last), or None when it is unordered."""
    spec = CSV_ORDER.get(name)
    if spec is None:
        return None
    return [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in spec]


def csv_copy(name: str) -> dict:
    """How ``TableStore.publish`` makes the CSV copy of ``name``.

    Reports are sorted plain text.  The others hold a row per employee, store or month, and as plain
    text would take most of what a refresh writes, so they are compressed; ``export_bi_csv`` writes all as plain text.
    """
    order = csv_order(name)
    return {"csv_order": order, "csv_compression": "none" if order else "gzip"}


def _summary(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def input_fingerprint(spark: SparkSession, raw_dir: str, as_of=DEFAULT_AS_OF, tables=RAW_TABLES) -> str:
    """Hash of the raw files (paths, sizes, modification times), ``as_of`` and the library version."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(find_raw(spark, raw_dir, table))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    body = json.dumps({"files": sorted(entries), "as_of": str(as_of), "version": __version__}, sort_keys=True)
    return hashlib.sha256(body.encode("utf-8")).hexdigest()


def _publish(store: TableStore, name: str, df: DataFrame, fingerprint: str | None, resume: bool) -> int:
    if resume and fingerprint is not None:
        current = store.current(name)
        if current is not None and current.get("fingerprint") == fingerprint:
            return int(current["row_count"])
    record = store.publish(name, df, fingerprint=fingerprint, **csv_copy(name))
    return int(record["row_count"])


def _publish_all(store: TableStore, tables: list[tuple[str, DataFrame]], fingerprint: str | None, resume: bool,
                 parallelism: int) -> list[tuple[str, int]]:
    """Publish independent tables as concurrent Spark jobs; rows keep the given order."""
    if parallelism <= 1:
        return [(name, _publish(store, name, df, fingerprint, resume)) for name, df in tables]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tables))) as pool:
        futures = [(name, pool.submit(_publish, store, name, df, fingerprint, resume)) for name, df in tables]
        return [(name, f.result()) for name, f in futures]


DEFAULT_PARALLELISM = 8


def build_staging_layer(
    spark: SparkSession,
    raw_dir: str,
    staging_root: str,
    as_of=DEFAULT_AS_OF,
    *,
    fingerprint: str | None = None,
    resume: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Stage the five raw extracts and publish them (Parquet and CSV); one summary row per table.

    The five tables are independent, so they are written as concurrent
    Spark jobs that share the cluster.
    """
    store = TableStore(spark, staging_root)
    tables = [(t, stage_table(t, read_raw(spark, find_raw(spark, raw_dir, t), t), as_of)) for t in RAW_TABLES]
    return _summary(spark, _publish_all(store, tables, fingerprint, resume, parallelism))


def build_analytics_layer(
    spark: SparkSession,
    staging_root: str,
    analytics_root: str,
    *,
    fingerprint: str | None = None,
    resume: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Build and publish the four dimensions, the fact and the ten views from published staged tables.

    Dimensions and the fact are written first (concurrently); the views
    then read the written fact and are written concurrently as well.
    """
    session = session_like(spark, JOIN_CONF)
    staged, out = TableStore(session, staging_root), TableStore(session, analytics_root)
    tables = {t: staged.read(t) for t in RAW_TABLES}

    def publish(names) -> list[tuple[str, int]]:
        return _publish_all(out, [(n, BUILDERS[n](tables)) for n in names], fingerprint, resume, parallelism)

    first = publish(ANALYTICS_TABLES[:5])
    tables["fact_employee_monthly"] = out.read("fact_employee_monthly")
    second = publish(ANALYTICS_TABLES[5:])
    return _summary(spark, first + second)


def refresh_all(
    spark: SparkSession,
    raw_dir: str,
    staging_root: str,
    analytics_root: str,
    as_of=DEFAULT_AS_OF,
    *,
    resume: bool = False,
) -> DataFrame:
    """Stage the raw extracts, then build the analytics layer on them; 20 summary rows."""
    fingerprint = input_fingerprint(spark, raw_dir, as_of)
    staged = build_staging_layer(spark, raw_dir, staging_root, as_of, fingerprint=fingerprint, resume=resume)
    analytics = build_analytics_layer(spark, staging_root, analytics_root, fingerprint=fingerprint, resume=resume)
    return staged.unionByName(analytics)


def refresh_restart(
    spark: SparkSession,
    raw_dir: str,
    staging_root: str,
    analytics_root: str,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Finish a full refresh that was stopped part-way.

    Tables already committed from the same inputs are kept; every other
    table (never committed, committed from other inputs, or left as an
    uncommitted folder) is rebuilt and committed whole.
    """
    return refresh_all(spark, raw_dir, staging_root, analytics_root, as_of, resume=True)


def table_report(spark: SparkSession, staging_root: str, analytics_root: str) -> DataFrame:
    """Rows and null values (summed over all columns) of each of the twenty published tables."""
    frames = []
    for root, names in ((staging_root, RAW_TABLES), (analytics_root, ANALYTICS_TABLES)):
        store = TableStore(spark, root)
        for name in names:
            df = store.read(name)
            filled = reduce(add, [F.count(F.col(f"`{c}`")) for c in df.columns])
            frames.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                 (F.count(F.lit(1)) * len(df.columns) - filled).alias("null_count")))
    return reduce(DataFrame.unionByName, frames)


def export_bi_csv(spark: SparkSession, analytics_root: str, export_root: str, tables=ANALYTICS_TABLES) -> DataFrame:
    """Export analytics tables as CSV for reporting tools; one row per table with its data rows.

    Each export is a new version under ``export_root/<table>/`` made visible
    by a commit record, so a rerun replaces what readers see.
    """
    source = TableStore(spark, analytics_root)
    target = TableStore(spark, export_root)
    rows = []
    for name in tables:
        rows_in_table = int(source.current(name)["row_count"])
        target.publish_csv(name, source.read(name), row_count=rows_in_table, csv_order=csv_order(name))
        rows.append((name, rows_in_table))
    return _summary(spark, rows)


def publish_quarantine(spark: SparkSession, raw_dir: str, root: str, name: str = "quarantined_raw_rows") -> DataFrame:
    """Publish the raw rows that break validity rules, with the rule broken, as their own table.

    Staging still keeps every row; this table lets readers hold the listed
    rows out or flag them.  Returns one summary row.
    """
    from shiftwise.operators.quality import quarantine_raw_rows

    raw_tables = {t: read_raw(spark, find_raw(spark, raw_dir, t), t) for t in RAW_TABLES}
    record = TableStore(spark, root).publish(name, quarantine_raw_rows(raw_tables))
    return _summary(spark, [(name, int(record["row_count"]))])
