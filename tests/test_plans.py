"""Physical plans: no cartesian products, nested-loop joins or Python UDFs; pruning reaches the scan."""

import contextlib
import io
import re

import pytest

from shiftwise.operators import dedup
from shiftwise.plans import incremental
from shiftwise.plans import queries as q
from shiftwise.plans.inputs import raw
from shiftwise.session import JOIN_CONF, session_like
from shiftwise.sources.partitioned import FOLDER, PartRewrite, prepare_latest

PURE_QUERIES = [
    "stage_employees", "dim_manager", "dim_date_spine", "fact_employee_monthly", "v_turnover_by_department",
    "v_salary_by_job_level", "v_performance_by_month", "v_manager_team_performance", "v_training_vs_performance",
    "v_store_revenue", "v_satisfaction_by_department", "v_productivity_by_role", "v_promotion_candidates",
    "v_age_vs_performance", "incremental_month_refresh", "clean_fact_employee_monthly", "scd2_employee_history",
    "turnover_by_store", "turnover_by_manager", "cohort_retention_by_hire_year", "salary_percentiles_by_level",
    "pay_gap_by_employment_type", "manager_scorecard", "performance_rolling_3m", "engagement_drop_alerts",
    "absenteeism_outliers", "department_month_over_month", "performance_cube", "productivity_pivot_by_year",
    "audit_sample_by_department", "top_candidates_per_department", "store_rank_within_city",
    "store_vs_staff_satisfaction", "compensation_cost_by_store_month", "kpi_stats_by_role_and_name",
    "quarantine_raw_rows", "column_profile", "duplicate_key_report", "orphan_reference_report",
    "late_arrival_report",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df, mode=None):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode) if mode else df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_QUERIES)
def test_no_cartesian_or_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(q, name)(spark, sf0001))
    assert not [w for w in FORBIDDEN if w in plan]


def test_view_reads_only_needed_columns(spark, sf0001):
    plan = _plan(q.v_performance_by_month(spark, sf0001), "formatted")
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    perf = [s for s in schemas if "Performance_Rating" in s]
    assert perf and all("Monthly_Bonus" not in s and "Engagement_Index" not in s for s in perf)


def test_top_k_per_group_limits_before_shuffle(spark, sf0001):
    plan = _plan(q.top_candidates_per_department(spark, sf0001))
    assert "WindowGroupLimit" in plan


def _shuffles(spark, make, columns):
    """How many shuffles by ``columns`` (a pattern) ``make()`` takes when no table is small enough for a broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return len(re.findall(rf"Exchange hashpartitioning\({columns}#", make()._jdf.queryExecution().executedPlan().toString()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merged_months_are_written_where_they_are_merged(spark, sf0001, scratch):
    batch = q.stage_monthly_performance(spark, sf0001).where("year_month is not null")
    merge = prepare_latest(spark, f"{scratch}/latest", batch, dedup.PERFORMANCE_KEY)
    assert FOLDER in merge.build(merge.parts).columns  # else all rows would be shuffled again
    assert _shuffles(spark, lambda: merge.build(merge.parts), FOLDER) == 1


def test_clean_fact_is_written_where_it_is_joined(spark, sf0001, scratch, monkeypatch):
    for table in ("monthly_performance", "role_kpis"):
        incremental.merge_batch(spark, scratch, table, raw(spark, sf0001, table))
    incremental.merge_employee_batch(spark, scratch, raw(spark, sf0001, "employees"))
    made = []
    monkeypatch.setattr(incremental, "PartRewrite", lambda *args: made.append(PartRewrite(*args)) or made[0])
    monkeypatch.setattr(incremental, "session_like", lambda like, settings: session_like(
        like, {**settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}))
    incremental.refresh_clean_fact(spark, scratch, f"{scratch}/fact")
    rows = made[0].build(made[0].parts)
    assert FOLDER in rows.columns
    assert _shuffles(spark, lambda: rows, "employee_id") == 3  # one for each input


def test_clean_fact_is_written_in_the_order_of_its_join(spark, sf0001, scratch, monkeypatch):
    for table in ("monthly_performance", "role_kpis"):
        incremental.merge_batch(spark, scratch, table, raw(spark, sf0001, table))
    incremental.merge_employee_batch(spark, scratch, raw(spark, sf0001, "employees"))
    made = []
    monkeypatch.setattr(incremental, "PartRewrite", lambda *args: made.append(PartRewrite(*args)) or made[0])
    monkeypatch.setattr(incremental, "session_like", lambda like, settings: session_like(
        like, {**settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}))
    incremental.refresh_clean_fact(spark, scratch, f"{scratch}/fact")
    written = made[0].build(made[0].parts).sortWithinPartitions(FOLDER)
    # Performance and KPI rows are sorted for their join; the wide rows of the fact never are.
    assert len(re.findall(r"\bSort \[", written._jdf.queryExecution().executedPlan().toString())) == 2


def test_one_shuffle_serves_both_joins_of_the_fact(spark, sf0001):
    session = session_like(spark, {**JOIN_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert _shuffles(session, lambda: q.fact_employee_monthly(session, sf0001), r"employee_id#\d+, __\w+") == 3  # one for each input
    assert sorted(map(str, q.fact_employee_monthly(session, sf0001).collect())) == sorted(map(str, q.fact_employee_monthly(spark, sf0001).collect()))
