"""Hand-built rows for the semantics that plain Spark calls get wrong.

All names, ids and values here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftwise.functions.bins import AGE_BANDS, label_bins
from shiftwise.functions.dates import parse_day_first_date, parse_year_month
from shiftwise.functions.flags import truthy_flag
from shiftwise.functions.numeric import exact_mean, half_even
from shiftwise.operators import model, views
from shiftwise.operators.staging import stage_business_outcomes, stage_employees
from shiftwise.sources.raw import RAW_TYPES, bind_raw


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_null_tokens_become_null(spark):
    raw = spark.createDataFrame([("STR1", "NA", "None", 1.0, 2.0, "", "1/2/2020")],
                                ", ".join(f"{n} {t}" for n, t in RAW_TYPES["stores"]))
    row = bind_raw(raw, "stores").first()
    assert row.Store_Name is None and row.City is None and row.Store_Type is None and row.Store_Id == "STR1"


def test_day_first_dates(spark):
    got = _one_col(spark, ["1/2/2020", "31/02/2020", "2020-01-01", "00/00/0000", None]).select(
        parse_day_first_date(F.col("c")).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2020, 2, 1), None, None, None, None]


def test_year_months(spark):
    got = _one_col(spark, ["2022-1", "2022-13", "2023-00", "13/2023", "bad", "2022-001", "2024-12"]).select(
        parse_year_month(F.col("c")).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2022, 1, 1), None, None, None, None, None, dt.date(2024, 12, 1)]


def test_flags_read_by_truthiness(spark):
    got = _one_col(spark, ["True", "False", "1", "0", None, "No", "n", "yes", "FALSE", "0.0"]).select(
        truthy_flag(F.col("c")).alias("f")).collect()
    assert [r.f for r in got] == [True, False, True, False, True, True, True, True, False, False]


def test_age_bands(spark):
    got = _one_col(spark, [0, 24, 25, 55, 99, 100, None], "int").select(
        label_bins(F.col("c"), AGE_BANDS).alias("b")).collect()
    assert [r.b for r in got] == ["<25", "<25", "25-34", "55+", "55+", None, None]


def test_training_buckets(spark):
    got = _one_col(spark, [0.0, 5.0, 5.5, 40.0, 200.0, 201.0, -1.0], "double").select(
        views.training_bucket(F.col("c")).alias("b")).collect()
    assert [r.b for r in got] == [None, "0-5h", "6-10h", "21-40h", "40h+", None, None]


def test_half_even_rounding(spark):
    got = _one_col(spark, [0.125, 0.375, 2.675, -0.125], "double").select(half_even(F.col("c"), 2).alias("r")).collect()
    assert [r.r for r in got] == [0.12, 0.38, 2.68, -0.12]


def test_mean_of_all_nulls_is_null_and_count_zero(spark):
    df = spark.createDataFrame([("a", None), ("a", None)], "k string, v double")
    row = df.groupBy("k").agg(exact_mean(F.col("v"), 3).alias("m"), F.count("v").alias("n")).first()
    assert row.m is None and row.n == 0


def _raw_employees(spark, rows):
    schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["employees"])
    return spark.createDataFrame(rows, schema)


def _employee(eid, exit_date=None, dept="Sales", salary=10.0, manager=None, level="Entry", extracted=None,
              hire="1/1/2020", age=30):
    return (eid, "Made Up", age, None, hire, exit_date, dept, "Role", level, "Full-time", salary, None, None, None,
            None, manager, None, None, extracted or dt.datetime(2025, 1, 2))


def test_active_status_and_tenure(spark):
    staged = stage_employees(_raw_employees(spark, [
        _employee("E1", exit_date="31/02/2002"), _employee("E2", exit_date="1/1/2030"),
        _employee("E3", hire=None)]), as_of="2025-01-01").orderBy("employee_id").collect()
    assert staged[0].is_active is True and staged[1].is_active is False
    assert staged[0].tenure_days == (dt.date(2025, 1, 1) - dt.date(2020, 1, 1)).days
    assert staged[1].tenure_days == (dt.date(2030, 1, 1) - dt.date(2020, 1, 1)).days
    assert staged[2].tenure_days is None


def test_turnover_department_without_leavers(spark):
    staged = stage_employees(_raw_employees(spark, [_employee("E1"), _employee("E2", dept=None)]))
    rows = views.v_turnover_by_department(staged).collect()
    assert [(r.department, r.total_employees, r.resigned_employees, r.turnover_rate_pct) for r in rows] == [
        ("Sales", 1, 0, 0.0)]


def test_salary_median_ignores_nulls(spark):
    staged = stage_employees(_raw_employees(spark, [_employee("E1", salary=10.0), _employee("E2", salary=20.0),
                                                    _employee("E3", salary=None)]))
    row = views.v_salary_by_job_level(staged).first()
    assert row.median_salary == 15.0 and row.employee_count == 2 and row.avg_salary == 15.0


def test_zero_sales_target_gives_null_percentage(spark):
    schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["business_outcomes"])
    raw = spark.createDataFrame([("S1", "D", "2022-01", 0, 10.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2022, 2, 1)),
                                 ("S1", "D", "2022-02", 100, 24332751.82, 1.0, 1.0, 1.0, 1.0, dt.datetime(2022, 3, 1))],
                                schema)
    rows = stage_business_outcomes(raw).orderBy("year_month").collect()
    assert rows[0].sales_achievement_pct is None
    assert rows[1].sales_achievement_pct == 24332751.82


def test_manager_attributes_come_from_smallest_reporting_employee(spark):
    staged = stage_employees(_raw_employees(spark, [
        _employee("E9", dept="Later", manager="M1"), _employee("E1", dept="First", manager="M1"),
        _employee("E5", dept="Middle", manager="M1")]))
    for parts in (1, 3):
        row = model.dim_manager(staged.repartition(parts)).first()
        assert row.manager_id == "M1" and row.department == "First"


def test_bad_months_join_each_other_and_duplicates_multiply(spark):
    perf_schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["monthly_performance"])
    kpi_schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["role_kpis"])
    ts = dt.datetime(2023, 1, 1)
    from shiftwise.operators.staging import stage_monthly_performance, stage_role_kpis
    perf = stage_monthly_performance(spark.createDataFrame([
        ("E1", "bad", 3.0, 1.0, 1.0, 1.0, "0", "0", 1.0, 1.0, 5.0, 5.0, 3.0, ts),
        ("E2", "2022-01", 4.0, 1.0, 1.0, 1.0, "0", "0", 1.0, 1.0, 5.0, 5.0, 3.0, ts),
        ("E3", "2022-01", 4.0, 1.0, 1.0, 1.0, "0", "0", 1.0, 1.0, 5.0, 5.0, 3.0, ts)], perf_schema))
    kpis = stage_role_kpis(spark.createDataFrame([
        ("E1", "13/2023", 1.0, "A", 2.0, "B", None, None, 1.5, ts),
        ("E2", "2022-1", 1.0, "A", 2.0, "B", None, None, 1.1, ts),
        ("E2", "2022-01", 1.0, "A", 2.0, "B", None, None, 1.2, ts)], kpi_schema))
    emp = stage_employees(_raw_employees(spark, [_employee("E1"), _employee("E2")]))
    fact = model.fact_employee_monthly(perf, kpis, emp)
    rows = sorted((r.employee_id, r.productivity_index) for r in fact.collect())
    assert rows == [("E1", 1.5), ("E2", 1.1), ("E2", 1.2), ("E3", None)]


def test_sorting_ties_by_key_and_nulls_last(spark):
    staged = stage_employees(_raw_employees(spark, [
        _employee("E1", dept="B"), _employee("E2", dept="A"), _employee("E3", dept="C", exit_date="1/1/2021")]))
    rows = views.v_turnover_by_department(staged).collect()
    assert [r.department for r in rows] == ["C", "A", "B"]


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("name", ["v_satisfaction_by_department", "v_promotion_candidates", "dim_manager",
                                  "incremental_month_refresh", "scd2_employee_history", "performance_cube",
                                  "audit_sample_by_department"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, parts, name):
    from shiftwise.plans import queries as q
    base = getattr(q, name)(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        again = getattr(q, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    if name in ("dim_manager", "incremental_month_refresh", "scd2_employee_history"):
        base, again = sorted(base), sorted(again)
    assert base == again


def test_hot_employee_is_split_by_adaptive_execution(spark, sf001):
    from shiftwise.plans import queries as q
    from tests.test_plans import _plan
    lowered = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
               "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.adaptive.forceOptimizeSkewedJoin": "true", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k, None) for k in lowered}
    for k, v in lowered.items():
        spark.conf.set(k, v)
    try:
        fact = q.fact_employee_monthly(spark, sf001)
        fact.collect()
        assert "skew=true" in _plan(fact)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_nan_and_very_large_measures(spark):
    from shiftwise.functions.numeric import exact_mean
    from shiftwise.sources.raw import bind_raw
    schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["stores"])
    rows = bind_raw(spark.createDataFrame([("S1", "a", "c", float("nan"), 4.0, "Regular", None), ("S2", "b", "c", 2e12, 4.0, None, None)],
                                          schema), "stores")
    assert rows.agg(exact_mean(F.col("City_Latitude"))).first()[0] == 2e12


def test_views_account_for_every_row_on_clean_input(spark, sf001):
    from shiftwise.plans import queries as q
    fact = q.fact_employee_monthly(spark, sf001).where(
        "year_month IS NOT NULL AND department IS NOT NULL AND job_role IS NOT NULL AND age_band IS NOT NULL "
        "AND performance_rating IS NOT NULL").cache()
    rows = fact.count()
    assert rows > 0
    assert views.v_performance_by_month(fact).agg(F.sum("employee_count")).first()[0] == rows
    for view in (views.v_satisfaction_by_department, views.v_productivity_by_role, views.v_age_vs_performance):
        assert view(fact).agg(F.sum("employee_months")).first()[0] == rows
    emp = q.stage_employees(spark, sf001).where(
        "department IS NOT NULL AND job_level IS NOT NULL AND base_salary_annual IS NOT NULL").cache()
    total = emp.count()
    assert views.v_turnover_by_department(emp).agg(F.sum("total_employees")).first()[0] == total
    assert views.v_salary_by_job_level(emp).agg(F.sum("employee_count")).first()[0] == total
    fact.unpersist()
    emp.unpersist()
