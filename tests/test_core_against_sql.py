"""The staging layer, the star schema and the ten views against their reference SQL."""

import pytest

from shiftwise.operators import model_sql, staging_sql
from shiftwise.plans import queries as q
from tests.compare import assert_same

CASES = [
    ("load_employees", staging_sql.RAW_EMPLOYEES_SQL, False),
    ("load_stores", staging_sql.RAW_STORES_SQL, False),
    ("load_monthly_performance", staging_sql.RAW_MONTHLY_PERFORMANCE_SQL, False),
    ("load_role_kpis", staging_sql.RAW_ROLE_KPIS_SQL, False),
    ("load_business_outcomes", staging_sql.RAW_BUSINESS_OUTCOMES_SQL, False),
    ("stage_employees", staging_sql.STAGED_EMPLOYEES_SQL, False),
    ("stage_stores", staging_sql.STAGED_STORES_SQL, False),
    ("stage_monthly_performance", staging_sql.STAGED_MONTHLY_PERFORMANCE_SQL, False),
    ("stage_role_kpis", staging_sql.STAGED_ROLE_KPIS_SQL, False),
    ("stage_business_outcomes", staging_sql.STAGED_BUSINESS_OUTCOMES_SQL, False),
    ("dim_employee", model_sql.DIM_EMPLOYEE_SQL, False),
    ("dim_store", model_sql.DIM_STORE_SQL, False),
    ("dim_manager", model_sql.DIM_MANAGER_SQL, False),
    ("dim_date", model_sql.DIM_DATE_SQL, True),
    ("dim_date_spine", model_sql.DIM_DATE_SPINE_SQL, True),
    ("fact_employee_monthly", model_sql.FACT_EMPLOYEE_MONTHLY_SQL, False),
    ("v_turnover_by_department", model_sql.TURNOVER_BY_DEPARTMENT_SQL, True),
    ("v_salary_by_job_level", model_sql.SALARY_BY_JOB_LEVEL_SQL, True),
    ("v_performance_by_month", model_sql.PERFORMANCE_BY_MONTH_SQL, True),
    ("v_manager_team_performance", model_sql.MANAGER_TEAM_PERFORMANCE_SQL, True),
    ("v_training_vs_performance", model_sql.TRAINING_VS_PERFORMANCE_SQL, True),
    ("v_store_revenue", model_sql.STORE_REVENUE_SQL, True),
    ("v_satisfaction_by_department", model_sql.SATISFACTION_BY_DEPARTMENT_SQL, True),
    ("v_productivity_by_role", model_sql.PRODUCTIVITY_BY_ROLE_SQL, True),
    ("v_promotion_candidates", model_sql.PROMOTION_CANDIDATES_SQL, True),
    ("v_age_vs_performance", model_sql.AGE_VS_PERFORMANCE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, ordered):
    assert_same(getattr(q, name)(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql, ordered):
    assert_same(getattr(q, name)(spark, odd), odd, sql, ordered=ordered)
