"""Latest-version tables and the analytics built on them against their reference SQL."""

import pytest

from shiftwise.operators import analytics_sql as sql
from shiftwise.plans import queries as q
from tests.compare import assert_same

CASES = [
    ("incremental_month_refresh", sql.INCREMENTAL_MONTH_REFRESH_SQL, False),
    ("upsert_role_kpis", sql.UPSERT_ROLE_KPIS_SQL, False),
    ("upsert_business_outcomes", sql.UPSERT_BUSINESS_OUTCOMES_SQL, False),
    ("upsert_dim_employee", sql.UPSERT_DIM_EMPLOYEE_SQL, False),
    ("clean_fact_employee_monthly", sql.CLEAN_FACT_EMPLOYEE_MONTHLY_SQL, False),
    ("scd2_employee_history", sql.SCD2_EMPLOYEE_HISTORY_SQL, False),
    ("turnover_by_store", sql.TURNOVER_BY_STORE_SQL, True),
    ("turnover_by_manager", sql.TURNOVER_BY_MANAGER_SQL, True),
    ("turnover_by_tenure_band", sql.TURNOVER_BY_TENURE_BAND_SQL, True),
    ("cohort_retention_by_hire_year", sql.COHORT_RETENTION_BY_HIRE_YEAR_SQL, True),
    ("leaver_tenure_summary", sql.LEAVER_TENURE_SUMMARY_SQL, True),
    ("salary_percentiles_by_level", sql.SALARY_PERCENTILES_BY_LEVEL_SQL, True),
    ("pay_gap_by_employment_type", sql.PAY_GAP_BY_EMPLOYMENT_TYPE_SQL, True),
    ("headcount_by_month_department", sql.HEADCOUNT_BY_MONTH_DEPARTMENT_SQL, True),
    ("rolling_attrition_by_department", sql.ROLLING_ATTRITION_BY_DEPARTMENT_SQL, True),
    ("manager_scorecard", sql.MANAGER_SCORECARD_SQL, True),
    ("manager_span_of_control", sql.MANAGER_SPAN_OF_CONTROL_SQL, True),
    ("reporting_chain_depth", sql.REPORTING_CHAIN_DEPTH_SQL, True),
    ("org_unit_headcount", sql.ORG_UNIT_HEADCOUNT_SQL, True),
    ("manager_cycle_detection", sql.MANAGER_CYCLE_DETECTION_SQL, True),
    ("overtime_absenteeism_by_department", sql.OVERTIME_ABSENTEEISM_BY_DEPARTMENT_SQL, True),
    ("promotion_rate_by_department_year", sql.PROMOTION_RATE_BY_DEPARTMENT_YEAR_SQL, True),
    ("bonus_by_performance_band", sql.BONUS_BY_PERFORMANCE_BAND_SQL, True),
    ("performance_rolling_3m", sql.PERFORMANCE_ROLLING_3M_SQL, False),
    ("performance_trend_by_employee", sql.PERFORMANCE_TREND_BY_EMPLOYEE_SQL, True),
    ("engagement_drop_alerts", sql.ENGAGEMENT_DROP_ALERTS_SQL, True),
    ("absenteeism_outliers", sql.ABSENTEEISM_OUTLIERS_SQL, True),
    ("department_month_over_month", sql.DEPARTMENT_MONTH_OVER_MONTH_SQL, True),
    ("performance_cube", sql.PERFORMANCE_CUBE_SQL, True),
    ("productivity_pivot_by_year", sql.PRODUCTIVITY_PIVOT_BY_YEAR_SQL, True),
    ("top_candidates_per_department", sql.TOP_CANDIDATES_PER_DEPARTMENT_SQL, True),
    ("store_rank_within_city", sql.STORE_RANK_WITHIN_CITY_SQL, True),
    ("store_yoy_sales_growth", sql.STORE_YOY_SALES_GROWTH_SQL, True),
    ("underperforming_store_months", sql.UNDERPERFORMING_STORE_MONTHS_SQL, True),
    ("revenue_per_employee_by_store", sql.REVENUE_PER_EMPLOYEE_BY_STORE_SQL, True),
    ("store_vs_staff_satisfaction", sql.STORE_VS_STAFF_SATISFACTION_SQL, True),
    ("top_stores_by_revenue", sql.TOP_STORES_BY_REVENUE_SQL, True),
    ("store_top_bottom_profile", sql.STORE_TOP_BOTTOM_PROFILE_SQL, False),
    ("compensation_cost_by_store_month", sql.COMPENSATION_COST_BY_STORE_MONTH_SQL, True),
    ("store_department_staffing", sql.STORE_DEPARTMENT_STAFFING_SQL, True),
    ("kpi_long_format", sql.KPI_LONG_FORMAT_SQL, False),
    ("kpi_stats_by_role_and_name", sql.KPI_STATS_BY_ROLE_AND_NAME_SQL, True),
    ("quarantine_raw_rows", sql.QUARANTINE_RAW_ROWS_SQL, False),
    ("duplicate_key_report", sql.DUPLICATE_KEY_REPORT_SQL, True),
    ("orphan_reference_report", sql.ORPHAN_REFERENCE_REPORT_SQL, True),
    ("late_arrival_report", sql.LATE_ARRIVAL_REPORT_SQL, True),
    ("employee_history_as_of", sql.EMPLOYEE_HISTORY_AS_OF_SQL, False),
    ("month_close_restatements", sql.MONTH_CLOSE_RESTATEMENTS_SQL, True),
    ("leaver_run_up", sql.LEAVER_RUN_UP_SQL, True),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, ordered):
    assert_same(getattr(q, name)(spark, sf001), sf001, query, ordered=ordered)


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, ordered):
    assert_same(getattr(q, name)(spark, odd), odd, query, ordered=ordered)
