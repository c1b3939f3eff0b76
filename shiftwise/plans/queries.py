"""Queries runnable as ``f(spark, raw_dir)``: each reads the raw extracts in
``raw_dir`` (``<table>.parquet``), stages them and returns a lazy DataFrame.

Jobs that publish tables write under a fresh folder in the session's
``spark.checkpoint.dir`` and return one row per table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftwise.operators import (
    conform,
    dedup,
    delivery,
    hierarchy,
    kpis,
    learning,
    model,
    performance,
    quality,
    staging,
    stores,
    totals,
    views,
    workforce,
)
from shiftwise.plans import layers
from shiftwise.plans.inputs import raw, staged
from shiftwise.session import run_folder
from shiftwise.sources.tables import TableStore
from shiftwise.streaming import jobs
from shiftwise.sources.raw import RAW_TABLES


# -- staging ---------------------------------------------------------------
def stage_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_employees(raw(spark, raw_dir, "employees"))


def stage_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_stores(raw(spark, raw_dir, "stores"))


def stage_monthly_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_monthly_performance(raw(spark, raw_dir, "monthly_performance"))


def stage_role_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_role_kpis(raw(spark, raw_dir, "role_kpis"))


def stage_business_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stage_business_outcomes(raw(spark, raw_dir, "business_outcomes"))


# -- star schema -----------------------------------------------------------
def dim_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.dim_employee(staged(spark, raw_dir, "employees"))


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.dim_store(staged(spark, raw_dir, "stores"))


def dim_manager(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.dim_manager(staged(spark, raw_dir, "employees"))


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.dim_date(staged(spark, raw_dir, "monthly_performance"))


def dim_date_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.dim_date_spine(staged(spark, raw_dir, "monthly_performance"))


def fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.fact_employee_monthly(
        staged(spark, raw_dir, "monthly_performance"),
        staged(spark, raw_dir, "role_kpis"),
        staged(spark, raw_dir, "employees"))


fact_employee_monthly = fact


# -- views -----------------------------------------------------------------
def v_turnover_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_turnover_by_department(staged(spark, raw_dir, "employees"))


def v_salary_by_job_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_salary_by_job_level(staged(spark, raw_dir, "employees"))


def v_performance_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_performance_by_month(fact(spark, raw_dir))


def v_manager_team_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_manager_team_performance(fact(spark, raw_dir), staged(spark, raw_dir, "employees"))


def v_training_vs_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_training_vs_performance(fact(spark, raw_dir))


def v_store_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_store_revenue(staged(spark, raw_dir, "business_outcomes"), staged(spark, raw_dir, "stores"))


def v_satisfaction_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_satisfaction_by_department(fact(spark, raw_dir))


def v_productivity_by_role(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_productivity_by_role(fact(spark, raw_dir))


def v_promotion_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_promotion_candidates(fact(spark, raw_dir), staged(spark, raw_dir, "employees"))


def v_age_vs_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return views.v_age_vs_performance(fact(spark, raw_dir))


# -- latest versions and the clean fact ------------------------------------
def incremental_month_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.latest_performance(staged(spark, raw_dir, "monthly_performance"))


def upsert_role_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.latest_role_kpis(staged(spark, raw_dir, "role_kpis"))


def upsert_business_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.latest_business_outcomes(staged(spark, raw_dir, "business_outcomes"))


def upsert_dim_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.current_employees(staged(spark, raw_dir, "employees"))


def scd2_employee_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.employee_history(staged(spark, raw_dir, "employees"))


def employee_history_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.history_as_of(scd2_employee_history(spark, raw_dir))


def clean_fact_employee_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dedup.clean_fact(incremental_month_refresh(spark, raw_dir), upsert_role_kpis(spark, raw_dir),
                            upsert_dim_employee(spark, raw_dir))


# -- workforce ---------------------------------------------------------------
def _stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staged(spark, raw_dir, "stores")


def turnover_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.turnover_by_store(upsert_dim_employee(spark, raw_dir), _stores(spark, raw_dir))


def turnover_by_manager(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.turnover_by_manager(upsert_dim_employee(spark, raw_dir))


def turnover_by_tenure_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.turnover_by_tenure_band(upsert_dim_employee(spark, raw_dir))


def cohort_retention_by_hire_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.cohort_retention_by_hire_year(upsert_dim_employee(spark, raw_dir))


def leaver_tenure_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.leaver_tenure_summary(upsert_dim_employee(spark, raw_dir))


def salary_percentiles_by_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.salary_percentiles_by_level(upsert_dim_employee(spark, raw_dir))


def approx_salary_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.approx_salary_quantiles(upsert_dim_employee(spark, raw_dir))


def pay_gap_by_employment_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.pay_gap_by_employment_type(upsert_dim_employee(spark, raw_dir))


def headcount_by_month_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.headcount_by_month_department(upsert_dim_employee(spark, raw_dir), dim_date_spine(spark, raw_dir))


def rolling_attrition_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.rolling_attrition_by_department(headcount_by_month_department(spark, raw_dir))


def manager_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.manager_scorecard(upsert_dim_employee(spark, raw_dir), clean_fact_employee_monthly(spark, raw_dir))


# -- hierarchy ---------------------------------------------------------------
def reporting_chain_depth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hierarchy.reporting_chain_depth(upsert_dim_employee(spark, raw_dir))


def org_unit_headcount(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hierarchy.org_unit_headcount(upsert_dim_employee(spark, raw_dir))


def manager_cycle_detection(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hierarchy.manager_cycle_detection(upsert_dim_employee(spark, raw_dir))


def _ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest performance rows as far as the rating."""
    return dedup.latest_performance(staged(spark, raw_dir, "monthly_performance"), ["performance_rating"])


# -- performance -------------------------------------------------------------
def overtime_absenteeism_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.overtime_absenteeism_by_department(clean_fact_employee_monthly(spark, raw_dir))


def promotion_rate_by_department_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.promotion_rate_by_department_year(clean_fact_employee_monthly(spark, raw_dir))


def bonus_by_performance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.bonus_by_performance_band(clean_fact_employee_monthly(spark, raw_dir))


def performance_rolling_3m(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.performance_rolling_3m(_ratings(spark, raw_dir))


def performance_trend_by_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.performance_trend_by_employee(_ratings(spark, raw_dir))


def engagement_drop_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.engagement_drop_alerts(incremental_month_refresh(spark, raw_dir))


def absenteeism_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.absenteeism_outliers(clean_fact_employee_monthly(spark, raw_dir))


def department_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.department_month_over_month(clean_fact_employee_monthly(spark, raw_dir))


def performance_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.performance_cube(clean_fact_employee_monthly(spark, raw_dir))


def productivity_pivot_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.productivity_pivot_by_year(clean_fact_employee_monthly(spark, raw_dir))


def approx_performance_quantiles_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.approx_performance_quantiles_by_month(_ratings(spark, raw_dir))


def approx_distinct_employees_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.approx_distinct_employees_by_store_month(clean_fact_employee_monthly(spark, raw_dir))


def audit_sample_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.audit_sample_by_department(clean_fact_employee_monthly(spark, raw_dir))


def top_candidates_per_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.top_candidates_per_department(v_promotion_candidates(spark, raw_dir))


def month_close_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.month_close_restatements(staged(spark, raw_dir, "monthly_performance"))


def leaver_run_up(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.leaver_run_up(clean_fact_employee_monthly(spark, raw_dir), upsert_dim_employee(spark, raw_dir))


# -- stores ------------------------------------------------------------------
def store_rank_within_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.store_rank_within_city(upsert_business_outcomes(spark, raw_dir), _stores(spark, raw_dir))


def store_yoy_sales_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.store_yoy_sales_growth(upsert_business_outcomes(spark, raw_dir))


def underperforming_store_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.underperforming_store_months(upsert_business_outcomes(spark, raw_dir), _stores(spark, raw_dir))


def revenue_per_employee_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.revenue_per_employee_by_store(upsert_business_outcomes(spark, raw_dir),
                                                clean_fact_employee_monthly(spark, raw_dir))


def store_vs_staff_satisfaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.store_vs_staff_satisfaction(upsert_business_outcomes(spark, raw_dir),
                                              clean_fact_employee_monthly(spark, raw_dir), _stores(spark, raw_dir))


def top_stores_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.top_stores_by_revenue(v_store_revenue(spark, raw_dir))


def store_top_bottom_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.store_top_bottom_profile(v_store_revenue(spark, raw_dir))


def compensation_cost_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.compensation_cost_by_store_month(incremental_month_refresh(spark, raw_dir),
                                                   upsert_dim_employee(spark, raw_dir))


# -- KPIs --------------------------------------------------------------------
def kpi_long_format(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_long_format(upsert_role_kpis(spark, raw_dir))


def kpi_stats_by_role_and_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_stats_by_role_and_name(kpi_long_format(spark, raw_dir), upsert_dim_employee(spark, raw_dir))


# -- data quality --------------------------------------------------------------
def _raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: raw(spark, raw_dir, t) for t in RAW_TABLES}


def _staged_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: staged(spark, raw_dir, t) for t in RAW_TABLES}


def quarantine_raw_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.quarantine_raw_rows(_raw_tables(spark, raw_dir))


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.column_profile(_raw_tables(spark, raw_dir))


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_staged_tables(spark, raw_dir))


def orphan_reference_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.orphan_reference_report(_staged_tables(spark, raw_dir))


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.late_arrival_report(_staged_tables(spark, raw_dir))


# -- layer jobs ------------------------------------------------------------------
def _run_roots(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = run_folder(spark, purpose)
    return f"{root}/staging", f"{root}/analytics"


def build_staging_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage into a fresh run folder under the session's checkpoint folder."""
    staging_root, _ = _run_roots(spark, "staging")
    return layers.build_staging_layer(spark, raw_dir, staging_root)


def build_analytics_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage, then build the analytics layer, in a fresh run folder; returns the 15 analytics rows."""
    staging_root, analytics_root = _run_roots(spark, "analytics")
    layers.build_staging_layer(spark, raw_dir, staging_root)
    return layers.build_analytics_layer(spark, staging_root, analytics_root)


def refresh_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    staging_root, analytics_root = _run_roots(spark, "refresh")
    return layers.refresh_all(spark, raw_dir, staging_root, analytics_root)


def export_bi_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    root = run_folder(spark, "export")
    layers.refresh_all(spark, raw_dir, f"{root}/staging", f"{root}/analytics")
    return layers.export_bi_csv(spark, f"{root}/analytics", f"{root}/export")


# -- streaming -------------------------------------------------------------------
def _stream_roots(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = run_folder(spark, purpose)
    return f"{root}/tables", f"{root}/checkpoint"


def stream_performance_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, checkpoint = _stream_roots(spark, "stream-ingest")
    jobs.ingest_performance_stream(spark, table_root=tables, checkpoint=checkpoint,
                                   **jobs.extract_files(spark, raw_dir, "monthly_performance"))
    return jobs.read_ingested_performance(spark, tables)


def stream_monthly_performance_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, checkpoint = _stream_roots(spark, "stream-month-avg")
    jobs.monthly_performance_avg_stream(spark, table_root=tables, checkpoint=checkpoint,
                                        **jobs.extract_files(spark, raw_dir, "monthly_performance"))
    return jobs.monthly_performance_avg_result(TableStore(spark, tables))


def stream_store_achievement_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, checkpoint = _stream_roots(spark, "stream-alerts")
    jobs.store_achievement_alert_stream(spark, stores=_stores(spark, raw_dir), table_root=tables, checkpoint=checkpoint,
                                        **jobs.extract_files(spark, raw_dir, "business_outcomes"))
    return jobs.read_alerts(spark, tables)


def stream_department_satisfaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables, checkpoint = _stream_roots(spark, "stream-dept-sat")
    jobs.department_satisfaction_stream(spark, employees_now=upsert_dim_employee(spark, raw_dir), table_root=tables, checkpoint=checkpoint,
                                        **jobs.extract_files(spark, raw_dir, "monthly_performance"))
    return jobs.department_satisfaction_result(TableStore(spark, tables))


# -- models ------------------------------------------------------------------------
def attrition_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train, save the model, write every employee's score as a table and return that table."""
    root = run_folder(spark, "attrition")
    scores = learning.attrition_risk_model(upsert_dim_employee(spark, raw_dir),
                                           clean_fact_employee_monthly(spark, raw_dir), model_path=f"{root}/model")
    store = TableStore(spark, f"{root}/tables")
    store.publish("attrition_scores", scores)
    return store.read("attrition_scores")


def salary_outlier_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.salary_outlier_model(upsert_dim_employee(spark, raw_dir),
                                         model_path=f"{run_folder(spark, 'models')}/salary")


def employee_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.employee_segments(clean_fact_employee_monthly(spark, raw_dir),
                                      model_path=f"{run_folder(spark, 'models')}/segments")


def performance_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.performance_forecast(incremental_month_refresh(spark, raw_dir), upsert_dim_employee(spark, raw_dir),
                                         model_path=f"{run_folder(spark, 'models')}/performance")


def store_sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return learning.store_sales_forecast(upsert_business_outcomes(spark, raw_dir))


# -- raw extracts ------------------------------------------------------------------
def load_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw employee extract bound by name, null tokens cleared (dates still text)."""
    return raw(spark, raw_dir, "employees")


def load_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw(spark, raw_dir, "stores")


def load_monthly_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw(spark, raw_dir, "monthly_performance")


def load_role_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw(spark, raw_dir, "role_kpis")


def load_business_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw(spark, raw_dir, "business_outcomes")


def store_department_staffing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return stores.store_department_staffing(upsert_business_outcomes(spark, raw_dir),
                                            clean_fact_employee_monthly(spark, raw_dir))


def manager_span_of_control(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workforce.manager_span_of_control(upsert_dim_employee(spark, raw_dir))


# -- watching the extracts and what follows from them -------------------------
def delivery_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing months of employees and store departments, outcomes counted for the store and department they belong to."""
    outcomes, known = staged(spark, raw_dir, "business_outcomes"), _stores(spark, raw_dir)
    repairs = conform.key_repairs(staged(spark, raw_dir, "employees"), outcomes, known)
    repaired = dedup.latest_business_outcomes(conform.repair_keys(outcomes, repairs, "business_outcomes"))
    return delivery.delivery_gaps(incremental_month_refresh(spark, raw_dir), upsert_role_kpis(spark, raw_dir),
                                  repaired.join(known, "store_id", "left_semi"), upsert_dim_employee(spark, raw_dir))


def drilldown_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return totals.drilldown_totals(fact(spark, raw_dir))


def training_before_after(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.training_before_after(
        dedup.latest_performance(staged(spark, raw_dir, "monthly_performance"), ["performance_rating", "training_hours"]))


def performance_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return performance.performance_drivers(clean_fact_employee_monthly(spark, raw_dir))
