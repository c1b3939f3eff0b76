"""Reference SQL (DuckDB dialect) for the dimensions, the fact and the views.

Means are exact decimal sums divided by counts, rounded half to even as
``round_even(x * 10^d, 0) / 10^d``, matching ``shiftwise.functions.numeric``.
"""

from shiftwise.operators.staging_sql import STAGED_CTES_SQL


def _mean(col: str, digits: int | None = None) -> str:
    m = f"(CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE) / nullif(count({col}), 0))"
    return _round(m, digits) if digits is not None else m


def _round(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}.0, 0) / {10 ** digits}.0)"


DIM_EMPLOYEE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT employee_id, full_name, age, age_band, education_level, hire_date, exit_date, is_active, tenure_days,
       department, job_role, job_level, employment_type, base_salary_annual, store_id, manager_id,
       manager_name, manager_status FROM stg_employees"""

DIM_STORE_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM stg_stores"

DIM_MANAGER_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT manager_id, r.manager_name, r.manager_status, r.department FROM (
  SELECT manager_id, arg_min({{'manager_name': manager_name, 'manager_status': manager_status, 'department': department}},
                             (employee_id, Extracted_At)) AS r
  FROM stg_employees WHERE manager_id IS NOT NULL GROUP BY manager_id)"""

_CALENDAR = """year_month, CAST(year(year_month) AS INTEGER) AS year, CAST(month(year_month) AS INTEGER) AS month,
       strftime(year_month, '%B') AS month_name, CAST(quarter(year_month) AS INTEGER) AS quarter,
       strftime(year_month, '%Y-%m') AS year_month_label"""

DIM_DATE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT {_CALENDAR} FROM (SELECT DISTINCT year_month FROM stg_monthly_performance WHERE year_month IS NOT NULL)
ORDER BY year_month"""

DIM_DATE_SPINE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT {_CALENDAR} FROM (
  SELECT CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM stg_monthly_performance HAVING min(year_month) IS NOT NULL)
ORDER BY year_month"""

FACT_BODY_SQL = """
SELECT p.employee_id, p.year_month, p.year, p.month, e.department, e.job_role, e.job_level, e.employment_type,
       e.store_id, e.manager_id, e.age, e.age_band, e.base_salary_annual, e.is_active,
       p.performance_rating, p.training_hours, p.overtime_hours, p.absenteeism_days, p.promotion_flag,
       p.salary_increase_flag, p.monthly_bonus, p.benefits_cost, p.employee_satisfaction, p.engagement_index,
       p.manager_evaluation, k.kpi_1_name, k.kpi_1_value, k.kpi_2_name, k.kpi_2_value, k.kpi_3_name,
       k.kpi_3_value, k.productivity_index
FROM stg_monthly_performance p
LEFT JOIN stg_role_kpis k ON p.employee_id = k.employee_id AND p.year_month IS NOT DISTINCT FROM k.year_month
LEFT JOIN stg_employees e ON p.employee_id = e.employee_id"""

FACT_EMPLOYEE_MONTHLY_SQL = f"WITH {STAGED_CTES_SQL} {FACT_BODY_SQL}"

_WITH_FACT = f"WITH {STAGED_CTES_SQL}, fact AS ({FACT_BODY_SQL})"

TURNOVER_BY_DEPARTMENT_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT department, total_employees, resigned_employees,
       {_round('resigned_employees / nullif(CAST(total_employees AS DOUBLE), 0) * 100', 2)} AS turnover_rate_pct
FROM (SELECT department, count(employee_id) AS total_employees,
             count(CASE WHEN NOT is_active THEN employee_id END) AS resigned_employees
      FROM stg_employees WHERE department IS NOT NULL GROUP BY department)
ORDER BY turnover_rate_pct DESC NULLS LAST, department"""

SALARY_BY_JOB_LEVEL_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT job_level, department, {_mean('base_salary_annual', 2)} AS avg_salary,
       {_round('median(base_salary_annual)', 2)} AS median_salary, count(base_salary_annual) AS employee_count
FROM stg_employees WHERE job_level IS NOT NULL AND department IS NOT NULL
GROUP BY job_level, department ORDER BY job_level, avg_salary DESC NULLS LAST, department"""

PERFORMANCE_BY_MONTH_SQL = f"""{_WITH_FACT}
SELECT year, month, year_month, {_mean('performance_rating', 3)} AS avg_performance,
       count(performance_rating) AS employee_count
FROM fact WHERE year IS NOT NULL AND month IS NOT NULL AND year_month IS NOT NULL
GROUP BY year, month, year_month ORDER BY year_month"""

MANAGER_TEAM_PERFORMANCE_SQL = f"""{_WITH_FACT},
mgr AS ({DIM_MANAGER_SQL.split(STAGED_CTES_SQL, 1)[1]})
SELECT a.*, mgr.manager_name, mgr.manager_status FROM (
  SELECT manager_id, {_mean('performance_rating', 3)} AS avg_performance, {_mean('engagement_index', 3)} AS avg_engagement,
         {_mean('employee_satisfaction', 3)} AS avg_satisfaction, count(DISTINCT employee_id) AS team_size
  FROM fact WHERE manager_id IS NOT NULL GROUP BY manager_id) a
LEFT JOIN mgr USING (manager_id)
ORDER BY avg_performance DESC NULLS LAST, manager_id"""

TRAINING_VS_PERFORMANCE_SQL = f"""{_WITH_FACT}
SELECT training_bucket, {_mean('performance_rating', 3)} AS avg_performance,
       {_mean('productivity_index', 3)} AS avg_productivity, count(employee_id) AS employee_months
FROM (SELECT *, CASE WHEN training_hours > 0 AND training_hours <= 5 THEN '0-5h'
                     WHEN training_hours > 5 AND training_hours <= 10 THEN '6-10h'
                     WHEN training_hours > 10 AND training_hours <= 20 THEN '11-20h'
                     WHEN training_hours > 20 AND training_hours <= 40 THEN '21-40h'
                     WHEN training_hours > 40 AND training_hours <= 200 THEN '40h+' END AS training_bucket FROM fact)
WHERE training_bucket IS NOT NULL GROUP BY training_bucket ORDER BY training_bucket"""

STORE_REVENUE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT a.*, {_round('total_sales_actual / nullif(CAST(total_sales_target AS DOUBLE), 0) * 100', 2)} AS overall_achievement_pct,
       s.store_name, s.city, s.store_type
FROM (SELECT store_id, CAST(coalesce(sum(sales_target), 0) AS BIGINT) AS total_sales_target,
             {_round('coalesce(CAST(sum(CAST(sales_actual AS DECIMAL(18,6))) AS DOUBLE), 0)', 2)} AS total_sales_actual,
             {_mean('customer_satisfaction', 2)} AS avg_customer_satisfaction, {_mean('nps_score', 2)} AS avg_nps_score,
             {_mean('waste_percentage', 2)} AS avg_waste_pct, {_mean('on_time_delivery', 2)} AS avg_on_time_delivery
      FROM stg_business_outcomes WHERE store_id IS NOT NULL GROUP BY store_id) a
LEFT JOIN stg_stores s USING (store_id)
ORDER BY total_sales_actual DESC NULLS LAST, store_id"""

SATISFACTION_BY_DEPARTMENT_SQL = f"""{_WITH_FACT}
SELECT department, {_mean('employee_satisfaction', 3)} AS avg_satisfaction, {_mean('engagement_index', 3)} AS avg_engagement,
       {_mean('manager_evaluation', 3)} AS avg_manager_eval, count(employee_id) AS employee_months
FROM fact WHERE department IS NOT NULL GROUP BY department
ORDER BY avg_satisfaction DESC NULLS LAST, department"""

PRODUCTIVITY_BY_ROLE_SQL = f"""{_WITH_FACT}
SELECT job_role, {_mean('productivity_index', 3)} AS avg_productivity, {_mean('performance_rating', 3)} AS avg_performance,
       count(employee_id) AS employee_months
FROM fact WHERE job_role IS NOT NULL GROUP BY job_role
ORDER BY avg_productivity DESC NULLS LAST, job_role"""

PROMOTION_CANDIDATES_SQL = f"""{_WITH_FACT},
summary AS (
  SELECT employee_id, {_mean('performance_rating')} AS avg_performance, {_mean('employee_satisfaction')} AS avg_satisfaction,
         {_mean('productivity_index')} AS avg_productivity, count_if(promotion_flag) AS total_promotions,
         count(year_month) AS months_observed
  FROM fact WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT s.*, {_round('avg_performance / 5 * 40 + avg_satisfaction / 10 * 30 + avg_productivity / 2 * 30', 2)} AS promotion_score,
       e.full_name, e.department, e.job_role, e.job_level, e.base_salary_annual
FROM summary s JOIN (SELECT * FROM stg_employees WHERE is_active) e USING (employee_id)
ORDER BY promotion_score DESC NULLS LAST, employee_id, full_name, department, job_role, job_level,
         base_salary_annual"""

AGE_VS_PERFORMANCE_SQL = f"""{_WITH_FACT}
SELECT age_band, {_mean('performance_rating', 3)} AS avg_performance, {_mean('productivity_index', 3)} AS avg_productivity,
       {_mean('employee_satisfaction', 3)} AS avg_satisfaction, count(employee_id) AS employee_months
FROM fact WHERE age_band IS NOT NULL GROUP BY age_band ORDER BY age_band"""
