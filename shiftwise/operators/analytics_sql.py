"""Reference SQL (DuckDB dialect) for the latest-version tables and the analytics built on them.

"Latest wins" is spelled out with ROW_NUMBER over the extract time and then
every remaining column descending with nulls last, which is the tie rule
the Spark operators implement with a struct maximum.
"""

from shiftwise.operators.model_sql import PROMOTION_CANDIDATES_SQL, STORE_REVENUE_SQL
from shiftwise.operators.staging_sql import STAGED_CTES_SQL, _text
from shiftwise.sources.raw import RAW_TYPES


def _mean(col: str, digits: int | None = None) -> str:
    m = f"(CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE) / nullif(count({col}), 0))"
    return _round(m, digits) if digits is not None else m


def _round(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}.0, 0) / {10 ** digits}.0)"


def _total(col: str) -> str:
    return f"coalesce(CAST(sum(CAST({col} AS DECIMAL(18,6))) AS DOUBLE), 0)"


def _latest(source: str, keys: list[str], columns: list[str]) -> str:
    rest = [c for c in columns if c not in keys and c != "Extracted_At"]
    order = ", ".join(["Extracted_At DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT {', '.join(columns)} FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
            f"ORDER BY {order}) AS __rn FROM {source} WHERE {cond}) WHERE __rn = 1")


PERF_COLUMNS = ["employee_id", "year_month", "performance_rating", "training_hours", "overtime_hours",
                "absenteeism_days", "promotion_flag", "salary_increase_flag", "monthly_bonus", "benefits_cost",
                "employee_satisfaction", "engagement_index", "manager_evaluation", "Extracted_At", "year", "month"]
KPI_COLUMNS = ["employee_id", "year_month", "kpi_1_value", "kpi_1_name", "kpi_2_value", "kpi_2_name", "kpi_3_value",
               "kpi_3_name", "productivity_index", "Extracted_At", "year", "month"]
OUTCOME_COLUMNS = ["store_id", "department", "year_month", "sales_target", "sales_actual", "customer_satisfaction",
                   "nps_score", "waste_percentage", "on_time_delivery", "Extracted_At", "year", "month",
                   "sales_achievement_pct"]
EMPLOYEE_COLUMNS = ["employee_id", "full_name", "age", "age_band", "education_level", "hire_date", "exit_date",
                    "is_active", "tenure_days", "department", "job_role", "job_level", "employment_type",
                    "base_salary_annual", "store_id", "manager_id", "manager_name", "manager_status", "Extracted_At"]

LATEST_CTES_SQL = f"""{STAGED_CTES_SQL},
latest_perf AS ({_latest('stg_monthly_performance', ['employee_id', 'year_month'], PERF_COLUMNS)}),
latest_kpis AS ({_latest('stg_role_kpis', ['employee_id', 'year_month'], KPI_COLUMNS)}),
latest_outcomes AS ({_latest('stg_business_outcomes', ['store_id', 'department', 'year_month'], OUTCOME_COLUMNS)}),
emp_now AS ({_latest('stg_employees', ['employee_id'], EMPLOYEE_COLUMNS)}),
clean_fact AS (
  SELECT p.employee_id, p.year_month, p.year, p.month, e.department, e.job_role, e.job_level, e.employment_type,
         e.store_id, e.manager_id, e.age, e.age_band, e.base_salary_annual, e.is_active,
         p.performance_rating, p.training_hours, p.overtime_hours, p.absenteeism_days, p.promotion_flag,
         p.salary_increase_flag, p.monthly_bonus, p.benefits_cost, p.employee_satisfaction, p.engagement_index,
         p.manager_evaluation, k.kpi_1_name, k.kpi_1_value, k.kpi_2_name, k.kpi_2_value, k.kpi_3_name,
         k.kpi_3_value, k.productivity_index
  FROM latest_perf p
  LEFT JOIN latest_kpis k ON p.employee_id = k.employee_id AND p.year_month = k.year_month
  LEFT JOIN emp_now e ON p.employee_id = e.employee_id)
"""

_W = f"WITH {LATEST_CTES_SQL}"

INCREMENTAL_MONTH_REFRESH_SQL = f"{_W} SELECT * FROM latest_perf"
UPSERT_ROLE_KPIS_SQL = f"{_W} SELECT * FROM latest_kpis"
UPSERT_BUSINESS_OUTCOMES_SQL = f"{_W} SELECT * FROM latest_outcomes"
UPSERT_DIM_EMPLOYEE_SQL = f"{_W} SELECT * FROM emp_now"
CLEAN_FACT_EMPLOYEE_MONTHLY_SQL = f"{_W} SELECT * FROM clean_fact"

SCD2_EMPLOYEE_HISTORY_SQL = f"""{_W},
snaps AS (SELECT DISTINCT employee_id, Extracted_At, department, job_role, job_level, employment_type,
                 base_salary_annual, store_id, manager_id, exit_date
          FROM stg_employees WHERE employee_id IS NOT NULL AND Extracted_At IS NOT NULL),
marked AS (SELECT *, lag((department, job_role, job_level, employment_type, base_salary_annual, store_id, manager_id,
                          exit_date)) OVER (PARTITION BY employee_id ORDER BY Extracted_At) AS prev,
                  row_number() OVER (PARTITION BY employee_id ORDER BY Extracted_At) AS rn
           FROM snaps),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM
           (department, job_role, job_level, employment_type, base_salary_annual, store_id, manager_id, exit_date))
SELECT employee_id, Extracted_At AS valid_from,
       lead(Extracted_At) OVER (PARTITION BY employee_id ORDER BY Extracted_At) AS valid_to,
       lead(Extracted_At) OVER (PARTITION BY employee_id ORDER BY Extracted_At) IS NULL AS is_current,
       department, job_role, job_level, employment_type, base_salary_annual, store_id, manager_id, exit_date
FROM starts"""

TURNOVER_BY_STORE_SQL = f"""{_W}
SELECT a.store_id, total_employees, leavers,
       {_round('leavers / CAST(total_employees AS DOUBLE) * 100', 2)} AS turnover_rate_pct, s.store_name, s.city, s.store_type
FROM (SELECT store_id, count(*) AS total_employees, count_if(NOT is_active) AS leavers
      FROM emp_now WHERE store_id IS NOT NULL GROUP BY store_id) a
LEFT JOIN stg_stores s ON a.store_id = s.store_id
ORDER BY turnover_rate_pct DESC NULLS LAST, a.store_id"""

TURNOVER_BY_MANAGER_SQL = f"""{_W}
SELECT a.manager_id, n.full_name AS manager_name, direct_reports, leavers,
       {_round('leavers / CAST(direct_reports AS DOUBLE) * 100', 2)} AS turnover_rate_pct
FROM (SELECT manager_id, count(*) AS direct_reports, count_if(NOT is_active) AS leavers
      FROM emp_now WHERE manager_id IS NOT NULL GROUP BY manager_id) a
LEFT JOIN emp_now n ON n.employee_id = a.manager_id
ORDER BY turnover_rate_pct DESC NULLS LAST, a.manager_id"""

_TENURE_BAND = """CASE WHEN tenure_days < 0 THEN 'negative' WHEN tenure_days < 365 THEN '<1y'
     WHEN tenure_days < 730 THEN '1-2y' WHEN tenure_days < 1826 THEN '2-5y' WHEN tenure_days < 3652 THEN '5-10y'
     WHEN tenure_days >= 3652 THEN '10y+' END"""

TURNOVER_BY_TENURE_BAND_SQL = f"""{_W}
SELECT tenure_band, count(*) AS employees, count_if(NOT is_active) AS leavers,
       {_round('count_if(NOT is_active) / CAST(count(*) AS DOUBLE) * 100', 2)} AS leaver_pct,
       CAST(median(tenure_days) AS DOUBLE) AS median_tenure_days
FROM (SELECT *, {_TENURE_BAND} AS tenure_band FROM emp_now) WHERE tenure_band IS NOT NULL
GROUP BY tenure_band ORDER BY tenure_band"""

COHORT_RETENTION_BY_HIRE_YEAR_SQL = f"""{_W},
years AS (SELECT hire_date, exit_date, unnest(generate_series(0, greatest(2025 - year(hire_date), 0))) AS k
          FROM emp_now WHERE hire_date IS NOT NULL),
ann AS (SELECT *, CAST(hire_date + to_years(CAST(k AS INTEGER)) AS DATE) AS anniversary FROM years)
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, CAST(k AS INTEGER) AS years_since_hire, count(*) AS eligible,
       count_if(exit_date IS NULL OR exit_date > anniversary) AS retained,
       {_round('count_if(exit_date IS NULL OR exit_date > anniversary) / CAST(count(*) AS DOUBLE) * 100', 2)} AS retention_pct
FROM ann WHERE anniversary <= DATE '2025-01-01'
GROUP BY 1, 2 ORDER BY 1, 2"""

LEAVER_TENURE_SUMMARY_SQL = f"""{_W}
SELECT department, count(*) AS leavers, avg(tenure_days) AS mean_tenure_days,
       CAST(median(tenure_days) AS DOUBLE) AS median_tenure_days,
       min(tenure_days) AS min_tenure_days, max(tenure_days) AS max_tenure_days
FROM emp_now WHERE NOT is_active AND department IS NOT NULL
GROUP BY department ORDER BY leavers DESC, department"""

SALARY_PERCENTILES_BY_LEVEL_SQL = f"""{_W}
SELECT job_level, count(*) AS employees,
       quantile_cont(base_salary_annual, 0.10) AS p10, quantile_cont(base_salary_annual, 0.25) AS p25,
       quantile_cont(base_salary_annual, 0.50) AS p50, quantile_cont(base_salary_annual, 0.75) AS p75,
       quantile_cont(base_salary_annual, 0.90) AS p90
FROM emp_now WHERE is_active AND job_level IS NOT NULL AND base_salary_annual IS NOT NULL
GROUP BY job_level ORDER BY job_level"""

PAY_GAP_BY_EMPLOYMENT_TYPE_SQL = f"""{_W},
m AS (SELECT department, job_level, employment_type, count(*) AS employees, median(base_salary_annual) AS median_salary
      FROM emp_now WHERE is_active AND department IS NOT NULL AND job_level IS NOT NULL
           AND employment_type IS NOT NULL AND base_salary_annual IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT m.department, m.job_level, m.employment_type, m.employees, m.median_salary,
       m.median_salary / nullif(f.median_salary, 0) AS ratio_to_full_time
FROM m LEFT JOIN m f ON f.department = m.department AND f.job_level = m.job_level AND f.employment_type = 'Full-time'
ORDER BY 1, 2, 3"""

_SPINE = """spine AS (SELECT CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE)
                        AS year_month FROM stg_monthly_performance HAVING min(year_month) IS NOT NULL)"""

HEADCOUNT_BY_MONTH_DEPARTMENT_SQL = f"""{_W}, {_SPINE},
counted AS (SELECT * FROM emp_now WHERE hire_date IS NOT NULL AND department IS NOT NULL),
grid AS (SELECT s.year_month, d.department FROM spine s, (SELECT DISTINCT department FROM counted) d)
SELECT g.year_month, g.department,
  (SELECT count(*) FROM counted c WHERE c.department = g.department AND c.hire_date < g.year_month
     AND (c.exit_date IS NULL OR c.exit_date >= g.year_month)) AS headcount_start,
  (SELECT count(*) FROM counted c WHERE c.department = g.department
     AND c.hire_date <= last_day(g.year_month) AND (c.exit_date IS NULL OR c.exit_date > last_day(g.year_month))) AS headcount_end,
  (SELECT count(*) FROM counted c WHERE c.department = g.department
     AND date_trunc('month', c.hire_date) = g.year_month) AS hires,
  (SELECT count(*) FROM counted c WHERE c.department = g.department
     AND date_trunc('month', c.exit_date) = g.year_month) AS exits
FROM grid g ORDER BY 1, 2"""

ROLLING_ATTRITION_BY_DEPARTMENT_SQL = f"""WITH h AS ({HEADCOUNT_BY_MONTH_DEPARTMENT_SQL.replace('ORDER BY 1, 2', '')})
SELECT year_month, department, CAST(months_in_window AS INTEGER) AS months_in_window, exits_12m, avg_headcount,
       {_round('exits_12m / nullif(avg_headcount, 0) * 100', 2)} AS attrition_pct
FROM (SELECT year_month, department,
             count(*) OVER w AS months_in_window, CAST(sum(exits) OVER w AS BIGINT) AS exits_12m,
             avg(headcount_end) OVER w AS avg_headcount
      FROM h WINDOW w AS (PARTITION BY department ORDER BY year_month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))
ORDER BY 1, 2"""

MANAGER_SCORECARD_SQL = f"""{_W},
reports AS (SELECT * FROM emp_now WHERE manager_id IS NOT NULL AND manager_id <> employee_id)
SELECT r.manager_id, EXISTS (SELECT 1 FROM emp_now e WHERE e.employee_id = r.manager_id) AS manager_found,
       count(*) AS direct_reports, count_if(is_active) AS active_reports, count_if(NOT is_active) AS leavers,
       (SELECT avg(f.performance_rating) FROM clean_fact f JOIN reports r2 ON f.employee_id = r2.employee_id
        WHERE r2.manager_id = r.manager_id) AS avg_team_performance,
       avg(CASE WHEN is_active THEN base_salary_annual END) AS avg_active_salary
FROM reports r GROUP BY r.manager_id ORDER BY r.manager_id"""

_EDGES = """edges AS (SELECT e.employee_id AS child, e.manager_id AS parent FROM emp_now e
                   WHERE e.manager_id IS NOT NULL AND e.manager_id <> e.employee_id
                     AND e.manager_id IN (SELECT employee_id FROM emp_now))"""

_PAIRS = """pairs(employee_id, ancestor_id) AS (
  SELECT child, parent FROM edges
  UNION
  SELECT p.employee_id, e.parent FROM pairs p JOIN edges e ON p.ancestor_id = e.child)"""

REPORTING_CHAIN_DEPTH_SQL = f"""WITH RECURSIVE {LATEST_CTES_SQL}, {_EDGES}, {_PAIRS},
agg AS (SELECT p.employee_id, count(*) AS ancestors,
               count_if(p.ancestor_id NOT IN (SELECT child FROM edges)) AS tops,
               max(CASE WHEN p.ancestor_id NOT IN (SELECT child FROM edges) THEN p.ancestor_id END) AS top
        FROM pairs p GROUP BY p.employee_id)
SELECT e.employee_id,
       CAST(CASE WHEN a.employee_id IS NULL THEN 0 WHEN a.tops > 0 THEN a.ancestors END AS INTEGER) AS depth,
       CASE WHEN a.employee_id IS NULL THEN e.employee_id WHEN a.tops > 0 THEN a.top END AS top_manager_id,
       NOT (a.employee_id IS NULL OR a.tops > 0) AS in_cycle
FROM emp_now e LEFT JOIN agg a USING (employee_id) ORDER BY e.employee_id"""

ORG_UNIT_HEADCOUNT_SQL = f"""WITH RECURSIVE {LATEST_CTES_SQL}, {_EDGES}, {_PAIRS}
SELECT d.parent AS manager_id, d.direct_reports, coalesce(u.total_reports, 0) AS total_reports,
       coalesce(u.active_total_reports, 0) AS active_total_reports
FROM (SELECT parent, count(*) AS direct_reports FROM edges GROUP BY parent) d
LEFT JOIN (SELECT p.ancestor_id, count(*) AS total_reports, count_if(e.is_active) AS active_total_reports
           FROM pairs p JOIN emp_now e ON e.employee_id = p.employee_id
           WHERE p.employee_id <> p.ancestor_id GROUP BY p.ancestor_id) u ON u.ancestor_id = d.parent
ORDER BY 1"""

MANAGER_CYCLE_DETECTION_SQL = f"""WITH RECURSIVE {LATEST_CTES_SQL},
edges AS (SELECT e.employee_id AS child, e.manager_id AS parent FROM emp_now e
          WHERE e.manager_id IS NOT NULL AND e.manager_id IN (SELECT employee_id FROM emp_now)),
{_PAIRS}
SELECT employee_id, min(ancestor_id) AS cycle_id, CAST(count(*) AS INTEGER) AS cycle_length
FROM pairs WHERE employee_id IN (SELECT employee_id FROM pairs WHERE employee_id = ancestor_id)
GROUP BY employee_id ORDER BY cycle_id, employee_id"""

OVERTIME_ABSENTEEISM_BY_DEPARTMENT_SQL = f"""{_W}
SELECT department, year, count(*) AS employee_months, {_mean('overtime_hours')} AS avg_overtime_hours,
       {_mean('absenteeism_days')} AS avg_absenteeism_days, {_total('absenteeism_days')} AS total_absenteeism_days
FROM clean_fact WHERE department IS NOT NULL GROUP BY department, year ORDER BY department, year"""

PROMOTION_RATE_BY_DEPARTMENT_YEAR_SQL = f"""{_W}
SELECT department, year, count(DISTINCT employee_id) AS employees, count_if(promotion_flag) AS promotions,
       count(DISTINCT CASE WHEN promotion_flag THEN employee_id END) AS promoted_employees,
       {_round('count(DISTINCT CASE WHEN promotion_flag THEN employee_id END) / CAST(count(DISTINCT employee_id) AS DOUBLE) * 100', 2)} AS promotion_rate_pct
FROM clean_fact WHERE department IS NOT NULL GROUP BY department, year ORDER BY department, year"""

BONUS_BY_PERFORMANCE_BAND_SQL = f"""{_W}
SELECT performance_band, count(*) AS employee_months, {_mean('monthly_bonus')} AS avg_bonus,
       median(monthly_bonus) AS median_bonus, count_if(salary_increase_flag) / CAST(count(*) AS DOUBLE) AS salary_increase_share
FROM (SELECT *, CASE WHEN performance_rating >= 1 AND performance_rating < 2 THEN 'low'
                     WHEN performance_rating >= 2 AND performance_rating < 3 THEN 'below'
                     WHEN performance_rating >= 3 AND performance_rating < 4 THEN 'meets'
                     WHEN performance_rating >= 4 AND performance_rating < 4.5 THEN 'exceeds'
                     WHEN performance_rating >= 4.5 AND performance_rating <= 5 THEN 'outstanding' END AS performance_band
      FROM clean_fact WHERE performance_rating IS NOT NULL)
WHERE performance_band IS NOT NULL GROUP BY performance_band ORDER BY performance_band"""

_MI = "(year(year_month) * 12 + month(year_month) - 1)"

PERFORMANCE_ROLLING_3M_SQL = f"""{_W}
SELECT employee_id, year_month, performance_rating,
       CAST(count(performance_rating) OVER w AS INTEGER) AS rated_months,
       CAST(sum(CAST(performance_rating AS DECIMAL(18,6))) OVER w AS DOUBLE) / nullif(count(performance_rating) OVER w, 0) AS rolling_avg_3m
FROM latest_perf WINDOW w AS (PARTITION BY employee_id ORDER BY {_MI} RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)"""

PERFORMANCE_TREND_BY_EMPLOYEE_SQL = f"""{_W}
SELECT employee_id, count(*) AS months_rated, min(year_month) AS first_month, max(year_month) AS last_month,
       {_mean('performance_rating')} AS mean_rating,
       CASE WHEN var_pop(t) > 0 THEN covar_pop(t, performance_rating) / var_pop(t) END AS slope_per_month
FROM (SELECT *, CAST({_MI} - (2022 * 12) AS DOUBLE) AS t FROM latest_perf WHERE performance_rating IS NOT NULL)
GROUP BY employee_id HAVING count(*) >= 3 ORDER BY employee_id"""

ENGAGEMENT_DROP_ALERTS_SQL = f"""{_W}
SELECT employee_id, year_month, engagement_index, CAST(s AS DOUBLE) / n AS prior_avg,
       CAST(s AS DOUBLE) / n - engagement_index AS engagement_drop
FROM (SELECT *, sum(CAST(engagement_index AS DECIMAL(18,6))) OVER w AS s, count(engagement_index) OVER w AS n
      FROM latest_perf WINDOW w AS (PARTITION BY employee_id ORDER BY {_MI} RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING))
WHERE engagement_index IS NOT NULL AND n >= 2 AND s - n * CAST(engagement_index AS DECIMAL(18,6)) >= 1.5 * n
ORDER BY employee_id, year_month"""

ABSENTEEISM_OUTLIERS_SQL = f"""{_W},
pe AS (SELECT employee_id, year, department, {_total('absenteeism_days')} AS absent_days
       FROM clean_fact WHERE department IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT department, year, avg(absent_days) AS dept_mean, stddev_pop(absent_days) AS dept_std FROM pe GROUP BY 1, 2)
SELECT employee_id, year, department, absent_days, dept_mean, dept_std, (absent_days - dept_mean) / dept_std AS z_score
FROM pe JOIN n USING (department, year)
WHERE dept_std > 0 AND (absent_days - dept_mean) / dept_std >= 3
ORDER BY z_score DESC, employee_id, year"""

DEPARTMENT_MONTH_OVER_MONTH_SQL = f"""{_W},
m AS (SELECT department, year_month, count(performance_rating) AS rated, {_mean('performance_rating')} AS avg_performance
      FROM clean_fact WHERE department IS NOT NULL GROUP BY 1, 2)
SELECT m.department, m.year_month, m.rated, m.avg_performance, p.avg_performance AS prev_avg_performance,
       m.avg_performance - p.avg_performance AS change
FROM m LEFT JOIN m p ON p.department = m.department AND p.year_month = CAST(m.year_month - INTERVAL 1 MONTH AS DATE)
ORDER BY 1, 2"""

PERFORMANCE_CUBE_SQL = f"""{_W}
SELECT department, job_level, year, CAST(grouping(department, job_level, year) AS INTEGER) AS rollup_mask,
       count(*) AS employee_months, {_mean('performance_rating', 3)} AS avg_performance
FROM clean_fact WHERE department IS NOT NULL AND job_level IS NOT NULL
GROUP BY CUBE (department, job_level, year)
ORDER BY rollup_mask, department NULLS LAST, job_level NULLS LAST, year NULLS LAST"""

PRODUCTIVITY_PIVOT_BY_YEAR_SQL = f"""{_W}
SELECT job_role, {_mean('CASE WHEN year = 2022 THEN productivity_index END')} AS y2022,
       {_mean('CASE WHEN year = 2023 THEN productivity_index END')} AS y2023,
       {_mean('CASE WHEN year = 2024 THEN productivity_index END')} AS y2024
FROM clean_fact WHERE job_role IS NOT NULL GROUP BY job_role ORDER BY job_role"""

TOP_CANDIDATES_PER_DEPARTMENT_SQL = f"""WITH c AS ({PROMOTION_CANDIDATES_SQL.split('ORDER BY promotion_score')[0]})
SELECT department, CAST(rn AS INTEGER) AS candidate_rank, employee_id, promotion_score FROM (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY promotion_score DESC, employee_id) AS rn
  FROM (SELECT DISTINCT department, employee_id, promotion_score FROM c
        WHERE department IS NOT NULL AND promotion_score IS NOT NULL))
WHERE rn <= 10 ORDER BY department, candidate_rank"""

STORE_RANK_WITHIN_CITY_SQL = f"""{_W},
t AS (SELECT store_id, {_total('sales_actual')} AS total_sales_actual FROM latest_outcomes GROUP BY store_id)
SELECT t.store_id, s.city, s.store_type, t.total_sales_actual,
       CAST(rank() OVER (PARTITION BY s.city ORDER BY t.total_sales_actual DESC) AS INTEGER) AS city_rank,
       count(*) OVER (PARTITION BY s.city) AS stores_in_city
FROM t JOIN stg_stores s ON s.store_id = t.store_id WHERE s.city IS NOT NULL
ORDER BY s.city, city_rank, t.store_id"""

STORE_YOY_SALES_GROWTH_SQL = f"""{_W},
y AS (SELECT store_id, year, CAST(coalesce(sum(sales_target), 0) AS BIGINT) AS sales_target_total,
             {_total('sales_actual')} AS sales_actual_total FROM latest_outcomes GROUP BY 1, 2)
SELECT y.store_id, y.year, y.sales_target_total, y.sales_actual_total, p.sales_actual_total AS prev_sales_actual_total,
       (y.sales_actual_total - p.sales_actual_total) / nullif(p.sales_actual_total, 0) * 100 AS growth_pct
FROM y LEFT JOIN y p ON p.store_id = y.store_id AND p.year = y.year - 1 ORDER BY 1, 2"""

UNDERPERFORMING_STORE_MONTHS_SQL = f"""{_W}
SELECT o.store_id, o.department, o.year_month, o.sales_target, o.sales_actual, o.sales_achievement_pct,
       o.sales_target - o.sales_actual AS shortfall, s.store_type, s.city
FROM latest_outcomes o LEFT JOIN stg_stores s ON s.store_id = o.store_id
WHERE o.sales_achievement_pct IS NOT NULL AND o.sales_achievement_pct < 90 ORDER BY 1, 2, 3"""

REVENUE_PER_EMPLOYEE_BY_STORE_SQL = f"""{_W},
s AS (SELECT store_id, year, {_total('sales_actual')} AS sales_actual_total FROM latest_outcomes GROUP BY 1, 2),
f AS (SELECT store_id, year, count(DISTINCT employee_id) AS staff FROM clean_fact WHERE store_id IS NOT NULL GROUP BY 1, 2)
SELECT s.store_id, s.year, s.sales_actual_total, f.staff, s.sales_actual_total / f.staff AS revenue_per_employee
FROM s JOIN f USING (store_id, year) WHERE f.staff > 0 ORDER BY 1, 2"""

STORE_VS_STAFF_SATISFACTION_SQL = f"""{_W},
p AS (SELECT c.store_id, c.cust_sat, f.staff_sat, s.store_type
      FROM (SELECT store_id, avg(customer_satisfaction) AS cust_sat FROM latest_outcomes GROUP BY 1) c
      JOIN (SELECT store_id, avg(employee_satisfaction) AS staff_sat FROM clean_fact WHERE store_id IS NOT NULL GROUP BY 1) f
        USING (store_id)
      JOIN stg_stores s USING (store_id)
      WHERE c.cust_sat IS NOT NULL AND f.staff_sat IS NOT NULL AND s.store_type IS NOT NULL)
SELECT store_type, count(*) AS stores,
       CASE WHEN count(*) >= 2 AND stddev_pop(cust_sat) > 0 AND stddev_pop(staff_sat) > 0 THEN corr(cust_sat, staff_sat) END AS pearson_r
FROM p GROUP BY store_type
UNION ALL
SELECT 'ALL', count(*),
       CASE WHEN count(*) >= 2 AND stddev_pop(cust_sat) > 0 AND stddev_pop(staff_sat) > 0 THEN corr(cust_sat, staff_sat) END
FROM p ORDER BY 1"""

TOP_STORES_BY_REVENUE_SQL = f"""WITH r AS ({STORE_REVENUE_SQL.split('ORDER BY total_sales_actual')[0]})
SELECT * FROM (SELECT CAST(rank() OVER (ORDER BY total_sales_actual DESC) AS INTEGER) AS sales_rank, store_id,
                      total_sales_actual, overall_achievement_pct, store_name, city, store_type FROM r)
WHERE sales_rank <= 5 ORDER BY sales_rank, store_id"""

STORE_TOP_BOTTOM_PROFILE_SQL = f"""WITH r AS ({STORE_REVENUE_SQL.split('ORDER BY total_sales_actual')[0]}),
o AS (SELECT *, row_number() OVER (ORDER BY total_sales_actual DESC, store_id) AS pos, count(*) OVER () AS n
      FROM r WHERE store_type IS NOT NULL),
t AS (SELECT 'top' AS tier, * FROM o WHERE pos <= ceil(n / 5.0)
      UNION ALL SELECT 'bottom', * FROM o WHERE pos > n - ceil(n / 5.0))
SELECT tier, count(*) AS stores, avg(avg_customer_satisfaction) AS mean_customer_satisfaction, avg(avg_nps_score) AS mean_nps,
       avg(avg_waste_pct) AS mean_waste_pct, avg(avg_on_time_delivery) AS mean_on_time_delivery,
       avg(CASE WHEN store_type = 'Superstore' THEN 1.0 ELSE 0.0 END) AS superstore_share,
       avg(overall_achievement_pct) AS mean_achievement_pct
FROM t GROUP BY tier"""

COMPENSATION_COST_BY_STORE_MONTH_SQL = f"""{_W}
SELECT e.store_id, p.year_month, count(*) AS employees, {_total('p.monthly_bonus')} AS bonus_total,
       {_total('p.benefits_cost')} AS benefits_total, coalesce(sum(e.base_salary_annual / 12.0), 0) AS salary_cost,
       {_total('p.monthly_bonus')} + {_total('p.benefits_cost')} + coalesce(sum(e.base_salary_annual / 12.0), 0) AS total_cost
FROM latest_perf p JOIN emp_now e ON e.employee_id = p.employee_id WHERE e.store_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

KPI_LONG_FORMAT_SQL = f"""{_W}
SELECT * FROM (
  SELECT employee_id, year_month, 1 AS kpi_slot, kpi_1_name AS kpi_name, kpi_1_value AS kpi_value FROM latest_kpis
  UNION ALL SELECT employee_id, year_month, 2, kpi_2_name, kpi_2_value FROM latest_kpis
  UNION ALL SELECT employee_id, year_month, 3, kpi_3_name, kpi_3_value FROM latest_kpis)
WHERE kpi_name IS NOT NULL"""

KPI_STATS_BY_ROLE_AND_NAME_SQL = f"""{_W},
k AS (SELECT * FROM (
  SELECT employee_id, kpi_1_name AS kpi_name, kpi_1_value AS kpi_value FROM latest_kpis
  UNION ALL SELECT employee_id, kpi_2_name, kpi_2_value FROM latest_kpis
  UNION ALL SELECT employee_id, kpi_3_name, kpi_3_value FROM latest_kpis) WHERE kpi_name IS NOT NULL)
SELECT e.job_role, k.kpi_name, count(k.kpi_value) AS n, avg(k.kpi_value) AS mean_value, min(k.kpi_value) AS min_value,
       max(k.kpi_value) AS max_value, median(k.kpi_value) AS median_value
FROM k JOIN emp_now e ON e.employee_id = k.employee_id WHERE e.job_role IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

ORPHAN_REFERENCE_REPORT_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT * FROM (
  SELECT 'performance_employee' AS check_name, employee_id AS missing_id, count(*) AS row_count FROM stg_monthly_performance
   WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM stg_employees) GROUP BY 2
  UNION ALL SELECT 'kpi_employee', employee_id, count(*) FROM stg_role_kpis
   WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM stg_employees) GROUP BY 2
  UNION ALL SELECT 'employee_manager', manager_id, count(*) FROM stg_employees
   WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM stg_employees) GROUP BY 2
  UNION ALL SELECT 'employee_store', store_id, count(*) FROM stg_employees
   WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stg_stores) GROUP BY 2
  UNION ALL SELECT 'outcome_store', store_id, count(*) FROM stg_business_outcomes
   WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stg_stores) GROUP BY 2)
ORDER BY 1, 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT table_name, year_month, count(*) AS total_rows, count_if(delay_days > 35) AS late_rows,
       max(delay_days) AS max_delay_days FROM (
  SELECT 'monthly_performance' AS table_name, year_month, Extracted_At FROM stg_monthly_performance
  UNION ALL SELECT 'role_kpis', year_month, Extracted_At FROM stg_role_kpis
  UNION ALL SELECT 'business_outcomes', year_month, Extracted_At FROM stg_business_outcomes) r,
  LATERAL (SELECT CAST(floor((epoch_us(Extracted_At) - epoch_us(CAST(year_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS delay_days)
WHERE year_month IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

STREAM_MONTHLY_PERFORMANCE_AVG_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT year_month, count(performance_rating) AS rated, {_mean('performance_rating', 3)} AS avg_performance
FROM stg_monthly_performance WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month"""

STREAM_STORE_ACHIEVEMENT_ALERTS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT o.store_id, o.department, o.year_month, o.Extracted_At, max(o.sales_achievement_pct) AS sales_achievement_pct,
       max(s.store_type) AS store_type
FROM stg_business_outcomes o LEFT JOIN stg_stores s ON s.store_id = o.store_id
WHERE o.year_month IS NOT NULL AND o.sales_achievement_pct IS NOT NULL AND o.sales_achievement_pct < 80
GROUP BY 1, 2, 3, 4"""

STREAM_DEPARTMENT_SATISFACTION_SQL = f"""{_W}
SELECT e.department, count(*) AS employee_months, {_mean('p.employee_satisfaction', 3)} AS avg_satisfaction
FROM stg_monthly_performance p JOIN emp_now e ON e.employee_id = p.employee_id
WHERE e.department IS NOT NULL GROUP BY 1 ORDER BY 1"""


def _q(table: str, first: str, column: str, reason: str, cond: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({first} AS VARCHAR) AS record_id, '{column}' AS column_name, "
            f"'{reason}' AS reason, CAST({column} AS VARCHAR) AS raw_value FROM raw_{table} WHERE coalesce({cond}, false)")


def _raw_clean(table: str) -> str:
    cols = [f"{_text(c)} AS {c}" if t == "string" else c for c, t in RAW_TYPES[table]]
    return f"raw_{table} AS (SELECT {', '.join(cols)} FROM {table})"


_DF = "regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL"
_YM = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}') AND try_strptime({c}, '%Y-%m') IS NOT NULL"


def _bad_date(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT ({_DF.format(c=c)})"


def _bad_month(c: str) -> str:
    return f"{c} IS NULL OR NOT coalesce({_YM.format(c=c)}, false)"


def _bad_flag(c: str) -> str:
    return f"{c} IS NOT NULL AND lower({c}) NOT IN ('true', 'false', '1', '0')"


QUARANTINE_RAW_ROWS_SQL = "WITH " + ", ".join(_raw_clean(t) for t in (
    "employees", "stores", "monthly_performance", "role_kpis", "business_outcomes")) + "\n" + "\nUNION ALL ".join([
        _q("employees", "Employee_Id", "Hire_Date", "bad_date", _bad_date("Hire_Date")),
        _q("employees", "Employee_Id", "Exit_Date", "bad_date", _bad_date("Exit_Date")),
        _q("employees", "Employee_Id", "Age", "age_out_of_range", "Age IS NOT NULL AND (Age < 0 OR Age > 99)"),
        _q("stores", "Store_Id", "Opening_Date", "bad_date", _bad_date("Opening_Date")),
        _q("monthly_performance", "Employee_Id", "Year_Month", "bad_month", _bad_month("Year_Month")),
        _q("monthly_performance", "Employee_Id", "Training_Hours", "training_out_of_range",
           "Training_Hours < 0 OR Training_Hours > 200"),
        _q("monthly_performance", "Employee_Id", "Promotion_Flag", "flag_unrecognised", _bad_flag("Promotion_Flag")),
        _q("monthly_performance", "Employee_Id", "Salary_Increase_Flag", "flag_unrecognised",
           _bad_flag("Salary_Increase_Flag")),
        _q("role_kpis", "Employee_Id", "Year_Month", "bad_month", _bad_month("Year_Month")),
        _q("business_outcomes", "Store_Id", "Year_Month", "bad_month", _bad_month("Year_Month")),
        _q("business_outcomes", "Store_Id", "Sales_Target", "zero_target", "Sales_Target = 0"),
    ])


def _dup(table: str, keys: list[str]) -> str:
    parts = [f"strftime({k}, '%Y-%m')" if k == "year_month" else k for k in keys]
    parts += ["CAST(NULL AS VARCHAR)"] * (3 - len(keys))
    cond = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, {', '.join(f'{p} AS key_{i + 1}' for i, p in enumerate(parts))}, "
            f"CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows "
            f"FROM (SELECT *, count(*) AS n FROM stg_{table} WHERE {cond} GROUP BY ALL) GROUP BY {', '.join(keys)} "
            f"HAVING sum(n) > 1")


DUPLICATE_KEY_REPORT_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT * FROM ({' UNION ALL '.join([
    _dup('employees', ['employee_id']), _dup('stores', ['store_id']),
    _dup('monthly_performance', ['employee_id', 'year_month']), _dup('role_kpis', ['employee_id', 'year_month']),
    _dup('business_outcomes', ['store_id', 'department', 'year_month'])])})
ORDER BY 1, 2, 3, 4"""

STORE_DEPARTMENT_STAFFING_SQL = f"""{_W},
staff AS (SELECT store_id, department, year_month, count(*) AS employee_months FROM clean_fact
          WHERE store_id IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2, 3)
SELECT o.store_id, o.department, o.year_month, o.sales_actual, coalesce(s.employee_months, 0) AS employee_months,
       o.sales_actual / nullif(CAST(coalesce(s.employee_months, 0) AS DOUBLE), 0) AS sales_per_employee_month
FROM latest_outcomes o LEFT JOIN staff s USING (store_id, department, year_month)
ORDER BY 1, 2, 3"""

MANAGER_SPAN_OF_CONTROL_SQL = f"""{_W},
spans AS (SELECT manager_id AS employee_id, count(*) AS direct_reports FROM emp_now
          WHERE manager_id IS NOT NULL AND manager_id <> employee_id GROUP BY 1)
SELECT e.job_level, count(*) AS managers, CAST(sum(s.direct_reports) AS BIGINT) AS direct_reports,
       avg(s.direct_reports) AS mean_span, CAST(median(s.direct_reports) AS DOUBLE) AS median_span,
       max(s.direct_reports) AS max_span
FROM spans s JOIN emp_now e USING (employee_id) WHERE e.job_level IS NOT NULL
GROUP BY 1 ORDER BY 1"""


EMPLOYEE_HISTORY_AS_OF_SQL = f"""WITH h AS ({SCD2_EMPLOYEE_HISTORY_SQL})
SELECT employee_id, valid_from, department, job_role, job_level, employment_type, base_salary_annual, store_id,
       manager_id, exit_date
FROM h WHERE valid_from < TIMESTAMP '2025-02-01' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2025-02-01')"""

MONTH_CLOSE_RESTATEMENTS_SQL = f"""{_W},
early AS (SELECT * FROM stg_monthly_performance
          WHERE Extracted_At <= year_month + INTERVAL 1 MONTH + INTERVAL 35 DAY),
closed AS ({_latest('early', ['employee_id', 'year_month'], PERF_COLUMNS)})
SELECT f.year_month, count(c.employee_id) AS closed_count, count(*) AS final_count,
       count(*) FILTER (WHERE c.employee_id IS NULL) AS added_late,
       count(*) FILTER (WHERE c.employee_id IS NOT NULL
                        AND c.performance_rating IS DISTINCT FROM f.performance_rating) AS restated,
       avg(c.performance_rating) AS closed_avg, avg(f.performance_rating) AS final_avg
FROM latest_perf f LEFT JOIN closed c ON f.employee_id = c.employee_id AND f.year_month = c.year_month
GROUP BY f.year_month ORDER BY f.year_month"""

LEAVER_RUN_UP_SQL = f"""{_W},
run_up AS (
  SELECT f.*, CAST(date_diff('month', f.year_month, e.exit_date) AS INTEGER) AS months_before
  FROM clean_fact f JOIN emp_now e ON f.employee_id = e.employee_id
  WHERE f.department IS NOT NULL AND e.exit_date IS NOT NULL),
peers AS (
  SELECT department, year_month, avg(employee_satisfaction) AS s, avg(engagement_index) AS g, avg(absenteeism_days) AS a
  FROM clean_fact WHERE is_active GROUP BY department, year_month)
SELECT months_before, count(*) AS leaver_rows,
       avg(employee_satisfaction) FILTER (WHERE s IS NOT NULL) AS leaver_satisfaction,
       avg(s) FILTER (WHERE employee_satisfaction IS NOT NULL) AS peer_satisfaction,
       avg(engagement_index) FILTER (WHERE g IS NOT NULL) AS leaver_engagement,
       avg(g) FILTER (WHERE engagement_index IS NOT NULL) AS peer_engagement,
       avg(absenteeism_days) FILTER (WHERE a IS NOT NULL) AS leaver_absence,
       avg(a) FILTER (WHERE absenteeism_days IS NOT NULL) AS peer_absence
FROM run_up r LEFT JOIN peers p ON r.department = p.department AND r.year_month = p.year_month
WHERE months_before BETWEEN 0 AND 12 GROUP BY months_before ORDER BY months_before"""

CONFORMED_KEYS_SQL = f"""WITH {STAGED_CTES_SQL},
keys AS (
  SELECT 'employees' AS table_name, store_id, department FROM stg_employees
  UNION ALL SELECT 'business_outcomes', store_id, department FROM stg_business_outcomes),
names AS (
  SELECT department, lower(trim(department, chr(32) || chr(9) || chr(10) || chr(13))) AS alike, count(*) AS n
  FROM keys WHERE department IS NOT NULL GROUP BY department),
best AS (SELECT department, first_value(department) OVER (PARTITION BY alike ORDER BY n DESC, department) AS repaired FROM names),
ids AS (SELECT lower(trim(store_id, chr(32) || chr(9) || chr(10) || chr(13))) AS alike, min(store_id) AS repaired
        FROM stg_stores WHERE store_id IS NOT NULL GROUP BY 1)
SELECT table_name, 'store_id' AS column_name, store_id AS found_value, repaired AS repaired_value, count(*) AS row_count
FROM keys JOIN ids ON lower(trim(store_id, chr(32) || chr(9) || chr(10) || chr(13))) = alike
WHERE NOT EXISTS (SELECT 1 FROM stg_stores s WHERE s.store_id = keys.store_id) GROUP BY ALL
UNION ALL
SELECT table_name, 'department', k.department, repaired, count(*)
FROM keys k JOIN best b ON k.department = b.department WHERE k.department <> repaired GROUP BY ALL"""

_BY_BATCH = """count(*) FILTER (WHERE Extracted_At < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS regular_rows,
       count(*) FILTER (WHERE Extracted_At >= TIMESTAMPTZ '2024-07-01 00:00:00+00') AS backfill_rows"""
CONCURRENT_EXTRACT_MERGE_SQL = f"""{_W}
SELECT 'monthly_performance' AS table_name, year_month, {_BY_BATCH} FROM latest_perf GROUP BY year_month
UNION ALL SELECT 'role_kpis', year_month, {_BY_BATCH} FROM latest_kpis GROUP BY year_month
UNION ALL SELECT 'business_outcomes', year_month, {_BY_BATCH} FROM latest_outcomes GROUP BY year_month"""
