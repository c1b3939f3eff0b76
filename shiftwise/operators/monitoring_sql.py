"""Reference SQL (DuckDB dialect) for month totals, delivery gaps, changed view figures and the effect of training."""

from shiftwise.operators import model_sql
from shiftwise.operators.analytics_sql import CONFORMED_KEYS_SQL, LATEST_CTES_SQL, OUTCOME_COLUMNS, _latest, _total

_BUCKET = """CASE WHEN training_hours > 0 AND training_hours <= 5 THEN '0-5h' WHEN training_hours > 5 AND training_hours <= 10 THEN '6-10h'
  WHEN training_hours > 10 AND training_hours <= 20 THEN '11-20h' WHEN training_hours > 20 AND training_hours <= 40 THEN '21-40h'
  WHEN training_hours > 40 AND training_hours <= 200 THEN '40h+' END"""

_TOTALS = {"rating": "performance_rating", "productivity": "productivity_index", "satisfaction": "employee_satisfaction",
           "engagement": "engagement_index", "evaluation": "manager_evaluation"}

DRILLDOWN_TOTALS_SQL = f"""SELECT year_month, department, job_role, job_level, age_band, {_BUCKET} AS training_bucket, count(*) AS fact_rows,
  {', '.join(f"{_total(c)} AS {name}_sum, count({c}) AS {name}_count" for name, c in _TOTALS.items())}
FROM ({model_sql.FACT_EMPLOYEE_MONTHLY_SQL}) GROUP BY ALL"""

# Key and figures of every view.
_FIGURES = {
    "turnover_by_department": ("department", "total_employees resigned_employees turnover_rate_pct"),
    "salary_by_job_level": ("job_level || '|' || department", "avg_salary median_salary employee_count"),
    "performance_by_month": ("year_month", "avg_performance employee_count"),
    "manager_team_performance": ("manager_id", "avg_performance avg_engagement avg_satisfaction team_size"),
    "training_vs_performance": ("training_bucket", "avg_performance avg_productivity employee_months"),
    "store_revenue": ("store_id", """total_sales_target total_sales_actual avg_customer_satisfaction avg_nps_score avg_waste_pct
                                     avg_on_time_delivery overall_achievement_pct"""),
    "satisfaction_by_department": ("department", "avg_satisfaction avg_engagement avg_manager_eval employee_months"),
    "productivity_by_role": ("job_role", "avg_productivity avg_performance employee_months"),
    "promotion_candidates": ("employee_id", "promotion_score total_promotions months_observed"),
    "age_vs_performance": ("age_band", "avg_performance avg_productivity avg_satisfaction employee_months"),
}


def _figures(early: bool) -> str:
    extracts = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE Extracted_At < TIMESTAMPTZ '2025-02-01 00:00:00+00')"
                         for t in ("employees", "monthly_performance", "role_kpis", "business_outcomes"))
    parts = []
    for view, (key, columns) in _FIGURES.items():
        sql = getattr(model_sql, f"{view.upper()}_SQL")
        sql = sql.replace("WITH ", f"WITH {extracts}, ", 1) if early else sql
        each = ", ".join(f"{{'column_name': '{c}', 'value': CAST({c} AS DOUBLE)}}" for c in columns.split())
        parts.append(f"""SELECT DISTINCT view_name, row_key, f.column_name, f.value FROM (
          SELECT 'v_{view}' AS view_name, CAST({key} AS VARCHAR) AS row_key, unnest([{each}]) AS f FROM ({sql}))""")
    return " UNION ALL ".join(parts)


VIEW_CHANGE_LOG_SQL = f"""SELECT view_name, row_key, column_name, o.value AS old_value, n.value AS new_value
FROM ({_figures(True)}) o FULL JOIN ({_figures(False)}) n USING (view_name, row_key, column_name)
WHERE o.value IS DISTINCT FROM n.value"""

DELIVERY_GAPS_SQL = f"""WITH {LATEST_CTES_SQL}, repairs AS ({CONFORMED_KEYS_SQL}),
repaired AS (
  SELECT o.* REPLACE (coalesce(s.repaired_value, o.store_id) AS store_id, coalesce(d.repaired_value, o.department) AS department)
  FROM stg_business_outcomes o
  LEFT JOIN repairs s ON s.table_name = 'business_outcomes' AND s.column_name = 'store_id' AND s.found_value = o.store_id
  LEFT JOIN repairs d ON d.table_name = 'business_outcomes' AND d.column_name = 'department' AND d.found_value = o.department),
outcomes AS ({_latest('repaired', ['store_id', 'department', 'year_month'], OUTCOME_COLUMNS)}),
series AS (
  SELECT 'monthly_performance' AS table_name, employee_id AS series_id, NULL AS department, year_month, exit_date
  FROM latest_perf LEFT JOIN emp_now USING (employee_id)
  UNION ALL SELECT 'role_kpis', employee_id, NULL, year_month, exit_date FROM latest_kpis LEFT JOIN emp_now USING (employee_id)
  UNION ALL SELECT 'business_outcomes', store_id, department, year_month, NULL FROM outcomes WHERE store_id IN (SELECT store_id FROM stg_stores)),
ends AS (SELECT *, least(max(year_month) OVER (PARTITION BY table_name), date_trunc('month', exit_date)) AS until FROM series),
expected AS (
  SELECT table_name, series_id, department, CAST(unnest(generate_series(min(year_month), max(until), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM ends GROUP BY table_name, series_id, department),
missing AS (
  SELECT e.*, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY e.table_name, e.series_id, e.department ORDER BY m) AS run
  FROM expected e LEFT JOIN series s ON s.table_name = e.table_name AND s.series_id = e.series_id
    AND s.department IS NOT DISTINCT FROM e.department AND s.year_month = m
  WHERE s.series_id IS NULL)
SELECT table_name, series_id, department, min(m) AS first_missing, max(m) AS last_missing, count(*) AS months
FROM missing GROUP BY table_name, series_id, department, run"""

_NEAR = "avg(performance_rating) OVER (PARTITION BY employee_id ORDER BY year(year_month) * 12 + month(year_month) RANGE BETWEEN "
TRAINING_BEFORE_AFTER_SQL = f"""WITH {LATEST_CTES_SQL}
SELECT training_bucket, count(*) AS employee_months, avg(before) AS avg_before, avg(after) AS avg_after FROM (
  SELECT CASE WHEN training_hours = 0 THEN '0h' ELSE {_BUCKET} END AS training_bucket,
         {_NEAR} 3 PRECEDING AND 1 PRECEDING) AS before, {_NEAR} 1 FOLLOWING AND 3 FOLLOWING) AS after FROM clean_fact)
WHERE training_bucket IS NOT NULL AND before IS NOT NULL AND after IS NOT NULL GROUP BY training_bucket"""
