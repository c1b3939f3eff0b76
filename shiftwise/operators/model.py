"""The star schema: four dimensions and the employee-month fact.

The fact is performance rows, left-joined to the same month's KPI rows
(two unparseable months count as the same month) and then to the
employee's current attributes.  Nothing is deduplicated here: repeated or
restated rows multiply, exactly as in the staged tables; the deduplicated
variant lives in ``operators.dedup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.skew import PIECE, deal, hot_keys, repeat

DIM_EMPLOYEE_COLUMNS = [
    "employee_id", "full_name", "age", "age_band", "education_level", "hire_date", "exit_date",
    "is_active", "tenure_days", "department", "job_role", "job_level", "employment_type",
    "base_salary_annual", "store_id", "manager_id", "manager_name", "manager_status",
]

EMPLOYEE_ATTRIBUTES = [
    "department", "job_role", "job_level", "employment_type", "store_id", "manager_id",
    "age", "age_band", "base_salary_annual", "is_active",
]

FACT_COLUMNS = [
    "employee_id", "year_month", "year", "month", "department", "job_role", "job_level",
    "employment_type", "store_id", "manager_id", "age", "age_band", "base_salary_annual", "is_active",
    "performance_rating", "training_hours", "overtime_hours", "absenteeism_days", "promotion_flag",
    "salary_increase_flag", "monthly_bonus", "benefits_cost", "employee_satisfaction",
    "engagement_index", "manager_evaluation", "kpi_1_name", "kpi_1_value", "kpi_2_name",
    "kpi_2_value", "kpi_3_name", "kpi_3_value", "productivity_index",
]

KPI_COLUMNS = [
    "kpi_1_value", "kpi_1_name", "kpi_2_value", "kpi_2_name", "kpi_3_value", "kpi_3_name",
    "productivity_index",
]

DIM_DATE_COLUMNS = ["year_month", "year", "month", "month_name", "quarter", "year_month_label"]


def dim_employee(employees: DataFrame) -> DataFrame:
    """Staged employees projected to the 18 reporting columns, one row per staged row."""
    return employees.select(*DIM_EMPLOYEE_COLUMNS)


def dim_store(stores: DataFrame) -> DataFrame:
    """Staged stores, unchanged (extra columns included)."""
    return stores


def dim_manager(employees: DataFrame) -> DataFrame:
    """One row per non-null manager_id; name, status and department from one reporting row.

    The row is the one with the smallest employee_id, then the earliest
    Extracted_At, so the result does not depend on file order or
    partitioning.  ``min_by`` over one struct keeps all three fields from
    the same row and aggregates partially on the map side.
    """
    return (employees.where(F.col("manager_id").isNotNull())
            .groupBy("manager_id")
            .agg(F.min_by(F.struct("manager_name", "manager_status", "department"),
                          F.struct("employee_id", "Extracted_At")).alias("r"))
            .select("manager_id", "r.manager_name", "r.manager_status", "r.department"))


def calendar_columns(months: DataFrame) -> DataFrame:
    """Add year, month, full month name, quarter and a yyyy-MM label to a year_month column."""
    ym = F.col("year_month")
    return months.select(
        ym, F.year(ym).alias("year"), F.month(ym).alias("month"),
        F.date_format(ym, "MMMM").alias("month_name"), F.quarter(ym).alias("quarter"),
        F.date_format(ym, "yyyy-MM").alias("year_month_label"))


def dim_date(monthly_performance: DataFrame) -> DataFrame:
    """Every month observed in the performance data, ascending; gaps stay gaps."""
    months = monthly_performance.where(F.col("year_month").isNotNull()).select("year_month").distinct()
    return calendar_columns(months).orderBy("year_month")


def dim_date_spine(monthly_performance: DataFrame) -> DataFrame:
    """Every month from the first to the last observed month, without gaps."""
    bounds = monthly_performance.agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("year_month"))
    return calendar_columns(months).orderBy("year_month")


def _employee_attributes(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", *EMPLOYEE_ATTRIBUTES)


def fact_employee_monthly(monthly_performance: DataFrame, role_kpis: DataFrame, employees: DataFrame) -> DataFrame:
    """Performance rows joined to the month's KPI rows, then to the employee's attributes.

    KPI rows match on employee_id and year_month with null months matching
    each other (a coalesced month plus an is-null flag); attribute rows
    match on employee_id.  Missing matches give nulls; duplicate matches
    multiply rows.  A placeholder id that holds a large share of the rows
    is dealt to many tasks (see ``operators.skew``).

    In a session with ``session.JOIN_CONF``, one shuffle by employee serves both joins.
    """
    month_key = F.coalesce(F.col("year_month"), F.lit("0001-01-01").cast("date")).alias("__ym")
    month_null = F.col("year_month").isNull().alias("__ym_null")
    hot = hot_keys(monthly_performance, "employee_id")
    # Few rows of one employee share both columns.  What follows from the month is left out of the shuffle.
    perf = (deal(monthly_performance.select("*", month_key, month_null), "employee_id", hot, ["year_month", "Extracted_At"])
            .drop("year_month", "year", "month", "Extracted_At"))
    kpis = repeat(role_kpis.select("employee_id", month_key, month_null, *KPI_COLUMNS), "employee_id", hot)
    together = ["employee_id", PIECE]
    if perf.sparkSession.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "false":
        perf, kpis = perf.repartition(*together), kpis.repartition(*together)
    month = F.when(~F.col("__ym_null"), F.col("__ym"))
    return (perf.join(kpis, [*together, "__ym", "__ym_null"], "left")
            .join(repeat(_employee_attributes(employees), "employee_id", hot), together, "left")
            .withColumns({"year_month": month, "year": F.year(month), "month": F.month(month)}).select(*FACT_COLUMNS))
