"""Staging transforms: type and clean each raw extract, keeping every row.

Each function takes a raw DataFrame (as returned by ``sources.read_raw``),
renames the known export headers to lower snake case in input order, parses
dates and months leniently and appends derived columns.  Repeated and
restated rows are all kept; deduplication is a separate, explicit step
(``operators.dedup``).  Everything is one projection: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.bins import AGE_BANDS, label_bins
from shiftwise.functions.dates import parse_day_first_date, parse_year_month
from shiftwise.functions.flags import truthy_flag
from shiftwise.functions.numeric import percentage

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Export header -> staged column name, per table, in export order.
RENAMES = {
    "employees": {
        "Employee_Id": "employee_id", "Full_Name": "full_name", "Age": "age",
        "Education_Level": "education_level", "Hire_Date": "hire_date", "Exit_Date": "exit_date",
        "Department": "department", "Job_Role": "job_role", "Job_Level": "job_level",
        "Employment_Type": "employment_type", "Base_Salary_Annual": "base_salary_annual",
        "Store_Location": "store_location", "Store_Location_Latitude": "store_location_latitude",
        "Store_Location_Longitude": "store_location_longitude", "Store_Id": "store_id",
        "Manager_Id": "manager_id", "Manager_Name": "manager_name", "Manager_Status": "manager_status",
    },
    "stores": {
        "Store_Id": "store_id", "Store_Name": "store_name", "City": "city",
        "City_Latitude": "city_latitude", "City_Longitude": "city_longitude",
        "Store_Type": "store_type", "Opening_Date": "opening_date",
    },
    "monthly_performance": {
        "Employee_Id": "employee_id", "Year_Month": "year_month",
        "Performance_Rating": "performance_rating", "Training_Hours": "training_hours",
        "Overtime_Hours": "overtime_hours", "Absenteeism_Days": "absenteeism_days",
        "Promotion_Flag": "promotion_flag", "Salary_Increase_Flag": "salary_increase_flag",
        "Monthly_Bonus": "monthly_bonus", "Benefits_Cost": "benefits_cost",
        "Employee_Satisfaction": "employee_satisfaction", "Engagement_Index": "engagement_index",
        "Manager_Evaluation": "manager_evaluation",
    },
    "role_kpis": {
        "Employee_Id": "employee_id", "Year_Month": "year_month", "Kpi_1_Value": "kpi_1_value",
        "Kpi_1_Name": "kpi_1_name", "Kpi_2_Value": "kpi_2_value", "Kpi_2_Name": "kpi_2_name",
        "Kpi_3_Value": "kpi_3_value", "Kpi_3_Name": "kpi_3_name",
        "Productivity_Index": "productivity_index",
    },
    "business_outcomes": {
        "Store_Id": "store_id", "Department": "department", "Year_Month": "year_month",
        "Sales_Target": "sales_target", "Sales_Actual": "sales_actual",
        "Customer_Satisfaction": "customer_satisfaction", "Nps_Score": "nps_score",
        "Waste_Percentage": "waste_percentage", "On_Time_Delivery": "on_time_delivery",
    },
}


def _project(df: DataFrame, table: str, replace: dict[str, Column]) -> list[Column]:
    """Input columns in order: known ones renamed (and replaced when given), others kept."""
    renames = RENAMES[table]
    cols = []
    for name in df.columns:
        target = renames.get(name, name)
        col = replace.get(target, F.col(f"`{name}`"))
        cols.append(col.alias(target))
    return cols


def _as_of_lit(as_of) -> Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def stage_employees(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Employees: typed dates and age, then is_active, tenure_days and age_band."""
    hire = parse_day_first_date(F.col("Hire_Date"))
    exit_ = parse_day_first_date(F.col("Exit_Date"))
    typed = raw.select(*_project(raw, "employees", {
        "age": F.col("Age").cast("int"),
        "hire_date": hire,
        "exit_date": exit_,
    }))
    return typed.withColumns({
        "is_active": F.col("exit_date").isNull(),
        "tenure_days": F.datediff(F.coalesce(F.col("exit_date"), _as_of_lit(as_of)), F.col("hire_date")),
        "age_band": label_bins(F.col("age"), AGE_BANDS, closed="left"),
    })


def stage_stores(raw: DataFrame) -> DataFrame:
    """Stores: day-first opening date parsed; everything else copied."""
    return raw.select(*_project(raw, "stores", {"opening_date": parse_day_first_date(F.col("Opening_Date"))}))


def _with_year_month_parts(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("year_month"), "month": F.month("year_month")})


def stage_monthly_performance(raw: DataFrame) -> DataFrame:
    """Monthly performance: month parsed, flags read by truthiness, year and month added."""
    staged = raw.select(*_project(raw, "monthly_performance", {
        "year_month": parse_year_month(F.col("Year_Month")),
        "promotion_flag": truthy_flag(F.col("Promotion_Flag")),
        "salary_increase_flag": truthy_flag(F.col("Salary_Increase_Flag")),
    }))
    return _with_year_month_parts(staged)


def stage_role_kpis(raw: DataFrame) -> DataFrame:
    """Role KPIs: month parsed, year and month added."""
    staged = raw.select(*_project(raw, "role_kpis", {"year_month": parse_year_month(F.col("Year_Month"))}))
    return _with_year_month_parts(staged)


def stage_business_outcomes(raw: DataFrame) -> DataFrame:
    """Store outcomes: month parsed, year, month and sales_achievement_pct added."""
    staged = raw.select(*_project(raw, "business_outcomes", {
        "year_month": parse_year_month(F.col("Year_Month")),
    }))
    return _with_year_month_parts(staged).withColumn(
        "sales_achievement_pct", percentage(F.col("sales_actual"), F.col("sales_target")))


STAGERS = {
    "employees": stage_employees,
    "stores": stage_stores,
    "monthly_performance": stage_monthly_performance,
    "role_kpis": stage_role_kpis,
    "business_outcomes": stage_business_outcomes,
}


def stage_table(table: str, raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the staging transform of ``table``."""
    if table == "employees":
        return stage_employees(raw, as_of)
    return STAGERS[table](raw)


def stage_all(raw_tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Stage every raw table in the mapping."""
    return {name: stage_table(name, df, as_of) for name, df in raw_tables.items()}
