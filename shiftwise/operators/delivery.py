"""Months that the source systems have not delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.dates import month_index


def _gaps(rows: DataFrame, table: str, series: str, department: str | None, last_month: str) -> DataFrame:
    """Runs of months without a row, from the first month of each series to ``last_month`` or the table's latest."""
    latest = rows.agg(F.max("year_month").alias("m")).scalar()
    of_series = [F.col(series).alias("series_id"), (F.col(department) if department else F.lit(None).cast("string")).alias("department")]
    following = F.lead("year_month").over(Window.partitionBy("series_id", "department").orderBy("year_month"))
    return (rows.select(*of_series, "year_month", F.least(latest, F.expr(last_month)).alias("expected_to"))
            .withColumn("first_missing", F.add_months("year_month", 1))
            .withColumn("last_missing", F.least(F.add_months(following, -1), "expected_to"))
            .where(F.col("first_missing") <= F.col("last_missing"))
            .select(F.lit(table).alias("table_name"), "series_id", "department", "first_missing", "last_missing",
                    (month_index(F.col("last_missing")) - month_index(F.col("first_missing")) + 1).cast("long").alias("months")))


def delivery_gaps(performance: DataFrame, kpis: DataFrame, outcomes: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per unbroken run of missing months of an employee (in performance or KPIs) or of a store's department.

    Takes the latest-version tables, one row per key and month.  Nothing is expected of an employee after the month of
    their exit, nor of any series before its own first month.
    """
    exits = employees.select("employee_id", "exit_date")
    of_employees = [_gaps(rows.join(exits, "employee_id", "left"), table, "employee_id", None, "trunc(exit_date, 'MM')")
                    for rows, table in ((performance, "monthly_performance"), (kpis, "role_kpis"))]
    return of_employees[0].union(of_employees[1]).union(
        _gaps(outcomes, "business_outcomes", "store_id", "department", "CAST(NULL AS DATE)"))
