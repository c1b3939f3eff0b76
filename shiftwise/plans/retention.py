"""Erasing the personal data of employees who left longer ago than the retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.dedup import current_employees
from shiftwise.operators.staging import DEFAULT_AS_OF
from shiftwise.plans.layers import BUILDERS, csv_copy
from shiftwise.session import checkpoint_root
from shiftwise.sources.tables import TableStore

PERSONAL_TABLES = {"employees": "employee_rows", "monthly_performance": "performance_rows", "role_kpis": "kpi_rows"}
DERIVED_TABLES = ("dim_employee", "dim_manager", "fact_employee_monthly")


def erase_expired_leavers(spark: SparkSession, staged: dict[str, DataFrame], root: str, as_of=DEFAULT_AS_OF,
                          keep_months: int = 24) -> DataFrame:
    """Publish the staged tables and those derived from them without expired leavers; one row per erased employee.

    An employee is expired when the exit date of their latest snapshot lies
    before ``as_of`` minus ``keep_months``.  All their rows go, and their name
    goes from the rows of those they managed.  ``root`` must be a new folder:
    no version in it ever held the erased data.  Once readers have moved
    there, its owner deletes the old folder; this job deletes nothing.
    """
    checkpoint_root(spark)
    store = TableStore(spark, root)
    if any(store.current(name) for name in (*PERSONAL_TABLES, *DERIVED_TABLES)):
        raise ValueError(f"{root} already holds published tables; erased copies need a new folder")
    limit = F.add_months(F.lit(as_of).cast("date"), -keep_months)
    expired = (current_employees(staged["employees"]).where(F.col("exit_date") < limit)
               .select("employee_id", "exit_date").checkpoint())
    ids = expired.select("employee_id")
    kept = {name: staged[name].join(ids, "employee_id", "left_anti").select(*staged[name].columns) for name in PERSONAL_TABLES}
    cleared = (kept["employees"].where(F.col("manager_name").isNotNull())
               .groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("names_cleared")))
    managers = ids.select(F.col("employee_id").alias("__expired"))
    kept["employees"] = (kept["employees"].join(managers, F.col("manager_id") == F.col("__expired"), "left")
                         .withColumn("manager_name", F.when(F.col("__expired").isNull(), F.col("manager_name")))
                         .drop("__expired"))
    report = expired
    for name, column in PERSONAL_TABLES.items():
        report = report.join(staged[name].groupBy("employee_id").agg(F.count(F.lit(1)).alias(column)), "employee_id", "left")
    report = report.join(cleared, "employee_id", "left").na.fill(0)
    for name, df in kept.items():
        store.publish(name, df, **csv_copy(name))
    written = {name: store.read(name) for name in PERSONAL_TABLES}
    for name in DERIVED_TABLES:
        store.publish(name, BUILDERS[name](written), **csv_copy(name))
    store.publish("erased_leavers", report)
    return store.read("erased_leavers")
