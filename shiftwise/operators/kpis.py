"""Role KPIs in long form and their distribution per job role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.quantiles import with_quantiles


def kpi_long_format(kpis: DataFrame) -> DataFrame:
    """One row per employee, month and named KPI slot (slots without a name are skipped)."""
    slots = F.explode(F.array(*[
        F.struct(F.lit(i).alias("kpi_slot"), F.col(f"kpi_{i}_name").alias("kpi_name"),
                 F.col(f"kpi_{i}_value").alias("kpi_value"))
        for i in (1, 2, 3)]))
    return (kpis.select("employee_id", "year_month", slots.alias("s"))
            .select("employee_id", "year_month", "s.kpi_slot", "s.kpi_name", "s.kpi_value")
            .where(F.col("kpi_name").isNotNull()))


def kpi_stats_by_role_and_name(kpi_long: DataFrame, employees_now: DataFrame) -> DataFrame:
    """Count, mean, range and exact median of each KPI's values per job role."""
    roles = employees_now.where(F.col("job_role").isNotNull()).select("employee_id", "job_role")
    keys, value = ["job_role", "kpi_name"], F.col("kpi_value")
    named = kpi_long.join(roles, "employee_id", "inner")
    agg = named.groupBy(*keys).agg(F.count(value).alias("n"), F.avg(value).alias("mean_value"), F.min(value).alias("min_value"),
                                   F.max(value).alias("max_value"))
    return with_quantiles(agg, named, keys, value, {"median_value": 0.5}).orderBy(*keys)
