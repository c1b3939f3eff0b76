"""Workforce analytics over the current employee dimension.

Inputs are the current employee rows (``dedup.current_employees``: one row
per employee, latest snapshot).  Exact medians and percentiles use Spark's
``percentile`` aggregate, whose state is a map from distinct value to
count: it combines partially on the map side and grows with the distinct
values of a group (salaries, day counts), not with its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.bins import TENURE_BANDS, label_bins
from shiftwise.functions.numeric import percentage
from shiftwise.operators.staging import DEFAULT_AS_OF


def _leavers() -> F.Column:
    return F.count_if(~F.col("is_active"))


def turnover_by_store(employees_now: DataFrame, stores: DataFrame) -> DataFrame:
    """Employees, leavers and turnover rate per store id named by employees, with store attributes."""
    agg = (employees_now.where(F.col("store_id").isNotNull()).groupBy("store_id")
           .agg(F.count(F.lit(1)).alias("total_employees"), _leavers().alias("leavers"))
           .withColumn("turnover_rate_pct", percentage(F.col("leavers"), F.col("total_employees"))))
    attrs = stores.select("store_id", "store_name", "city", "store_type")
    return agg.join(attrs, "store_id", "left").orderBy(F.desc_nulls_last("turnover_rate_pct"), "store_id")


def turnover_by_manager(employees_now: DataFrame) -> DataFrame:
    """Direct reports (self-references included), leavers and turnover rate per manager id."""
    agg = (employees_now.where(F.col("manager_id").isNotNull()).groupBy("manager_id")
           .agg(F.count(F.lit(1)).alias("direct_reports"), _leavers().alias("leavers"))
           .withColumn("turnover_rate_pct", percentage(F.col("leavers"), F.col("direct_reports"))))
    names = employees_now.select(F.col("employee_id").alias("manager_id"), F.col("full_name").alias("manager_name"))
    return (agg.join(names, "manager_id", "left")
            .select("manager_id", "manager_name", "direct_reports", "leavers", "turnover_rate_pct")
            .orderBy(F.desc_nulls_last("turnover_rate_pct"), "manager_id"))


def tenure_band(days: F.Column) -> F.Column:
    return label_bins(days, TENURE_BANDS, closed="left")


def turnover_by_tenure_band(employees_now: DataFrame) -> DataFrame:
    """Employees, leavers, leaver share and median tenure per tenure band."""
    banded = employees_now.withColumn("tenure_band", tenure_band(F.col("tenure_days")))
    return (banded.where(F.col("tenure_band").isNotNull()).groupBy("tenure_band")
            .agg(F.count(F.lit(1)).alias("employees"), _leavers().alias("leavers"),
                 F.median("tenure_days").alias("median_tenure_days"))
            .withColumn("leaver_pct", percentage(F.col("leavers"), F.col("employees")))
            .select("tenure_band", "employees", "leavers", "leaver_pct", "median_tenure_days")
            .orderBy("tenure_band"))


def cohort_retention_by_hire_year(employees_now: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Eligible and retained employees of each hire-year cohort at each whole year since hire.

    The k-th anniversary is ``add_months(hire_date, 12k)`` (29 February falls
    back to 28 February).  Each employee contributes one row per anniversary
    up to ``as_of``, at most one per year of tenure.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    limit = F.lit(as_of)
    hired = employees_now.where(F.col("hire_date").isNotNull())
    years = F.greatest(F.year(limit) - F.year("hire_date"), F.lit(0))
    per_year = (hired.select("hire_date", "exit_date", F.explode(F.sequence(F.lit(0), years)).alias("k"))
                .withColumn("anniversary", F.add_months("hire_date", F.col("k") * 12))
                .where(F.col("anniversary") <= limit))
    return (per_year.groupBy(F.year("hire_date").alias("hire_year"), F.col("k").alias("years_since_hire"))
            .agg(F.count(F.lit(1)).alias("eligible"),
                 F.count_if(F.col("exit_date").isNull() | (F.col("exit_date") > F.col("anniversary"))).alias("retained"))
            .withColumn("retention_pct", percentage(F.col("retained"), F.col("eligible")))
            .orderBy("hire_year", "years_since_hire"))


def leaver_tenure_summary(employees_now: DataFrame) -> DataFrame:
    """Leavers per department and the mean, median and range of their tenure in days."""
    leavers = employees_now.where(~F.col("is_active") & F.col("department").isNotNull())
    return (leavers.groupBy("department").agg(
        F.count(F.lit(1)).alias("leavers"),
        F.avg("tenure_days").alias("mean_tenure_days"),
        F.median("tenure_days").alias("median_tenure_days"),
        F.min("tenure_days").alias("min_tenure_days"),
        F.max("tenure_days").alias("max_tenure_days"))
        .orderBy(F.desc("leavers"), "department"))


def _active_salaries(employees_now: DataFrame, *keys: str) -> DataFrame:
    cond = F.col("is_active") & F.col("base_salary_annual").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return employees_now.where(cond)


SALARY_PERCENTILES = (("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90))


def salary_percentiles_by_level(employees_now: DataFrame) -> DataFrame:
    """Exact, interpolated salary percentiles of active employees per job level."""
    probs = [p for _, p in SALARY_PERCENTILES]
    agg = (_active_salaries(employees_now, "job_level").groupBy("job_level")
           .agg(F.count(F.lit(1)).alias("employees"),
                F.percentile("base_salary_annual", F.array(*[F.lit(p) for p in probs])).alias("q")))
    return agg.select("job_level", "employees",
                      *[F.col("q")[i].alias(name) for i, (name, _) in enumerate(SALARY_PERCENTILES)]).orderBy("job_level")


def approx_salary_quantiles(employees_now: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of active salaries per job level (rank error 1/accuracy)."""
    agg = (_active_salaries(employees_now, "job_level").groupBy("job_level")
           .agg(F.count(F.lit(1)).alias("employees"),
                F.percentile_approx("base_salary_annual", [0.5, 0.9], accuracy).alias("q")))
    return agg.select("job_level", "employees", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")).orderBy("job_level")


def pay_gap_by_employment_type(employees_now: DataFrame, reference_type: str = "Full-time") -> DataFrame:
    """Median active salary per department, level and employment type, relative to the full-time median."""
    keys = ["department", "job_level", "employment_type"]
    medians = (_active_salaries(employees_now, *keys).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("employees"), F.median("base_salary_annual").alias("median_salary")))
    reference = medians.where(F.col("employment_type") == reference_type).select(
        "department", "job_level", F.col("median_salary").alias("reference_median"))
    return (medians.join(reference, ["department", "job_level"], "left")
            .withColumn("ratio_to_full_time", F.try_divide(F.col("median_salary"), F.col("reference_median")))
            .select(*keys, "employees", "median_salary", "ratio_to_full_time")
            .orderBy(*keys))


def month(col: F.Column) -> F.Column:
    """First day of the month of a DATE."""
    return F.trunc(col, "month")


def headcount_by_month_department(employees_now: DataFrame, spine: DataFrame) -> DataFrame:
    """Headcount at the start and end of each spine month, hires and exits, per department.

    Counting works on monthly event totals instead of employee-month pairs:
    per department and month, hires and "closing" events (the later of hire
    and exit) are summed, and running totals over months give the
    headcounts.  Only the month series of each department passes through a
    window, so a department holding most employees costs no more than any
    other.  Every spine month appears for every department, zeros included.
    """
    counted = employees_now.where(F.col("hire_date").isNotNull() & F.col("department").isNotNull())
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    hires = counted.select("department", month(F.col("hire_date")).alias("year_month"),
                           one.alias("a"), zero.alias("b"), one.alias("h"), zero.alias("x"), zero.alias("s"))
    left = counted.where(F.col("exit_date").isNotNull())
    closes = left.select("department", month(F.greatest("hire_date", "exit_date")).alias("year_month"),
                         zero.alias("a"), one.alias("b"), zero.alias("h"), zero.alias("x"), zero.alias("s"))
    exits = left.select("department", month(F.col("exit_date")).alias("year_month"),
                        zero.alias("a"), zero.alias("b"), zero.alias("h"), one.alias("x"), zero.alias("s"))
    departments = counted.select("department").distinct()
    bounds = spine.agg(F.min("year_month").alias("lo"), F.max("year_month").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        grid = departments.select("department", F.lit(None).cast("date").alias("year_month"),
                                  zero.alias("a"), zero.alias("b"), zero.alias("h"), zero.alias("x"),
                                  zero.alias("s")).where(F.lit(False))
    else:
        months = F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 MONTH"))
        grid = departments.select("department", F.explode(months).alias("year_month"),
                                  zero.alias("a"), zero.alias("b"), zero.alias("h"), zero.alias("x"), one.alias("s"))
    events = (hires.unionByName(closes).unionByName(exits).unionByName(grid)
              .groupBy("department", "year_month")
              .agg(*[F.sum(c).alias(c) for c in ("a", "b", "h", "x", "s")]))
    running = Window.partitionBy("department").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    series = events.withColumns({"ca": F.sum("a").over(running), "cb": F.sum("b").over(running)})
    return (series.where(F.col("s") > 0).select(
        "year_month", "department",
        (F.col("ca") - F.col("a") - (F.col("cb") - F.col("b"))).alias("headcount_start"),
        (F.col("ca") - F.col("cb")).alias("headcount_end"),
        F.col("h").alias("hires"), F.col("x").alias("exits"))
        .orderBy("year_month", "department"))


def rolling_attrition_by_department(headcount: DataFrame, months: int = 12) -> DataFrame:
    """Exits over the last ``months`` spine months against the mean month-end headcount."""
    window = Window.partitionBy("department").orderBy("year_month").rowsBetween(-(months - 1), 0)
    rolled = headcount.select(
        "year_month", "department",
        F.count(F.lit(1)).over(window).cast("int").alias("months_in_window"),
        F.sum("exits").over(window).cast("bigint").alias("exits_12m"),
        F.avg("headcount_end").over(window).alias("avg_headcount"))
    return rolled.withColumn("attrition_pct", percentage(F.col("exits_12m"), F.col("avg_headcount"))).orderBy(
        "year_month", "department")


def manager_scorecard(employees_now: DataFrame, fact: DataFrame) -> DataFrame:
    """Direct reports, active reports, leavers, team performance and active pay per manager."""
    reports = employees_now.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
    counts = reports.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_if(F.col("is_active")).alias("active_reports"),
        _leavers().alias("leavers"),
        F.avg(F.when(F.col("is_active"), F.col("base_salary_annual"))).alias("avg_active_salary"))
    team = (fact.select("employee_id", "performance_rating")
            .join(reports.select("employee_id", "manager_id"), "employee_id", "inner")
            .groupBy("manager_id").agg(F.avg("performance_rating").alias("avg_team_performance")))
    found = employees_now.select(F.col("employee_id").alias("manager_id")).distinct().withColumn("manager_found", F.lit(True))
    return (counts.join(team, "manager_id", "left").join(found, "manager_id", "left")
            .select("manager_id", F.coalesce("manager_found", F.lit(False)).alias("manager_found"),
                    "direct_reports", "active_reports", "leavers", "avg_team_performance", "avg_active_salary")
            .orderBy("manager_id"))


def manager_span_of_control(employees_now: DataFrame) -> DataFrame:
    """Per job level of the manager: managers, their direct reports in total, and mean, median and largest span.

    Direct reports are current employees naming the manager (not
    themselves); managers are counted at their own current job level, and
    managers with no current employee row or no job level are left out.
    """
    spans = (employees_now.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
             .groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("direct_reports")))
    levels = employees_now.where(F.col("job_level").isNotNull()).select("employee_id", "job_level")
    return (spans.join(levels, "employee_id", "inner").groupBy("job_level").agg(
        F.count(F.lit(1)).alias("managers"),
        F.sum("direct_reports").cast("bigint").alias("direct_reports"),
        F.avg("direct_reports").alias("mean_span"),
        F.median("direct_reports").alias("median_span"),
        F.max("direct_reports").alias("max_span"))
        .orderBy("job_level"))
