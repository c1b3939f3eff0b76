"""The ten analytical views of the reporting layer.

Each view drops rows whose grouping key is null, computes order-independent
means (exact decimal sums) rounded half to even, and sorts with nulls last
and ties broken by the group key, so the output order is deterministic.
Views over the fact weight every employee-month equally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.bins import TRAINING_BUCKETS, label_bins
from shiftwise.functions.numeric import exact_mean, exact_total, half_even, percentage
from shiftwise.operators.model import dim_manager
from shiftwise.operators.quantiles import with_quantiles


def _non_null(df: DataFrame, *keys: str) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def v_turnover_by_department(employees: DataFrame) -> DataFrame:
    """Employees, leavers (any parseable exit date) and turnover rate per department."""
    agg = (_non_null(employees, "department").groupBy("department").agg(
        F.count("employee_id").alias("total_employees"),
        F.count(F.when(~F.col("is_active"), F.col("employee_id"))).alias("resigned_employees")))
    return (agg.withColumn("turnover_rate_pct",
                           percentage(F.col("resigned_employees"), F.col("total_employees")))
            .orderBy(F.desc_nulls_last("turnover_rate_pct"), "department"))


def v_salary_by_job_level(employees: DataFrame) -> DataFrame:
    """Mean and exact median salary and salaried headcount per job level and department.

    The median is selected by value ranges, so no task holds all salaries of a group.
    """
    keys, salary = ["job_level", "department"], F.col("base_salary_annual")
    known = _non_null(employees, *keys)
    agg = known.groupBy(*keys).agg(exact_mean(salary, 2).alias("avg_salary"), F.count(salary).alias("employee_count"))
    return (with_quantiles(agg, known, keys, salary, {"median_salary": 0.5})
            .select(*keys, "avg_salary", half_even(F.col("median_salary"), 2).alias("median_salary"), "employee_count")
            .orderBy(F.asc("job_level"), F.desc_nulls_last("avg_salary"), F.asc("department")))


def v_performance_by_month(fact: DataFrame) -> DataFrame:
    """Average rating and number of ratings per month."""
    # year and month derive from year_month, so one null test covers all three keys.
    return (_non_null(fact, "year_month").groupBy("year", "month", "year_month").agg(
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"),
        F.count("performance_rating").alias("employee_count"))
        .orderBy("year_month"))


def v_manager_team_performance(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Team averages over employee-months and distinct team size per manager, with name and status."""
    agg = _non_null(fact, "manager_id").groupBy("manager_id").agg(
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"),
        exact_mean(F.col("engagement_index"), 3).alias("avg_engagement"),
        exact_mean(F.col("employee_satisfaction"), 3).alias("avg_satisfaction"),
        F.count_distinct("employee_id").alias("team_size"))
    managers = dim_manager(employees).select("manager_id", "manager_name", "manager_status")
    return (agg.join(managers, "manager_id", "left")
            .orderBy(F.desc_nulls_last("avg_performance"), "manager_id"))


def training_bucket(hours: Column) -> Column:
    """Monthly training hours bucket, closed on the right; 0 and values over 200 get none."""
    return label_bins(hours, TRAINING_BUCKETS, closed="right")


def v_training_vs_performance(fact: DataFrame) -> DataFrame:
    """Average performance and productivity per training-hours bucket."""
    bucketed = fact.withColumn("training_bucket", training_bucket(F.col("training_hours")))
    return (_non_null(bucketed, "training_bucket").groupBy("training_bucket").agg(
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"),
        exact_mean(F.col("productivity_index"), 3).alias("avg_productivity"),
        F.count("employee_id").alias("employee_months"))
        .orderBy("training_bucket"))


def store_revenue_totals(business_outcomes: DataFrame) -> DataFrame:
    """Per store: sales totals, rounded outcome means and overall achievement."""
    agg = _non_null(business_outcomes, "store_id").groupBy("store_id").agg(
        F.coalesce(F.sum("sales_target"), F.lit(0)).cast("bigint").alias("total_sales_target"),
        half_even(exact_total(F.col("sales_actual")), 2).alias("total_sales_actual"),
        exact_mean(F.col("customer_satisfaction"), 2).alias("avg_customer_satisfaction"),
        exact_mean(F.col("nps_score"), 2).alias("avg_nps_score"),
        exact_mean(F.col("waste_percentage"), 2).alias("avg_waste_pct"),
        exact_mean(F.col("on_time_delivery"), 2).alias("avg_on_time_delivery"))
    return agg.withColumn("overall_achievement_pct",
                          percentage(F.col("total_sales_actual"), F.col("total_sales_target")))


def v_store_revenue(business_outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """Store sales totals and outcome averages, with store attributes, highest sales first."""
    attrs = stores.select("store_id", "store_name", "city", "store_type")
    return (store_revenue_totals(business_outcomes).join(attrs, "store_id", "left")
            .orderBy(F.desc_nulls_last("total_sales_actual"), "store_id"))


def v_satisfaction_by_department(fact: DataFrame) -> DataFrame:
    """Average satisfaction, engagement and manager evaluation per department."""
    return (_non_null(fact, "department").groupBy("department").agg(
        exact_mean(F.col("employee_satisfaction"), 3).alias("avg_satisfaction"),
        exact_mean(F.col("engagement_index"), 3).alias("avg_engagement"),
        exact_mean(F.col("manager_evaluation"), 3).alias("avg_manager_eval"),
        F.count("employee_id").alias("employee_months"))
        .orderBy(F.desc_nulls_last("avg_satisfaction"), "department"))


def v_productivity_by_role(fact: DataFrame) -> DataFrame:
    """Average productivity index and performance per job role."""
    return (_non_null(fact, "job_role").groupBy("job_role").agg(
        exact_mean(F.col("productivity_index"), 3).alias("avg_productivity"),
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"),
        F.count("employee_id").alias("employee_months"))
        .orderBy(F.desc_nulls_last("avg_productivity"), "job_role"))


# Weights of the promotion score: performance (out of 5), satisfaction (out
# of 10) and productivity (out of 2) each scaled to its share of 100.
PROMOTION_WEIGHTS = (("avg_performance", 5.0, 40.0), ("avg_satisfaction", 10.0, 30.0), ("avg_productivity", 2.0, 30.0))


def promotion_score(weights=PROMOTION_WEIGHTS) -> Column:
    """Weighted, unclamped score rounded to two decimals; null if any term is null."""
    total = None
    for name, scale, weight in weights:
        term = F.col(name) / F.lit(scale) * F.lit(weight)
        total = term if total is None else total + term
    return half_even(total, 2)


def promotion_summary(fact: DataFrame) -> DataFrame:
    """Per employee: unrounded averages, promotions received, months observed and the score."""
    return (_non_null(fact, "employee_id").groupBy("employee_id").agg(
        exact_mean(F.col("performance_rating")).alias("avg_performance"),
        exact_mean(F.col("employee_satisfaction")).alias("avg_satisfaction"),
        exact_mean(F.col("productivity_index")).alias("avg_productivity"),
        F.count_if(F.col("promotion_flag")).alias("total_promotions"),
        F.count("year_month").alias("months_observed"))
        .withColumn("promotion_score", promotion_score()))


def v_promotion_candidates(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Promotion score of every active employee, highest first."""
    active = employees.where(F.col("is_active")).select(
        "employee_id", "full_name", "department", "job_role", "job_level", "base_salary_annual")
    return (promotion_summary(fact).join(active, "employee_id", "inner")
            .orderBy(F.desc_nulls_last("promotion_score"),
                     *[F.asc_nulls_last(c) for c in ("employee_id", "full_name", "department", "job_role",
                                                     "job_level", "base_salary_annual")]))


def v_age_vs_performance(fact: DataFrame) -> DataFrame:
    """Average performance, productivity and satisfaction per age band, by label."""
    return (_non_null(fact, "age_band").groupBy("age_band").agg(
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"),
        exact_mean(F.col("productivity_index"), 3).alias("avg_productivity"),
        exact_mean(F.col("employee_satisfaction"), 3).alias("avg_satisfaction"),
        F.count("employee_id").alias("employee_months"))
        .orderBy("age_band"))


FACT_VIEWS = (
    "v_performance_by_month", "v_training_vs_performance", "v_satisfaction_by_department",
    "v_productivity_by_role", "v_age_vs_performance",
)
