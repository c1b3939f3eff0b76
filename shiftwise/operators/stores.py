"""Store analytics over deduplicated store outcomes.

Inputs are the latest outcome rows (``dedup.latest_business_outcomes``),
staged stores, and for staff measures the clean fact.  Store ids match as
exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.numeric import exact_total
from shiftwise.session import checkpoint_root


def _store_totals(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("store_id").agg(exact_total(F.col("sales_actual")).alias("total_sales_actual"))


def store_rank_within_city(outcomes: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank of each store's total actual sales within its city (ties share a rank)."""
    located = stores.where(F.col("city").isNotNull()).select("store_id", "city", "store_type")
    ranked = _store_totals(outcomes).join(located, "store_id", "inner")
    city = Window.partitionBy("city")
    return (ranked.select(
        "store_id", "city", "store_type", "total_sales_actual",
        F.rank().over(city.orderBy(F.desc("total_sales_actual"))).cast("int").alias("city_rank"),
        F.count(F.lit(1)).over(city).alias("stores_in_city"))
        .orderBy("city", "city_rank", "store_id"))


def store_yoy_sales_growth(outcomes: DataFrame) -> DataFrame:
    """Yearly sales totals per store and growth against the previous calendar year."""
    yearly = outcomes.groupBy("store_id", "year").agg(
        F.coalesce(F.sum("sales_target"), F.lit(0)).cast("bigint").alias("sales_target_total"),
        exact_total(F.col("sales_actual")).alias("sales_actual_total"))
    by_year = Window.partitionBy("store_id").orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("sales_actual_total").over(by_year))
    return (yearly.withColumn("prev_sales_actual_total", prev)
            .withColumn("growth_pct", F.try_divide(F.col("sales_actual_total") - F.col("prev_sales_actual_total"),
                                                   F.col("prev_sales_actual_total")) * F.lit(100.0))
            .select("store_id", "year", "sales_target_total", "sales_actual_total", "prev_sales_actual_total",
                    "growth_pct")
            .orderBy("store_id", "year"))


def underperforming_store_months(outcomes: DataFrame, stores: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Store department months whose achievement is below ``threshold`` percent, with the shortfall."""
    short = outcomes.where(F.col("sales_achievement_pct").isNotNull() & (F.col("sales_achievement_pct") < threshold))
    attrs = stores.select("store_id", "store_type", "city")
    return (short.select("store_id", "department", "year_month", "sales_target", "sales_actual",
                         "sales_achievement_pct",
                         (F.col("sales_target") - F.col("sales_actual")).alias("shortfall"))
            .join(attrs, "store_id", "left")
            .orderBy("store_id", "department", "year_month"))


def revenue_per_employee_by_store(outcomes: DataFrame, fact: DataFrame) -> DataFrame:
    """Yearly actual sales per store divided by the distinct employees recorded there that year."""
    sales = outcomes.groupBy("store_id", "year").agg(exact_total(F.col("sales_actual")).alias("sales_actual_total"))
    staff = (fact.where(F.col("store_id").isNotNull()).select("store_id", "year", "employee_id").distinct()
             .groupBy("store_id", "year").agg(F.count(F.lit(1)).alias("staff")))
    return (sales.join(staff, ["store_id", "year"], "inner").where(F.col("staff") > 0)
            .withColumn("revenue_per_employee", F.col("sales_actual_total") / F.col("staff"))
            .orderBy("store_id", "year"))


def _pearson(x: str, y: str) -> F.Column:
    ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0)
    return F.when(ok, F.corr(x, y))


def store_vs_staff_satisfaction(outcomes: DataFrame, fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Pearson correlation across stores of customer and staff satisfaction, per store type and overall."""
    cust = (outcomes.groupBy("store_id").agg(F.avg("customer_satisfaction").alias("cust_sat"))
            .where(F.col("cust_sat").isNotNull()))
    staff = (fact.where(F.col("store_id").isNotNull()).groupBy("store_id")
             .agg(F.avg("employee_satisfaction").alias("staff_sat")).where(F.col("staff_sat").isNotNull()))
    typed = stores.where(F.col("store_type").isNotNull()).select("store_id", "store_type")
    paired = cust.join(staff, "store_id", "inner").join(typed, "store_id", "inner")
    per_type = paired.groupBy("store_type").agg(F.count(F.lit(1)).alias("stores"),
                                                _pearson("cust_sat", "staff_sat").alias("pearson_r"))
    overall = paired.agg(F.lit("ALL").alias("store_type"), F.count(F.lit(1)).alias("stores"),
                         _pearson("cust_sat", "staff_sat").alias("pearson_r"))
    return per_type.unionByName(overall).orderBy("store_type")


def top_stores_by_revenue(store_revenue: DataFrame, k: int = 5) -> DataFrame:
    """Stores ranked by total actual sales with rank at most ``k`` (ties at the boundary kept).

    The rank filter lets Spark keep only the first ``k`` ranks in every task
    before they meet, so the revenue is computed once and little of it moves.
    """
    ranked = (store_revenue.where(F.col("total_sales_actual").isNotNull())
              .withColumn("sales_rank", F.rank().over(Window.orderBy(F.desc("total_sales_actual")))))
    return (ranked.where(F.col("sales_rank") <= k)
            .select("sales_rank", "store_id", "total_sales_actual", "overall_achievement_pct", "store_name",
                    "city", "store_type")
            .orderBy("sales_rank", "store_id"))


def store_top_bottom_profile(store_revenue: DataFrame, share: float = 0.2) -> DataFrame:
    """Customer outcomes, waste, delivery and store-type mix of the top and bottom fifth of stores by sales.

    Stores are dealt into ranges of their sales and written once; a store's
    place is its row number in its range plus the sizes of the ranges before,
    so no task holds a whole fifth of the stores.
    """
    checkpoint_root(store_revenue.sparkSession)
    order = [F.desc_nulls_last("total_sales_actual"), F.asc("store_id")]
    placed = (store_revenue.where(F.col("store_type").isNotNull()).repartitionByRange(*order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                         F.sum("size").over(Window.partitionBy(F.lit(0))).alias("n"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    fifth = F.ceil(F.col("n") * share)
    tiers = F.array_compact(F.array(F.when(F.col("place") <= fifth, "top"), F.when(F.col("place") > F.col("n") - fifth, "bottom")))
    return (placed.join(F.broadcast(parts), "part").withColumn("place", place)
            .withColumn("tier", F.explode(tiers)).groupBy("tier").agg(
                F.count(F.lit(1)).alias("stores"),
                F.avg("avg_customer_satisfaction").alias("mean_customer_satisfaction"),
                F.avg("avg_nps_score").alias("mean_nps"),
                F.avg("avg_waste_pct").alias("mean_waste_pct"),
                F.avg("avg_on_time_delivery").alias("mean_on_time_delivery"),
                F.avg((F.col("store_type") == "Superstore").cast("double")).alias("superstore_share"),
                F.avg("overall_achievement_pct").alias("mean_achievement_pct")))


def compensation_cost_by_store_month(performance: DataFrame, employees_now: DataFrame) -> DataFrame:
    """Monthly people cost per store: salary twelfths, bonuses and benefits of employees recorded that month."""
    attrs = employees_now.where(F.col("store_id").isNotNull()).select("employee_id", "store_id", "base_salary_annual")
    rows = performance.select("employee_id", "year_month", "monthly_bonus", "benefits_cost").join(
        attrs, "employee_id", "inner")
    agg = rows.groupBy("store_id", "year_month").agg(
        F.count(F.lit(1)).alias("employees"),
        exact_total(F.col("monthly_bonus")).alias("bonus_total"),
        exact_total(F.col("benefits_cost")).alias("benefits_total"),
        F.coalesce(F.sum(F.col("base_salary_annual") / F.lit(12.0)), F.lit(0.0)).alias("salary_cost"))
    return (agg.withColumn("total_cost", F.col("bonus_total") + F.col("benefits_total") + F.col("salary_cost"))
            .orderBy("store_id", "year_month"))


def store_department_staffing(outcomes: DataFrame, fact: DataFrame) -> DataFrame:
    """Per store department month: actual sales, employee-months recorded there and sales per employee-month.

    Both sides are reduced to one row per (store, department, month) before
    the join (the outcomes are already latest-version rows), so the join is
    one-to-one whatever the skew of the underlying rows.
    """
    keys = ["store_id", "department", "year_month"]
    staff = (fact.where(F.col("store_id").isNotNull() & F.col("department").isNotNull())
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("employee_months")))
    sales = outcomes.select(*keys, "sales_actual")
    joined = sales.join(staff, keys, "left").withColumn(
        "employee_months", F.coalesce(F.col("employee_months"), F.lit(0)).cast("bigint"))
    return (joined.withColumn("sales_per_employee_month",
                              F.try_divide(F.col("sales_actual"), F.col("employee_months").cast("double")))
            .select(*keys, "sales_actual", "employee_months", "sales_per_employee_month")
            .orderBy(*keys))
