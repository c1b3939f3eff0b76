"""Performance analytics over deduplicated employee-months.

Inputs are the latest performance rows (``dedup.latest_performance``) or
the clean fact (``dedup.clean_fact``), both one row per employee and month.
Per-employee windows therefore hold at most one row per calendar month, and
group-level statistics are computed with partial aggregation first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.bins import PERFORMANCE_BANDS, label_bins
from shiftwise.functions.dates import month_index
from shiftwise.functions.numeric import exact_mean, exact_total, percentage
from shiftwise.operators.views import training_bucket
from shiftwise.session import saved

EXACT = "decimal(18,6)"


def overtime_absenteeism_by_department(fact: DataFrame) -> DataFrame:
    """Employee-months, mean overtime and absence, and total absence per department and year."""
    return (fact.where(F.col("department").isNotNull()).groupBy("department", "year").agg(
        F.count(F.lit(1)).alias("employee_months"),
        exact_mean(F.col("overtime_hours")).alias("avg_overtime_hours"),
        exact_mean(F.col("absenteeism_days")).alias("avg_absenteeism_days"),
        exact_total(F.col("absenteeism_days")).alias("total_absenteeism_days"))
        .orderBy("department", "year"))


def promotion_rate_by_department_year(fact: DataFrame) -> DataFrame:
    """Employees, promotions, promoted employees and promotion rate per department and year.

    Rows are first reduced per employee (department, year, employee), so the
    distinct counts come from a plain count over pre-aggregated rows.
    """
    per_employee = (fact.where(F.col("department").isNotNull())
                    .groupBy("department", "year", "employee_id")
                    .agg(F.count_if(F.col("promotion_flag")).alias("promotions")))
    return (per_employee.groupBy("department", "year").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("promotions").cast("bigint").alias("promotions"),
        F.count_if(F.col("promotions") > 0).alias("promoted_employees"))
        .withColumn("promotion_rate_pct", percentage(F.col("promoted_employees"), F.col("employees")))
        .orderBy("department", "year"))


def performance_band(rating: F.Column) -> F.Column:
    return label_bins(rating, PERFORMANCE_BANDS, closed="left", include_last_edge=True)


def bonus_by_performance_band(fact: DataFrame) -> DataFrame:
    """Employee-months, mean and exact median bonus, and salary-increase share per performance band."""
    banded = fact.where(F.col("performance_rating").isNotNull()).withColumn(
        "performance_band", performance_band(F.col("performance_rating")))
    return (banded.where(F.col("performance_band").isNotNull()).groupBy("performance_band").agg(
        F.count(F.lit(1)).alias("employee_months"),
        exact_mean(F.col("monthly_bonus")).alias("avg_bonus"),
        F.median("monthly_bonus").alias("median_bonus"),
        (F.count_if(F.col("salary_increase_flag")) / F.count(F.lit(1))).alias("salary_increase_share"))
        .orderBy("performance_band"))


def performance_rolling_3m(performance: DataFrame) -> DataFrame:
    """Each employee-month with the mean rating of that and the two previous calendar months."""
    window = Window.partitionBy("employee_id").orderBy(month_index(F.col("year_month"))).rangeBetween(-2, 0)
    rating = F.col("performance_rating")
    return performance.select(
        "employee_id", "year_month", "performance_rating",
        F.count(rating).over(window).cast("int").alias("rated_months"),
        F.try_divide(F.sum(rating.cast(EXACT)).over(window).cast("double"),
                     F.count(rating).over(window).cast("double")).alias("rolling_avg_3m"))


def performance_trend_by_employee(performance: DataFrame, origin: str = "2022-01-01", min_months: int = 3) -> DataFrame:
    """Least-squares slope of monthly rating on months since ``origin``, per employee."""
    t = (month_index(F.col("year_month")) - month_index(F.lit(origin).cast("date"))).cast("double")
    rated = performance.where(F.col("performance_rating").isNotNull()).withColumn("t", t)
    agg = rated.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("months_rated"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        exact_mean(F.col("performance_rating")).alias("mean_rating"),
        F.covar_pop("t", "performance_rating").alias("cov"),
        F.var_pop("t").alias("var"))
    return (agg.where(F.col("months_rated") >= min_months).select(
        "employee_id", "months_rated", "first_month", "last_month", "mean_rating",
        F.when(F.col("var") > 0, F.col("cov") / F.col("var")).alias("slope_per_month"))
        .orderBy("employee_id"))


def engagement_drop_alerts(performance: DataFrame, threshold: float = 1.5, min_prior: int = 2) -> DataFrame:
    """Employee-months whose engagement fell at least ``threshold`` below the prior three months' mean.

    The test ``mean - x >= threshold`` is evaluated exactly, without
    division, as ``sum - n * x >= threshold * n`` over DECIMAL values, so a
    drop of exactly the threshold is always flagged.
    """
    window = Window.partitionBy("employee_id").orderBy(month_index(F.col("year_month"))).rangeBetween(-3, -1)
    value = F.col("engagement_index").cast(EXACT)
    scored = performance.select(
        "employee_id", "year_month", "engagement_index",
        F.count(value).over(window).alias("prior_n"),
        F.sum(value).over(window).alias("prior_sum"))
    n = F.col("prior_n").cast("decimal(20,0)")
    exact_drop = F.col("prior_sum") - n * value >= F.lit(threshold).cast(EXACT) * n
    prior = F.col("prior_sum").cast("double") / F.col("prior_n").cast("double")
    return (scored.where(F.col("engagement_index").isNotNull() & (F.col("prior_n") >= min_prior) & exact_drop)
            .select("employee_id", "year_month", "engagement_index", prior.alias("prior_avg"),
                    (prior - F.col("engagement_index")).alias("engagement_drop"))
            .orderBy("employee_id", "year_month"))


def absenteeism_outliers(fact: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Employee-years whose absence is at least ``z_min`` standard deviations above their department-year."""
    per_employee = (fact.where(F.col("department").isNotNull())
                    .groupBy("employee_id", "year", "department")
                    .agg(exact_total(F.col("absenteeism_days")).alias("absent_days")))
    norms = per_employee.groupBy("department", "year").agg(
        F.avg("absent_days").alias("dept_mean"), F.stddev_pop("absent_days").alias("dept_std"))
    scored = per_employee.join(norms, ["department", "year"], "inner").withColumn(
        "z_score", (F.col("absent_days") - F.col("dept_mean")) / F.col("dept_std"))
    return (scored.where((F.col("dept_std") > 0) & (F.col("z_score") >= z_min))
            .select("employee_id", "year", "department", "absent_days", "dept_mean", "dept_std", "z_score")
            .orderBy(F.desc("z_score"), "employee_id", "year"))


def department_month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly mean rating per department and its change from the previous calendar month."""
    monthly = (fact.where(F.col("department").isNotNull()).groupBy("department", "year_month").agg(
        F.count("performance_rating").alias("rated"),
        exact_mean(F.col("performance_rating")).alias("avg_performance")))
    by_month = Window.partitionBy("department").orderBy("year_month")
    prev_month = F.lag("year_month").over(by_month)
    prev_avg = F.when(prev_month == F.add_months(F.col("year_month"), -1), F.lag("avg_performance").over(by_month))
    return (monthly.withColumn("prev_avg_performance", prev_avg)
            .withColumn("change", F.col("avg_performance") - F.col("prev_avg_performance"))
            .select("department", "year_month", "rated", "avg_performance", "prev_avg_performance", "change")
            .orderBy("department", "year_month"))


def performance_cube(fact: DataFrame) -> DataFrame:
    """Mean rating for every subtotal over department, job level and year.

    ``rollup_mask`` is Spark's ``grouping_id``: bit 4 department rolled up,
    2 job level, 1 year.
    """
    rows = fact.where(F.col("department").isNotNull() & F.col("job_level").isNotNull())
    return (rows.cube("department", "job_level", "year").agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        F.count(F.lit(1)).alias("employee_months"),
        exact_mean(F.col("performance_rating"), 3).alias("avg_performance"))
        .select("department", "job_level", "year", "rollup_mask", "employee_months", "avg_performance")
        .orderBy("rollup_mask", F.asc_nulls_last("department"), F.asc_nulls_last("job_level"), F.asc_nulls_last("year")))


def productivity_pivot_by_year(fact: DataFrame, years=(2022, 2023, 2024)) -> DataFrame:
    """Mean productivity per job role with one column per year (a pivot with fixed values, one pass)."""
    pivoted = (fact.where(F.col("job_role").isNotNull()).groupBy("job_role")
               .pivot("year", list(years)).agg(exact_mean(F.col("productivity_index"))))
    return pivoted.select("job_role", *[F.col(f"`{y}`").alias(f"y{y}") for y in years]).orderBy("job_role")


def approx_performance_quantiles_by_month(performance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rated employee-months and approximate rating quartiles per month (rank error 1/accuracy)."""
    return (performance.where(F.col("performance_rating").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("performance_rating", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select("year_month", "rated", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                F.col("q")[2].alias("q75"))
        .orderBy("year_month"))


def approx_distinct_employees_by_store_month(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per store and month (relative error ``rsd``).

    The rows are dealt by group first.  Each task then holds the sketches of its own groups alone, which take
    far more room than the few rows behind most of them.
    """
    return (fact.where(F.col("store_id").isNotNull()).select("store_id", "year_month", "employee_id")
            .repartition("store_id", "year_month").groupBy("store_id", "year_month")
            .agg(F.approx_count_distinct("employee_id", rsd).alias("approx_employees"))
            .orderBy("store_id", "year_month"))


def audit_sample_by_department(fact: DataFrame, n: int = 50, seed: int = 7) -> DataFrame:
    """A reproducible uniform sample of ``n`` employee-months per department, without replacement.

    Each row gets a pseudo-random key hashed from the seed and its own key
    columns, independent of partitioning; the ``n`` smallest keys of a
    department are a uniformly drawn subset.  The row-number filter lets
    Spark keep only ``n`` candidates per department in every map task
    before the shuffle, so a large department never reaches one task whole.
    """
    key = F.xxhash64(F.lit(seed), F.col("employee_id"), F.col("year_month"))
    rank = Window.partitionBy("department").orderBy(key, "employee_id", "year_month")
    return (fact.where(F.col("department").isNotNull())
            .withColumn("__rn", F.row_number().over(rank))
            .where(F.col("__rn") <= n)
            .select("department", "employee_id", "year_month")
            .orderBy("department", "employee_id", "year_month"))


def top_candidates_per_department(candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest promotion scores per department (ties by employee id)."""
    triples = (candidates.where(F.col("department").isNotNull() & F.col("promotion_score").isNotNull())
               .select("department", "employee_id", "promotion_score").distinct())
    rank = Window.partitionBy("department").orderBy(F.desc("promotion_score"), "employee_id")
    return (triples.withColumn("candidate_rank", F.row_number().over(rank).cast("int"))
            .where(F.col("candidate_rank") <= k)
            .select("department", "candidate_rank", "employee_id", "promotion_score")
            .orderBy("department", "candidate_rank"))


def month_close_restatements(staged_performance: DataFrame, close_days: int = 35) -> DataFrame:
    """How extracts made after a month was closed changed its ratings, per month.

    A month closes ``close_days`` days after it ended (midnight UTC).  The last
    version of each employee-month and the last one before the close come from
    one aggregation; ties go to the higher rating, as in ``dedup``.
    """
    close = (F.unix_date(F.add_months("year_month", 1)) + close_days).cast("bigint") * F.lit(86_400_000_000)
    version = F.struct("Extracted_At", "performance_rating")
    versions = (staged_performance.where(F.col("employee_id").isNotNull() & F.col("year_month").isNotNull())
                .groupBy("employee_id", "year_month")
                .agg(F.max(version).alias("final"),
                     F.max(F.when(F.unix_micros("Extracted_At") <= close, version)).alias("closed")))
    known, before, after = F.col("closed").isNotNull(), F.col("closed.performance_rating"), F.col("final.performance_rating")
    return (versions.groupBy("year_month").agg(
        F.count_if(known).alias("closed_count"),
        F.count(F.lit(1)).alias("final_count"),
        F.count_if(~known).alias("added_late"),
        F.count_if(known & ~before.eqNullSafe(after)).alias("restated"),
        exact_mean(before).alias("closed_avg"),
        exact_mean(after).alias("final_avg"))
        .orderBy("year_month"))


RUN_UP_MEASURES = {"satisfaction": "employee_satisfaction", "engagement": "engagement_index", "absence": "absenteeism_days"}


def leaver_run_up(fact: DataFrame, employees_now: DataFrame, months: int = 12) -> DataFrame:
    """Leavers' measures in each of the last ``months`` months before they leave, beside those of colleagues who stay.

    A leaver's peers are the active employees of the same department and
    month.  A value counts only where the peers have one too.  Both sides are
    summed per department and month before they meet, so a large department is
    no hot join key.
    """
    group = ["department", "year_month"]
    known = fact.where(F.col("department").isNotNull())
    exits = (employees_now.where(F.col("exit_date").isNotNull())
             .select("employee_id", month_index(F.col("exit_date")).alias("exit_month")))
    peers = known.where("is_active").groupBy(*group).agg(
        *[exact_mean(F.col(c)).alias(f"peer_{m}") for m, c in RUN_UP_MEASURES.items()])
    leavers = (known.join(exits, "employee_id")
               .withColumn("months_before", (F.col("exit_month") - month_index(F.col("year_month"))).cast("int"))
               .where(F.col("months_before").between(0, months))
               .groupBy("months_before", *group).agg(
                   F.count(F.lit(1)).alias("rows"),
                   *[F.count(c).alias(f"n_{m}") for m, c in RUN_UP_MEASURES.items()],
                   *[exact_total(F.col(c)).alias(f"own_{m}") for m, c in RUN_UP_MEASURES.items()]))
    means = []
    for m in RUN_UP_MEASURES:
        paired = F.col(f"peer_{m}").isNotNull()
        n = F.sum(F.when(paired, F.col(f"n_{m}")))
        means += [F.try_divide(F.sum(F.when(paired, F.col(f"own_{m}"))), n).alias(f"leaver_{m}"),
                  F.try_divide(F.sum(F.col(f"peer_{m}") * F.col(f"n_{m}")), n).alias(f"peer_{m}")]
    return (leavers.join(peers, group, "left").groupBy("months_before")
            .agg(F.sum("rows").alias("leaver_rows"), *means).orderBy("months_before"))


def training_before_after(ratings: DataFrame) -> DataFrame:
    """Mean rating in the three calendar months before and after months with so many training hours.

    Takes one row per employee and month.  A month counts if the employee was rated both before and after it.
    """
    months = Window.partitionBy("employee_id").orderBy(month_index(F.col("year_month")))
    hours = F.col("training_hours")
    return (ratings.withColumn("before", F.avg("performance_rating").over(months.rangeBetween(-3, -1)))
            .withColumn("after", F.avg("performance_rating").over(months.rangeBetween(1, 3)))
            .withColumn("training_bucket", F.when(hours == 0, "0h").otherwise(training_bucket(hours)))
            .where(F.col("training_bucket").isNotNull() & F.col("before").isNotNull() & F.col("after").isNotNull())
            .groupBy("training_bucket").agg(F.count(F.lit(1)).alias("employee_months"), F.avg("before").alias("avg_before"),
                                            F.avg("after").alias("avg_after")))


DRIVERS = ["training_hours", "overtime_hours", "absenteeism_days", "engagement_index", "age"]


def performance_drivers(fact: DataFrame) -> DataFrame:
    """Least-squares change in rating per unit and per standard deviation of each driver, others and department held equal.

    Departments have intercepts of their own, so only how drivers and rating vary together inside each department
    matters.  Spark adds these covariances up to one row, and the driver solves five equations.  Without a unique
    solution (a driver that never varies, too few rows) all coefficients are null.
    """
    pairs = [(a, b) for i, a in enumerate(DRIVERS) for b in [*DRIVERS[i:], "performance_rating"]]
    used = saved(fact.select("department", "performance_rating", "age_band", *DRIVERS).dropna(), "drivers")
    inside = used.groupBy("department").agg(F.count(F.lit(1)).alias("n"), *[F.covar_pop(a, b).alias(f"{a}|{b}") for a, b in pairs])
    products = inside.agg(*[F.sum(F.col("n") * F.col(f"{a}|{b}")).alias(f"{a}|{b}") for a, b in pairs]).first()
    spread = used.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_samp(d).alias(d) for d in DRIVERS]).first()
    effects = [None] * len(DRIVERS)
    if spread["n"] > 1 and all(products[f"{d}|{d}"] > 1e-12 * spread["n"] for d in DRIVERS):
        scale = np.sqrt([products[f"{d}|{d}"] for d in DRIVERS])
        together = np.array([[products[f"{a}|{b}"] if f"{a}|{b}" in products else products[f"{b}|{a}"] for b in DRIVERS] for a in DRIVERS])
        correlation = together / np.outer(scale, scale)
        if np.linalg.matrix_rank(correlation, tol=1e-9) == len(DRIVERS):
            with_rating = np.array([products[f"{d}|performance_rating"] for d in DRIVERS])
            effects = (np.linalg.solve(correlation, with_rating / scale) / scale).tolist()
    rows = [(d, e, None if e is None else e * spread[d], spread["n"]) for d, e in zip(DRIVERS, effects)]
    return fact.sparkSession.createDataFrame(rows, "factor string, coefficient double, effect_per_sd double, rows_used long")
