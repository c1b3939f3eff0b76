"""Hierarchy on a hand-built graph, approximate aggregates against exact ones, sampling and models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import hierarchy, learning, performance
from shiftwise.plans import queries as q


def _employees(spark, edges):
    # Made-up ids: each tuple is (employee, manager, is_active).
    return spark.createDataFrame(edges, "employee_id string, manager_id string, is_active boolean")


GRAPH = [
    ("A", None, True), ("B", "A", True), ("C", "B", False), ("D", "C", True),  # chain A <- B <- C <- D
    ("S", "S", True),  # names itself: a top for depth, a cycle of one for cycle detection
    ("X", "Y", True), ("Y", "Z", True), ("Z", "X", False), ("W", "X", True),  # cycle X->Y->Z->X, W leads in
    ("O", "GHOST", True),  # manager who is nobody: a top
]


def _walk(edges, start, include_self=False):
    parent = {e: m for e, m, _ in edges if m is not None and m in {x for x, _, _ in edges}
              and (include_self or m != e)}
    seen, node, path = set(), start, []
    while node in parent and node not in seen:
        seen.add(node)
        node = parent[node]
        path.append(node)
    return path, node in seen or (node in parent and parent[node] in seen)


def test_chain_depth_matches_walk(spark):
    got = {r.employee_id: (r.depth, r.top_manager_id, r.in_cycle)
           for r in hierarchy.reporting_chain_depth(_employees(spark, GRAPH)).collect()}
    assert got["A"] == (0, "A", False) and got["D"] == (3, "A", False)
    assert got["S"] == (0, "S", False) and got["O"] == (0, "O", False)
    for e in "XYZW":
        assert got[e] == (None, None, True)


def test_org_headcount_counts_each_employee_once(spark):
    got = {r.manager_id: (r.direct_reports, r.total_reports, r.active_total_reports)
           for r in hierarchy.org_unit_headcount(_employees(spark, GRAPH)).collect()}
    assert got["A"] == (1, 3, 2) and got["B"] == (1, 2, 1) and got["C"] == (1, 1, 1)
    # X is reached by Z, Y (through the cycle) and W.
    assert got["X"] == (2, 3, 2) and got["Y"] == (1, 3, 2) and got["Z"] == (1, 3, 3)
    assert "S" not in got


def test_cycles_found_with_self_references(spark):
    got = {r.employee_id: (r.cycle_id, r.cycle_length)
           for r in hierarchy.manager_cycle_detection(_employees(spark, GRAPH)).collect()}
    assert got == {"S": ("S", 1), "X": ("X", 3), "Y": ("X", 3), "Z": ("X", 3)}


def test_approx_distinct_within_bounds(spark, sf001):
    approx = q.approx_distinct_employees_by_store_month(spark, sf001)
    exact = (q.clean_fact_employee_monthly(spark, sf001).where(F.col("store_id").isNotNull())
             .groupBy("store_id", "year_month").agg(F.count_distinct("employee_id").alias("exact")))
    rows = approx.join(exact, ["store_id", "year_month"], "full").collect()
    assert all(r.exact is not None and r.approx_employees is not None for r in rows)
    errors = [abs(r.approx_employees - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def _rank_ok(values, v, p, tol=0.01):
    below = sum(x < v for x in values) / len(values)
    at_or_below = sum(x <= v for x in values) / len(values)
    return v in values and below - tol <= p <= at_or_below + tol


def test_approx_quantiles_within_rank_error(spark, sf001):
    rows = q.approx_performance_quantiles_by_month(spark, sf001).collect()
    ratings = (q.incremental_month_refresh(spark, sf001).where(F.col("performance_rating").isNotNull())
               .groupBy("year_month").agg(F.collect_list("performance_rating").alias("v")).collect())
    values = {r.year_month: r.v for r in ratings}
    for r in rows:
        vs = values[r.year_month]
        assert r.rated == len(vs)
        assert _rank_ok(vs, r.q25, 0.25) and _rank_ok(vs, r.q50, 0.5) and _rank_ok(vs, r.q75, 0.75)


def test_approx_salary_quantiles_within_rank_error(spark, sf001):
    rows = q.approx_salary_quantiles(spark, sf001).collect()
    emp = q.upsert_dim_employee(spark, sf001).where("is_active AND job_level IS NOT NULL AND base_salary_annual IS NOT NULL")
    values = {r.job_level: r.v for r in emp.groupBy("job_level").agg(F.collect_list("base_salary_annual").alias("v")).collect()}
    for r in rows:
        assert r.employees == len(values[r.job_level])
        assert _rank_ok(values[r.job_level], r.p50, 0.5) and _rank_ok(values[r.job_level], r.p90, 0.9)


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    fact = q.clean_fact_employee_monthly(spark, sf001)
    first = performance.audit_sample_by_department(fact, n=20, seed=5).collect()
    again = performance.audit_sample_by_department(fact.repartition(3), n=20, seed=5).collect()
    other = performance.audit_sample_by_department(fact, n=20, seed=6).collect()
    assert first == again and first != other
    sizes = {r.department: r["count"] for r in fact.where(F.col("department").isNotNull()).groupBy("department").count().collect()}
    got = {}
    for r in first:
        got[r.department] = got.get(r.department, 0) + 1
    assert got == {d: min(20, n) for d, n in sizes.items()}
    keys = {(r.employee_id, r.year_month) for r in fact.select("employee_id", "year_month").collect()}
    assert all((r.employee_id, r.year_month) in keys for r in first)


def test_top_k_keeps_boundary_ties(spark):
    # Made-up store totals with a tie at the boundary.
    revenue = spark.createDataFrame(
        [("S1", 10.0), ("S2", 9.0), ("S3", 9.0), ("S4", 1.0)], "store_id string, total_sales_actual double"
    ).withColumns({"overall_achievement_pct": F.lit(None).cast("double"), "store_name": F.lit("n"),
                   "city": F.lit("c"), "store_type": F.lit("Regular")})
    from shiftwise.operators.stores import top_stores_by_revenue
    got = [(r.sales_rank, r.store_id) for r in top_stores_by_revenue(revenue, k=2).collect()]
    assert got == [(1, "S1"), (2, "S2"), (2, "S3")]


def _auc(pos, neg):
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_attrition_model_ranks_held_out_leavers(spark, sf001):
    emp = q.upsert_dim_employee(spark, sf001)
    fact = q.clean_fact_employee_monthly(spark, sf001)
    scores = learning.attrition_risk_model(emp, fact)
    assert scores.count() == emp.count()
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    rows = (scores.where("held_out").join(emp.select("employee_id", "is_active"), "employee_id")
            .join(fact.select("employee_id").distinct(), "employee_id", "left_semi").collect())
    pos = [r.risk_score for r in rows if not r.is_active]
    neg = [r.risk_score for r in rows if r.is_active]
    assert _auc(pos, neg) >= 0.60
    again = learning.attrition_risk_model(emp, fact).collect()
    assert [round(r.risk_score, 9) for r in again] == [round(r.risk_score, 9) for r in scores.collect()]


@pytest.mark.parametrize("name", ["employee_segments", "performance_forecast", "store_sales_forecast",
                                  "salary_outlier_model"])
def test_models_score_every_unit(spark, sf0001, name):
    df = getattr(q, name)(spark, sf0001)
    assert df.count() > 0


def test_sales_forecast_follows_season(spark):
    # Made-up series: a store department whose sales double every December.
    rows = []
    for year in (2022, 2023):
        for month in range(1, 13):
            rows.append(("S1", "D", dt.date(year, month, 1), 200.0 if month == 12 else 100.0))
    outcomes = spark.createDataFrame(rows, "store_id string, department string, year_month date, sales_actual double")
    got = {r.year_month: r.forecast_sales_actual
           for r in learning.store_sales_forecast(outcomes, horizon=12).collect()}
    assert got[dt.date(2024, 12, 1)] > 1.8 * got[dt.date(2024, 6, 1)]


def test_performance_forecast_is_for_active_employees_next_month(spark, sf001):
    emp = q.upsert_dim_employee(spark, sf001)
    forecast = learning.performance_forecast(q.incremental_month_refresh(spark, sf001), emp)
    rows = forecast.collect()
    active = {r.employee_id for r in emp.where("is_active").select("employee_id").collect()}
    assert rows and all(r.employee_id in active for r in rows)
    assert all(1.0 <= r.forecast_rating <= 5.0 for r in rows)
    assert all((r.forecast_month.year * 12 + r.forecast_month.month)
               - (r.last_rated_month.year * 12 + r.last_rated_month.month) == 1 for r in rows if r.last_rated_month)
    assert len(rows) == len({r.employee_id for r in rows}) == len(active)
    last = max(r.last_rated_month for r in rows if r.last_rated_month)
    assert all(r.forecast_month > last for r in rows if not r.last_rated_month)


def _mean_error(pairs, forecast):
    return pairs.agg(F.avg(F.abs(F.col(forecast) - F.col("actual")))).first()[0]


def test_performance_forecast_beats_the_last_rating_on_a_held_out_month(spark, sf001):
    ratings, held_out = q.incremental_month_refresh(spark, sf001), dt.date(2024, 12, 1)
    forecast = learning.performance_forecast(ratings.where(F.col("year_month") < held_out), q.upsert_dim_employee(spark, sf001))
    actual = ratings.select("employee_id", F.col("year_month").alias("forecast_month"), F.col("performance_rating").alias("actual"))
    pairs = (forecast.where(F.col("forecast_month") == held_out).join(actual, ["employee_id", "forecast_month"])
             .where("actual is not null and last_rating is not null"))
    assert _mean_error(pairs, "forecast_rating") < _mean_error(pairs, "last_rating")


def test_sales_forecast_beats_the_last_month_on_held_out_months(spark, sf001):
    sales, first = q.upsert_business_outcomes(spark, sf001), dt.date(2024, 10, 1)
    known = sales.where(F.col("year_month") < first)
    last = (known.where("sales_actual is not null").groupBy("store_id", "department")
            .agg(F.max_by("sales_actual", "year_month").alias("last_sales")))
    actual = sales.where("sales_actual is not null").select("store_id", "department", "year_month", F.col("sales_actual").alias("actual"))
    pairs = (learning.store_sales_forecast(known).join(actual, ["store_id", "department", "year_month"])
             .join(last, ["store_id", "department"]))
    assert pairs.count() > 100
    assert _mean_error(pairs, "forecast_sales_actual") < _mean_error(pairs, "last_sales")


def test_salary_outlier_model_flags_a_planted_outlier(spark, sf001):
    emp = q.upsert_dim_employee(spark, sf001)
    sample = emp.where("base_salary_annual > 0 AND job_level IS NOT NULL").orderBy("employee_id").first()
    # A made-up employee paid fifty times the usual salary for the same attributes.
    planted = emp.where(F.col("employee_id") == sample.employee_id).withColumn(
        "employee_id", F.lit("EMP-MADE-UP")).withColumn("base_salary_annual", F.lit(sample.base_salary_annual * 50))
    scored = learning.salary_outlier_model(emp.unionByName(planted))
    row = scored.where(F.col("employee_id") == "EMP-MADE-UP").first()
    assert row.is_outlier and row.z_score > 3
    flagged = scored.where("is_outlier").collect()
    assert all(abs(r.z_score) >= 3 for r in flagged)


def test_segments_cover_every_employee_and_repeat_with_the_seed(spark, sf001):
    fact = q.clean_fact_employee_monthly(spark, sf001)
    first = learning.employee_segments(fact, k=4, seed=3).collect()
    again = learning.employee_segments(fact, k=4, seed=3).collect()
    employees = {r.employee_id for r in fact.select("employee_id").distinct().collect()}
    assert {r.employee_id for r in first} == employees
    assert {r.segment for r in first} <= {0, 1, 2, 3} and len({r.segment for r in first}) > 1
    assert [(r.employee_id, r.segment) for r in first] == [(r.employee_id, r.segment) for r in again]


def test_rows_are_dealt_by_group_before_sketches_are_made(spark):
    fact = spark.createDataFrame([("S1", dt.date(2024, 1, 1), "A"), ("S1", dt.date(2024, 1, 1), "B"), (None, None, "C")],
                                 "store_id string, year_month date, employee_id string")
    found = performance.approx_distinct_employees_by_store_month(fact)
    plan = found._jdf.queryExecution().executedPlan().toString()  # from the last step down to the first
    assert plan.index("partial_approx_count_distinct") < plan.index("hashpartitioning(store_id")
    assert [r.approx_employees for r in found.collect()] == [2]
