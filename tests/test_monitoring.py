"""Month totals, delivery gaps, changed figures, the anonymous release and what goes with performance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwise.operators import monitoring_sql as sql
from shiftwise.operators import performance, release, views
from shiftwise.operators.totals import AVERAGED_VIEWS, view_from_totals
from shiftwise.plans import changes, published
from shiftwise.plans import queries as q
from shiftwise.sources.tables import TableStore
from tests.compare import assert_same

CASES = [
    (q.drilldown_totals, sql.DRILLDOWN_TOTALS_SQL),
    (q.delivery_gaps, sql.DELIVERY_GAPS_SQL),
    (q.training_before_after, sql.TRAINING_BEFORE_AFTER_SQL),
    (changes.view_change_log, sql.VIEW_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, query, reference, folder):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, reference)


def test_totals_give_the_views(spark, sf0001):
    fact, totals = q.fact(spark, sf0001), q.drilldown_totals(spark, sf0001).cache()
    for name in AVERAGED_VIEWS:
        view = getattr(views, name)(fact)
        made = view_from_totals(totals, name)
        assert (made.columns, made.collect()) == (view.columns, view.collect()), name


def test_month_totals_follow_a_backfill(spark, sf0001):
    fact = q.clean_fact_employee_monthly(spark, sf0001).cache()
    expected = changes.view_figures({name: getattr(views, name)(fact) for name in AVERAGED_VIEWS})
    assert sorted(published.refreshed_month_views(spark, sf0001).collect()) == sorted(expected.collect())


def test_nothing_changes_after_the_last_extract(spark, sf0001):
    assert changes.view_change_log(spark, sf0001, "2100-01-01 00:00:00+00:00").count() == 0


def test_release_names_nobody_and_keeps_rare_profiles_back(spark, sf0001):
    fact = q.clean_fact_employee_monthly(spark, sf0001).cache()
    out = release.anonymised_release(fact, 2, secret="made up for the test").cache()
    people = fact.groupBy(*release.PROFILE).agg(F.collect_set("employee_id").alias("ids")).where(F.size("ids") >= 2)
    kept = people.select(F.explode("ids").alias("employee_id")).join(fact, "employee_id")
    assert sorted(map(str, out.drop("person").collect())) == sorted(map(str, kept.select(*release.RELEASED).collect()))
    assert 0 < out.count() < fact.count() and "employee_id" not in out.columns
    assert out.select("person").distinct().count() == kept.select("employee_id").distinct().count()
    assert out.groupBy("person", "year_month").count().where("count > 1").count() == 0
    again = release.anonymised_release(fact, 2)
    assert again.join(out, "person", "left_semi").count() == 0  # another release has other persons


def test_drivers_are_those_of_a_dense_fit(spark):
    # Made-up months of three departments, with a row that lacks a value.
    rng = np.random.default_rng(3)
    x = rng.normal(10, 3, (90, 5)).round(2)
    department = np.arange(90) % 3
    rating = x @ [0.1, -0.05, 0.02, 0.3, 0.0] + department + rng.normal(0, 0.1, 90)
    schema = "department string, performance_rating double, age_band string, " + ", ".join(f"{d} double" for d in performance.DRIVERS)
    rows = [(f"D{d}", float(y), "25-34", *map(float, r)) for d, y, r in zip(department, rating, x)]
    fact = spark.createDataFrame([*rows, ("D0", None, "25-34", 1.0, 1.0, 1.0, 1.0, 1.0)], schema)
    got = performance.performance_drivers(fact).collect()
    fit = np.linalg.lstsq(np.c_[x, np.eye(3)[department]], rating, rcond=None)[0][:5]
    assert np.allclose([r["coefficient"] for r in got], fit)
    assert np.allclose([r["effect_per_sd"] for r in got], fit * x.std(0, ddof=1)) and {r["rows_used"] for r in got} == {90}
    for unsolved in (fact.withColumn("age", F.col("training_hours") * 2), fact.withColumn("age", F.lit(3.0)), fact.limit(0)):
        assert {r["coefficient"] for r in performance.performance_drivers(unsolved).collect()} == {None}


def test_release_is_a_table_of_its_own(spark, sf0001):
    out = published.anonymised_release(spark, sf0001, 2)
    folder = out.inputFiles()[0].split("/employee_months/")[0]
    assert TableStore(spark, folder).current("employee_months")["row_count"] == out.count() > 0
