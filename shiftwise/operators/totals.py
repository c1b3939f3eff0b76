"""Monthly totals of the employee-month fact, from which its averaged views can be made for any selection.

Averages can't be added up, but sums and counts can.  The totals hold both, per month and combination of
the attributes that the views group by, so a report that filters or drills down reads these few rows
instead of the fact.  Stored by month, they also let the views follow a changed month without reading the others
(see ``plans.incremental.refresh_month_totals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.numeric import exact_sum, exact_total, half_even
from shiftwise.operators.views import training_bucket

ATTRIBUTES = ["year_month", "department", "job_role", "job_level", "age_band", "training_bucket"]
TOTALS = {"rating": "performance_rating", "productivity": "productivity_index", "satisfaction": "employee_satisfaction",
          "engagement": "engagement_index", "evaluation": "manager_evaluation"}

# What each view groups by, its averages, its count with the total it comes from, and whether its first average orders it.
AVERAGED_VIEWS = {
    "v_performance_by_month": ("year_month", {"avg_performance": "rating"}, ("employee_count", "rating_count"), False),
    "v_training_vs_performance": ("training_bucket", {"avg_performance": "rating", "avg_productivity": "productivity"},
                                  ("employee_months", "fact_rows"), False),
    "v_satisfaction_by_department": ("department", {"avg_satisfaction": "satisfaction", "avg_engagement": "engagement",
                                                    "avg_manager_eval": "evaluation"}, ("employee_months", "fact_rows"), True),
    "v_productivity_by_role": ("job_role", {"avg_productivity": "productivity", "avg_performance": "rating"},
                               ("employee_months", "fact_rows"), True),
    "v_age_vs_performance": ("age_band", {"avg_performance": "rating", "avg_productivity": "productivity",
                                          "avg_satisfaction": "satisfaction"}, ("employee_months", "fact_rows"), False),
}


def drilldown_totals(fact: DataFrame) -> DataFrame:
    """Fact rows, and sum and number of the non-null values of each measure, per month and combination of attributes.

    Null attributes are values of their own.
    """
    sums = [c for name, measure in TOTALS.items()
            for c in (exact_total(F.col(measure)).alias(f"{name}_sum"), F.count(measure).alias(f"{name}_count"))]
    return (fact.withColumn("training_bucket", training_bucket(F.col("training_hours"))).groupBy(*ATTRIBUTES)
            .agg(F.count(F.lit(1)).alias("fact_rows"), *sums))


def view_from_totals(totals: DataFrame, name: str) -> DataFrame:
    """One of the ``AVERAGED_VIEWS``, equal to the view of that name over the fact behind ``totals``.

    The employee-months of a view are fact rows here, as every fact row has an employee.
    """
    key, averages, (count, counted), by_average = AVERAGED_VIEWS[name]
    means = [half_even(F.try_divide(exact_sum(F.col(f"{total}_sum")), F.sum(f"{total}_count").cast("double")), 3).alias(average)
             for average, total in averages.items()]
    view = totals.where(F.col(key).isNotNull()).groupBy(key).agg(*means, F.sum(counted).alias(count))
    if key == "year_month":
        view = view.select(F.year(key).alias("year"), F.month(key).alias("month"), "*")
    return view.orderBy(*[F.desc_nulls_last(a) for a in list(averages)[:by_average]], key)
