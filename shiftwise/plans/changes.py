"""Which figures of the published views later extracts changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shiftwise.operators.staging import stage_table
from shiftwise.plans.inputs import raw
from shiftwise.plans.layers import BUILDERS
from shiftwise.session import saved
from shiftwise.sources.raw import RAW_TABLES

VIEW_KEYS = {
    "v_turnover_by_department": ["department"], "v_salary_by_job_level": ["job_level", "department"],
    "v_performance_by_month": ["year_month"], "v_manager_team_performance": ["manager_id"],
    "v_training_vs_performance": ["training_bucket"], "v_store_revenue": ["store_id"],
    "v_satisfaction_by_department": ["department"], "v_productivity_by_role": ["job_role"],
    "v_promotion_candidates": ["employee_id"], "v_age_vs_performance": ["age_band"],
}
# The reported figures of candidates; those behind the score are not listed again.
CANDIDATE_FIGURES = ["promotion_score", "total_promotions", "months_observed"]


def view_figures(views: dict[str, DataFrame]) -> DataFrame:
    """Every figure of the given views as a row of its own: ``view_name``, ``row_key``, ``column_name``, ``value``."""
    def figures(name: str, view: DataFrame) -> DataFrame:
        numbers = CANDIDATE_FIGURES if name == "v_promotion_candidates" else [
            f.name for f in view.schema if isinstance(f.dataType, NumericType) and f.name not in ("year", "month")]
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numbers]))
        return (view.select(F.lit(name).alias("view_name"), F.concat_ws("|", *VIEW_KEYS[name]).alias("row_key"), each.alias("f"))
                .select("view_name", "row_key", "f.*"))

    return reduce(DataFrame.unionByName, [figures(name, view) for name, view in views.items()])


def view_change_log(spark: SparkSession, raw_dir: str, known_at: str = "2025-02-01 00:00:00+00:00") -> DataFrame:
    """Figures of the ten views that differ between the rows extracted before ``known_at`` and all rows, with both values.

    A row that only one build has counts with nulls in the other.  The store master is taken whole both times.
    """
    def figures(early: bool) -> DataFrame:
        extracts = {t: raw(spark, raw_dir, t) for t in RAW_TABLES}
        if early:
            extracts |= {t: df.where(F.col("Extracted_At") < F.lit(known_at).cast("timestamp"))
                         for t, df in extracts.items() if t != "stores"}
        tables = {t: stage_table(t, df) for t, df in extracts.items()}
        tables["fact_employee_monthly"] = saved(BUILDERS["fact_employee_monthly"](tables), "fact")
        return view_figures({name: BUILDERS[name](tables) for name in VIEW_KEYS}).withColumn("early", F.lit(early))

    value = [F.max(F.when(F.col("early") == early, F.col("value"))).alias(name) for early, name in ((True, "old_value"), (False, "new_value"))]
    return (figures(True).unionByName(figures(False)).groupBy("view_name", "row_key", "column_name").agg(*value)
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
