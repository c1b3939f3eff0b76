"""Models over the workforce tables, trained and applied with Spark ML.

Features are built with DataFrame aggregations (one row per employee or per
store department) and the estimators are Spark ML's distributed ones, so
training and scoring scale with the cluster.  Trained models are saved to
a caller-supplied path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.dates import month_index
from shiftwise.session import checkpoint_root

HISTORY_MEASURES = [
    "performance_rating", "employee_satisfaction", "engagement_index", "productivity_index",
    "overtime_hours", "absenteeism_days", "manager_evaluation", "training_hours",
]


def employee_history_features(fact: DataFrame) -> DataFrame:
    """Per employee: means of the monthly measures, months observed, promotions and recency."""
    return fact.groupBy("employee_id").agg(
        *[F.avg(c).alias(f"mean_{c}") for c in HISTORY_MEASURES],
        F.count(F.lit(1)).cast("double").alias("months_observed"),
        F.count_if(F.col("promotion_flag")).cast("double").alias("promotions"),
        F.avg(F.col("salary_increase_flag").cast("double")).alias("salary_increase_share"),
        F.max(month_index(F.col("year_month"))).cast("double").alias("last_month_index"),
        F.min(month_index(F.col("year_month"))).cast("double").alias("first_month_index"))


def _written(features: DataFrame) -> DataFrame:
    """The feature table written once to the shared checkpoint folder, so that no fitting step repeats the joins behind it."""
    checkpoint_root(features.sparkSession)
    return features.checkpoint()


def _categorical_stages(columns: list[str]):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in columns]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in columns], outputCols=[f"{c}__vec" for c in columns],
                            handleInvalid="keep")
    return indexers + [encoder], [f"{c}__vec" for c in columns]


def _numeric_stages(columns: list[str]):
    imputed = [f"{c}__imp" for c in columns]
    imputer = Imputer(inputCols=columns, outputCols=imputed, strategy="mean")
    return [imputer], imputed


ATTRITION_CATEGORIES = ["department", "job_level", "employment_type", "education_level"]


def attrition_risk_model(
    employees_now: DataFrame, fact: DataFrame, model_path: str | None = None, holdout_digit: str = "0",
) -> DataFrame:
    """Risk of leaving (0 to 1) for every current employee from monthly history and attributes.

    Labels are ``not is_active``; employees whose id ends in ``holdout_digit``
    are held out of training.  Exit date, activity and tenure are never
    features.  The model is a standardised logistic regression.
    """
    history = employee_history_features(fact)
    base = (employees_now.select("employee_id", "age", "base_salary_annual", *ATTRITION_CATEGORIES,
                                 (~F.col("is_active")).cast("double").alias("label"))
            .join(history, "employee_id", "left")
            .withColumn("has_history", F.col("months_observed").isNotNull().cast("double"))
            .withColumn("held_out", F.col("employee_id").endswith(holdout_digit)))
    numeric = ["age", "base_salary_annual", "months_observed", "promotions", "salary_increase_share",
               "last_month_index", "first_month_index"] + [f"mean_{c}" for c in HISTORY_MEASURES]
    base = base.withColumns({c: F.col(c).cast("double") for c in numeric})
    for c in ATTRITION_CATEGORIES:
        base = base.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    base = _written(base)
    num_stages, num_cols = _numeric_stages(numeric)
    cat_stages, cat_cols = _categorical_stages(ATTRITION_CATEGORIES)
    assembler = VectorAssembler(inputCols=num_cols + ["has_history"] + cat_cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    pipeline = Pipeline(stages=num_stages + cat_stages + [assembler, scaler, lr])
    model = pipeline.fit(base.where(~F.col("held_out")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(base)
    return scored.select("employee_id", vector_to_array("probability")[1].alias("risk_score"), "held_out").orderBy(
        "employee_id")


def salary_outlier_model(employees_now: DataFrame, model_path: str | None = None, z_threshold: float = 3.0) -> DataFrame:
    """Expected salary from level, department, role, employment type and tenure; far-off pay flagged.

    A linear model on one-hot attributes and tenure years is fitted to
    employees with a positive salary; residuals are scaled by their
    standard deviation and ``|z| >= z_threshold`` is flagged.
    """
    cats = ["job_level", "department", "job_role", "employment_type"]
    rows = employees_now.select("employee_id", "base_salary_annual", *cats,
                                (F.col("tenure_days") / F.lit(365.25)).alias("tenure_years"))
    for c in cats:
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit("unknown")))
    rows = _written(rows)
    num_stages, num_cols = _numeric_stages(["tenure_years"])
    cat_stages, cat_cols = _categorical_stages(cats)
    assembler = VectorAssembler(inputCols=num_cols + cat_cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="base_salary_annual", regParam=0.1)
    train = rows.where(F.col("base_salary_annual") > 0)
    model = Pipeline(stages=num_stages + cat_stages + [assembler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(rows.where(F.col("base_salary_annual").isNotNull())).withColumn(
        "residual", F.col("base_salary_annual") - F.col("prediction"))
    sd = scored.where(F.col("base_salary_annual") > 0).agg(F.stddev_pop("residual")).first()[0]
    z = F.try_divide(F.col("residual"), F.lit(sd).cast("double"))
    return scored.select(
        "employee_id", *cats, "base_salary_annual", F.col("prediction").alias("expected_salary"), "residual",
        z.alias("z_score"), F.coalesce(F.abs(z) >= z_threshold, F.lit(False)).alias("is_outlier")).orderBy("employee_id")


SEGMENT_FEATURES = ["performance_rating", "employee_satisfaction", "engagement_index", "productivity_index",
                    "overtime_hours", "absenteeism_days"]


def employee_segments(fact: DataFrame, k: int = 4, seed: int = 11, model_path: str | None = None) -> DataFrame:
    """Behavioural segments: k-means on each employee's standardised average measures."""
    means = _written(fact.groupBy("employee_id").agg(*[F.avg(c).alias(f"avg_{c}") for c in SEGMENT_FEATURES]))
    cols = [f"avg_{c}" for c in SEGMENT_FEATURES]
    num_stages, num_cols = _numeric_stages(cols)
    assembler = VectorAssembler(inputCols=num_cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=num_stages + [assembler, scaler, kmeans]).fit(means)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(means).select("employee_id", F.col("segment").cast("int").alias("segment"), *cols).orderBy(
        "employee_id")


FORECAST_CATEGORIES = ["department", "job_level", "employment_type"]


def performance_forecast(performance: DataFrame, employees_now: DataFrame, model_path: str | None = None) -> DataFrame:
    """Next-month rating of each active employee from recent ratings, trend and attributes.

    Training pairs are every employee-month whose next calendar month is
    rated, and every employee's first rating, which has no history before it.
    History features are the current rating, the three-month mean, the
    running mean and the months rated so far; attributes are department,
    level, employment type, age and salary.  The fitted linear model is then
    applied to each active employee's latest rated month.  An active employee
    without any rating gets a forecast from attributes alone, for the month
    after the last rated one of all.
    """
    rated = performance.where(F.col("performance_rating").isNotNull()).select(
        "employee_id", "year_month", "performance_rating", month_index(F.col("year_month")).alias("m"))
    by_month = Window.partitionBy("employee_id").orderBy("m")
    recent = by_month.rangeBetween(-2, 0)
    history = by_month.rowsBetween(Window.unboundedPreceding, 0)
    known = rated.select(
        "employee_id", "year_month", F.col("performance_rating").alias("last_rating"),
        F.avg("performance_rating").over(recent).alias("mean_3m"),
        F.avg("performance_rating").over(history).alias("mean_to_date"),
        F.count(F.lit(1)).over(history).cast("double").alias("months_to_date"),
        F.when(F.lead("m").over(by_month) == F.col("m") + 1, F.lead("performance_rating").over(by_month)).alias("next_rating"),
        F.lead("m").over(by_month).isNull().alias("latest"))
    firsts = rated.groupBy("employee_id").agg(F.min_by("performance_rating", "m").alias("next_rating"))
    starts = (employees_now.select("employee_id").join(firsts, "employee_id", "left")
              .withColumns({"months_to_date": F.lit(0.0), "latest": F.col("next_rating").isNull()}))
    attributes = employees_now.select(
        "employee_id", "is_active", F.col("age").cast("double").alias("age"), F.col("base_salary_annual").alias("salary"),
        *[F.coalesce(c, F.lit("unknown")).alias(c) for c in FORECAST_CATEGORIES])
    feats = _written(known.unionByName(starts, allowMissingColumns=True).join(attributes, "employee_id")
                     .withColumn("no_history", (F.col("months_to_date") == 0).cast("double")))
    num_stages, num_cols = _numeric_stages(["last_rating", "mean_3m", "mean_to_date", "age", "salary"])
    cat_stages, cat_cols = _categorical_stages(FORECAST_CATEGORIES)
    assembler = VectorAssembler(inputCols=num_cols + ["months_to_date", "no_history"] + cat_cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="next_rating", regParam=0.01)
    model = Pipeline(stages=num_stages + cat_stages + [assembler, lr]).fit(feats.where(F.col("next_rating").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
    last_month = feats.agg(F.max("year_month")).first()[0]
    return model.transform(feats.where("latest and is_active")).select(
        "employee_id", F.col("year_month").alias("last_rated_month"),
        F.add_months(F.coalesce("year_month", F.lit(last_month)), 1).alias("forecast_month"), "last_rating",
        F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("prediction"))).alias("forecast_rating"))


def store_sales_forecast(outcomes: DataFrame, horizon: int = 3) -> DataFrame:
    """Seasonal forecast of monthly actual sales per store and department for ``horizon`` months.

    Forecast = trailing twelve-month mean level x the department's seasonal
    index for that calendar month (its mean for the month over its overall
    mean).  Everything is grouped aggregation over the series, with one
    window per store department over its own months.
    """
    series = (outcomes.where(F.col("sales_actual").isNotNull())
              .groupBy("store_id", "department", "year_month")
              .agg(F.sum("sales_actual").alias("sales")))
    keys = ["store_id", "department"]
    overall = series.groupBy(*keys).agg(F.avg("sales").alias("overall_mean"), F.max("year_month").alias("last_month"))
    seasonal = (series.groupBy(*keys, F.month("year_month").alias("calendar_month"))
                .agg(F.avg("sales").alias("month_mean")))
    trailing = (series.join(overall.select(*keys, "last_month"), keys)
                .where(F.col("year_month") > F.add_months(F.col("last_month"), -12))
                .groupBy(*keys).agg(F.avg("sales").alias("level")))
    steps = overall.select(*keys, "overall_mean", "last_month",
                           F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    future = steps.withColumn("year_month", F.add_months("last_month", F.col("step"))).withColumn(
        "calendar_month", F.month("year_month"))
    return (future.join(trailing, keys).join(seasonal, keys + ["calendar_month"], "left")
            .select(*keys, "year_month", "step",
                    (F.col("level") * F.coalesce(F.try_divide(F.col("month_mean"), F.col("overall_mean")), F.lit(1.0)))
                    .alias("forecast_sales_actual"))
            .orderBy(*keys, "year_month"))
