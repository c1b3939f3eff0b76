"""Streaming ingest, running aggregates and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.functions.numeric import EXACT, half_even
from shiftwise.operators import dedup
from shiftwise.operators.staging import stage_business_outcomes, stage_monthly_performance
from shiftwise.sources.partitioned import merge_months, read_partitioned
from shiftwise.sources.raw import bind_raw, raw_path, raw_schema
from shiftwise.sources.tables import TableStore


def extract_files(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """Where a stream finds the files of the extract ``<table>.parquet`` under ``root``: as ``source`` and ``file_glob``.

    An extract may be one file or a folder of them, whose names then say nothing about the table.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(raw_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return {"source": raw_path(root, table)}
    return {"source": root, "file_glob": path.getName()}


def read_raw_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Parquet extract files arriving in the folder ``source`` as a stream, bound like the batch reader.

    ``file_glob`` picks the table's files when the folder holds other files
    too (for example ``monthly_performance*.parquet``).
    """
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return bind_raw(reader.parquet(source), table)


def _run(query_builder, checkpoint: str, every: str | None):
    """Process what has arrived and stop or, with ``every`` (such as "1 minute"), go on at that interval until stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    return query


def ingest_performance_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
    file_glob: str | None = None, every: str | None = None,
) -> None:
    """Upsert a stream of performance extracts into the latest-version staged table.

    The table lives at ``<table_root>/monthly_performance_latest``,
    partitioned by month; each micro-batch rewrites only the months it
    touches.  Rows whose month does not parse go to
    ``<table_root>/monthly_performance_quarantine/run=<id>/batch=<number>``, one folder
    per micro-batch, overwritten if the batch is replayed.  Both writes are
    idempotent, so a restart that replays the last batch changes nothing.  A new
    checkpoint counts its batches from 0 again but has a run id of its own.
    """
    latest = f"{table_root.rstrip('/')}/monthly_performance_latest"
    held = f"{table_root.rstrip('/')}/monthly_performance_quarantine"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        dedup.quarantined(batch, dedup.PERFORMANCE_KEY).write.mode("overwrite").parquet(
            f"{held}/run={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/batch={batch_id}")
        good = batch.where(F.col("employee_id").isNotNull() & F.col("year_month").isNotNull())
        merge_months(spark, latest, good, dedup.PERFORMANCE_KEY)
        batch.unpersist()

    staged = stage_monthly_performance(read_raw_stream(spark, source, "monthly_performance", max_files_per_trigger, file_glob))
    _run(staged.writeStream.foreachBatch(upsert), checkpoint, every)


def read_ingested_performance(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest-version table written by ``ingest_performance_stream``, in staged column order."""
    from shiftwise.operators.staging import RENAMES
    columns = list(RENAMES["monthly_performance"].values()) + ["Extracted_At", "year", "month"]
    return read_partitioned(spark, f"{table_root.rstrip('/')}/monthly_performance_latest", columns)


def monthly_performance_avg_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                                   max_files_per_trigger: int | None = None, file_glob: str | None = None,
                                   every: str | None = None) -> None:
    """Running count and exact sum of ratings per month, republished after every micro-batch.

    The aggregation state holds one entry per calendar month, so it stays
    bounded without a watermark and no late row is ever dropped.
    """
    store = TableStore(spark, table_root)
    staged = stage_monthly_performance(read_raw_stream(spark, source, "monthly_performance", max_files_per_trigger, file_glob))
    running = (staged.where(F.col("year_month").isNotNull()).groupBy("year_month")
               .agg(F.count("performance_rating").alias("rated"),
                    F.sum(F.col("performance_rating").cast(EXACT)).alias("rating_sum")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish("monthly_performance_avg", batch, fingerprint=f"batch:{batch_id}", with_csv=False)

    _run(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, every)


def monthly_performance_avg_result(store: TableStore) -> DataFrame:
    """The running per-month table as rated and mean rating (three decimals, half to even)."""
    t = store.read("monthly_performance_avg")
    mean = F.try_divide(F.col("rating_sum").cast("double"), F.col("rated").cast("double"))
    return t.select("year_month", "rated", half_even(mean, 3).alias("avg_performance")).orderBy("year_month")


def store_achievement_alert_stream(
    spark: SparkSession, source: str, stores: DataFrame, table_root: str, checkpoint: str,
    threshold: float = 80.0, max_files_per_trigger: int | None = None, file_glob: str | None = None, every: str | None = None,
) -> None:
    """Alerts for store department months whose achievement arrives below ``threshold``.

    Alerts live at ``<table_root>/store_achievement_alerts``, partitioned by
    month.  Each micro-batch's alerts are merged by key (store, department,
    month, extract time) into the months they touch, so repeats and replays
    add nothing and every alert is written exactly once.
    """
    path = f"{table_root.rstrip('/')}/store_achievement_alerts"
    staged = stage_business_outcomes(read_raw_stream(spark, source, "business_outcomes", max_files_per_trigger, file_glob))
    alerts = (staged.where(F.col("year_month").isNotNull() & F.col("sales_achievement_pct").isNotNull()
                           & (F.col("sales_achievement_pct") < threshold))
              .join(stores.select("store_id", "store_type"), "store_id", "left")
              .select(*ALERT_KEYS, "sales_achievement_pct", "store_type"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_months(spark, path, batch, ALERT_KEYS, reduce=one_alert_per_key)

    _run(alerts.writeStream.foreachBatch(merge), checkpoint, every)


ALERT_KEYS = ["store_id", "department", "year_month", "Extracted_At"]


def one_alert_per_key(rows: DataFrame) -> DataFrame:
    """One alert per key; rows sharing a key keep the largest achievement and store type."""
    return rows.groupBy(*ALERT_KEYS).agg(F.max("sales_achievement_pct").alias("sales_achievement_pct"),
                                         F.max("store_type").alias("store_type"))


def read_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    columns = ALERT_KEYS + ["sales_achievement_pct", "store_type"]
    return read_partitioned(spark, f"{table_root.rstrip('/')}/store_achievement_alerts", columns)


def department_satisfaction_stream(
    spark: SparkSession, source: str, employees_now: DataFrame, table_root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, file_glob: str | None = None, every: str | None = None,
) -> None:
    """Running employee-months and satisfaction per department, each row joined to the current employee."""
    store = TableStore(spark, table_root)
    staged = stage_monthly_performance(read_raw_stream(spark, source, "monthly_performance", max_files_per_trigger, file_glob))
    departments = employees_now.where(F.col("department").isNotNull()).select("employee_id", "department")
    running = (staged.join(departments, "employee_id", "inner").groupBy("department")
               .agg(F.count(F.lit(1)).alias("employee_months"),
                    F.count("employee_satisfaction").alias("rated"),
                    F.sum(F.col("employee_satisfaction").cast(EXACT)).alias("satisfaction_sum")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish("department_satisfaction", batch, fingerprint=f"batch:{batch_id}", with_csv=False)

    _run(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, every)


def department_satisfaction_result(store: TableStore) -> DataFrame:
    t = store.read("department_satisfaction")
    mean = F.try_divide(F.col("satisfaction_sum").cast("double"), F.col("rated").cast("double"))
    return t.select("department", "employee_months", half_even(mean, 3).alias("avg_satisfaction")).orderBy("department")
