"""Batch merges and streams: any batch split, replays and restarts give the whole-table result."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import dedup
from shiftwise.plans import queries as q
from shiftwise.sources.raw import raw_path, raw_schema
from shiftwise.sources.tables import TableStore
from shiftwise.streaming import jobs


def _split_into_files(spark, raw_path, folder, parts):
    """Write the raw extract as ``parts`` files in a fresh folder, rows dealt by a hash of their content."""
    df = spark.read.parquet(raw_path)
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _files(part_dir):
    return [f for f in os.listdir(part_dir) if f.endswith(".parquet")]


def test_merge_is_order_and_replay_independent(spark, sf001):
    staged = q.stage_monthly_performance(spark, sf001)
    whole = dedup.latest_performance(staged)
    pieces = staged.randomSplit([0.3, 0.3, 0.4], seed=3)
    table = None
    for piece in [pieces[2], pieces[0], pieces[1], pieces[0]]:  # the last one is a replay
        table = dedup.merge_latest(table, piece, dedup.PERFORMANCE_KEY).checkpoint()
    assert sorted(table.collect()) == sorted(whole.collect())


def _landing(spark, sf, scratch, table, parts):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder, _split_into_files(spark, os.path.join(sf, f"{table}.parquet"), os.path.join(scratch, "parts"), parts)


def _deliver(part_dir, landing):
    for name in _files(part_dir):
        os.link(os.path.join(part_dir, name), os.path.join(landing, f"{os.path.basename(part_dir)}-{name}"))


def test_stream_ingest_survives_restart(spark, sf001, scratch):
    landing, parts = _landing(spark, sf001, scratch, "monthly_performance", 3)
    tables, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    _deliver(parts[0], landing)
    jobs.ingest_performance_stream(spark, landing, tables, checkpoint, max_files_per_trigger=1)
    _deliver(parts[1], landing)
    _deliver(parts[2], landing)
    jobs.ingest_performance_stream(spark, landing, tables, checkpoint, max_files_per_trigger=1)
    jobs.ingest_performance_stream(spark, landing, tables, checkpoint, max_files_per_trigger=1)  # nothing new
    expected = q.incremental_month_refresh(spark, sf001)
    assert sorted(jobs.read_ingested_performance(spark, tables).collect()) == sorted(expected.collect())
    held = spark.read.parquet(os.path.join(tables, "monthly_performance_quarantine"))
    assert held.count() == q.stage_monthly_performance(spark, sf001).where(F.col("year_month").isNull()).count()


def test_stream_month_average_counts_every_row(spark, sf001, scratch):
    landing, parts = _landing(spark, sf001, scratch, "monthly_performance", 2)
    tables, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    _deliver(parts[0], landing)
    jobs.monthly_performance_avg_stream(spark, landing, tables, checkpoint)
    _deliver(parts[1], landing)
    jobs.monthly_performance_avg_stream(spark, landing, tables, checkpoint)
    got = jobs.monthly_performance_avg_result(TableStore(spark, tables)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in q.stream_monthly_performance_avg(spark, sf001).collect()]
    staged = q.stage_monthly_performance(spark, sf001)
    assert sum(r.rated for r in got) == staged.where(F.col("year_month").isNotNull()).agg(
        F.count("performance_rating")).first()[0]


def test_stream_with_a_new_checkpoint_publishes_again(spark, sf0001, scratch):
    landing, parts = _landing(spark, sf0001, scratch, "monthly_performance", 2)
    tables = os.path.join(scratch, "tables")
    for i, part in enumerate(parts):
        _deliver(part, landing)
        jobs.monthly_performance_avg_stream(spark, landing, tables, os.path.join(scratch, f"ckpt{i}"))
    got = jobs.monthly_performance_avg_result(TableStore(spark, tables)).collect()
    assert got == q.stream_monthly_performance_avg(spark, sf0001).collect()


def test_stream_at_an_interval_goes_on_until_stopped(spark, sf0001, scratch):
    landing, parts = _landing(spark, sf0001, scratch, "monthly_performance", 1)
    _deliver(parts[0], landing)
    store = TableStore(spark, os.path.join(scratch, "tables"))
    with ThreadPoolExecutor(1) as pool:
        run = pool.submit(jobs.monthly_performance_avg_stream, spark, landing, store.root, os.path.join(scratch, "ckpt"),
                          every="1 second")
        while not store.current("monthly_performance_avg") and not run.done():
            time.sleep(0.5)
        assert not run.done()
        for query in spark.streams.active:
            query.stop()
        run.result()


def test_stream_alerts_are_written_once(spark, sf001, scratch):
    landing, parts = _landing(spark, sf001, scratch, "business_outcomes", 2)
    tables, checkpoint = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    stores = q.stage_stores(spark, sf001)
    _deliver(parts[0], landing)
    jobs.store_achievement_alert_stream(spark, landing, stores, tables, checkpoint)
    _deliver(parts[1], landing)
    jobs.store_achievement_alert_stream(spark, landing, stores, tables, checkpoint)
    got = jobs.read_alerts(spark, tables)
    keys = ["store_id", "department", "year_month", "Extracted_At"]
    assert got.count() == got.select(*keys).distinct().count()
    assert sorted(got.collect()) == sorted(q.stream_store_achievement_alerts(spark, sf001).collect())


@pytest.mark.parametrize("query", ["stream_department_satisfaction", "stream_monthly_performance_avg", "stream_performance_ingest",
                                   "stream_store_achievement_alerts"])
def test_stream_reads_an_extract_of_one_file_and_of_a_folder_of_files(spark, scratch, query):
    values = {"Year_Month": "2024-0%d", "Employee_Id": "E%d", "Store_Id": "S%d", "Department": "D%d", "Sales_Target": 100, "Extracted_At": None}
    for table in ("employees", "stores", "monthly_performance", "business_outcomes"):
        rows = [[v % i if isinstance(v, str) else v for v in (values.get(f.name, float(i) if f.dataType.typeName() == "double" else None)
                                                             for f in raw_schema(table))] for i in (1, 2, 3)]
        made = spark.createDataFrame(rows, raw_schema(table)).withColumn("Extracted_At", F.lit("2024-05-01").cast("timestamp"))
        made = made if table != "stores" else made.drop("Extracted_At")
        made.repartition(3).write.parquet(raw_path(f"{scratch}/folders", table))
        made.coalesce(1).write.parquet(f"{scratch}/one/{table}")
        os.makedirs(f"{scratch}/files", exist_ok=True)
        os.link(os.path.join(scratch, "one", table, _files(f"{scratch}/one/{table}")[0]), raw_path(f"{scratch}/files", table))
    found = [sorted(getattr(q, query)(spark, f"{scratch}/{layout}").collect()) for layout in ("files", "folders")]
    assert len(found[0]) == 3 and found[0] == found[1]
