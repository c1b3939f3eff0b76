"""Batch merge jobs: published latest tables, quarantine, month-partitioned clean fact and type-2 history."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import dedup
from shiftwise.plans import incremental
from shiftwise.plans import queries as q
from shiftwise.sources.partitioned import read_partitioned
from shiftwise.sources.raw import read_raw
from shiftwise.sources.tables import TableStore


def _batches(df, parts):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def test_batches_merge_to_the_whole_table_and_refresh_touched_months(spark, sf001, scratch):
    root, fact_path = os.path.join(scratch, "tables"), os.path.join(scratch, "clean_fact")
    emp_raw = read_raw(spark, os.path.join(sf001, "employees.parquet"), "employees")
    for batch in _batches(emp_raw, 2):
        incremental.merge_employee_batch(spark, root, batch)
    for table in ("role_kpis", "monthly_performance"):
        raw = read_raw(spark, os.path.join(sf001, f"{table}.parquet"), table)
        for batch in _batches(raw, 3) + _batches(raw, 3)[:1]:  # the last batch is a replay
            touched = incremental.merge_batch(spark, root, table, batch)
            if table == "monthly_performance":
                incremental.refresh_clean_fact(spark, root, fact_path, touched)
    store = TableStore(spark, root)
    assert sorted(incremental.read_latest(spark, root, "monthly_performance").collect()) == sorted(
        q.incremental_month_refresh(spark, sf001).collect())
    assert sorted(incremental.read_latest(spark, root, "role_kpis").collect()) == sorted(
        q.upsert_role_kpis(spark, sf001).collect())
    assert sorted(store.read("employees_current").collect()) == sorted(q.upsert_dim_employee(spark, sf001).collect())
    assert sorted(store.read("employee_history").collect()) == sorted(q.scd2_employee_history(spark, sf001).collect())
    fact = read_partitioned(spark, fact_path)
    assert sorted(fact.collect()) == sorted(q.clean_fact_employee_monthly(spark, sf001).collect())
    held = store.read("performance_latest_quarantine")
    assert held.count() == q.stage_monthly_performance(spark, sf001).where(F.col("year_month").isNull()).distinct().count()


def test_late_snapshot_reopens_history(spark, scratch):
    # Made-up employee snapshots: a transfer reported late, between two identical snapshots.
    import datetime as dt
    from shiftwise.sources.raw import RAW_TYPES
    schema = ", ".join(f"{n} {t}" for n, t in RAW_TYPES["employees"])

    def snap(day, dept):
        return ("E1", "Made Up", 30, None, "1/1/2020", None, dept, "R", "L", "Full-time", 1.0, None, None, None,
                None, None, None, None, dt.datetime(2024, 1, day))

    root = os.path.join(scratch, "t")
    incremental.merge_employee_batch(spark, root, spark.createDataFrame([snap(1, "A"), snap(3, "A")], schema))
    incremental.merge_employee_batch(spark, root, spark.createDataFrame([snap(2, "B")], schema))
    got = [(r.valid_from.day, r.department, r.is_current) for r in
           TableStore(spark, root).read("employee_history").orderBy("valid_from").collect()]
    assert got == [(1, "A", False), (2, "B", False), (3, "A", True)]
    assert dedup.VERSION_COLUMN == "Extracted_At"


def test_merge_stopped_before_its_commit_is_replayed_whole(spark, sf0001, scratch, monkeypatch):
    raw = read_raw(spark, os.path.join(sf0001, "monthly_performance.parquet"), "monthly_performance")
    first, second = _batches(raw, 2)
    root = os.path.join(scratch, "t")
    incremental.merge_batch(spark, root, "monthly_performance", first)
    before = sorted(incremental.read_latest(spark, root, "monthly_performance").collect())

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(TableStore, "commit", stop)
        incremental.merge_batch(spark, root, "monthly_performance", second)
    assert sorted(incremental.read_latest(spark, root, "monthly_performance").collect()) == before
    incremental.merge_batch(spark, root, "monthly_performance", second)
    assert sorted(incremental.read_latest(spark, root, "monthly_performance").collect()) == sorted(
        q.incremental_month_refresh(spark, sf0001).collect())


def test_clean_fact_follows_an_employee_who_moves(spark, sf0001, scratch):
    root, fact_path = os.path.join(scratch, "t"), os.path.join(scratch, "fact")
    for table in ("monthly_performance", "role_kpis"):
        incremental.merge_batch(spark, root, table, read_raw(spark, os.path.join(sf0001, f"{table}.parquet"), table))
    employees = read_raw(spark, os.path.join(sf0001, "employees.parquet"), "employees")
    incremental.merge_employee_batch(spark, root, employees)
    incremental.refresh_clean_fact(spark, root, fact_path)
    mover = read_partitioned(spark, fact_path).where("department is not null").first()["employee_id"]
    moved = employees.where(F.col("Employee_Id") == mover).limit(1).withColumns(
        {"Department": F.lit("Elsewhere"), "Extracted_At": F.lit("2030-01-01").cast("timestamp")})
    touched = incremental.merge_employee_batch(spark, root, moved)
    incremental.refresh_clean_fact(spark, root, fact_path, incremental.months_of(spark, root, touched))
    departments = read_partitioned(spark, fact_path).where(F.col("employee_id") == mover).select("department").distinct().collect()
    assert [r[0] for r in departments] == ["Elsewhere"]


def test_overlapping_merges_keep_both_batches(spark, sf0001, scratch):
    raw = read_raw(spark, os.path.join(sf0001, "monthly_performance.parquet"), "monthly_performance")
    pieces = _batches(raw, 3)
    for order in ([0, 1], [1, 0]):
        root = os.path.join(scratch, f"t{order[0]}")
        incremental.merge_batch(spark, root, "monthly_performance", pieces[2])
        merges = [incremental.BatchMerge(spark, root, "monthly_performance", piece) for piece in pieces[:2]]
        for i in order:
            merges[i].publish()
        assert sorted(incremental.read_latest(spark, root, "monthly_performance").collect()) == sorted(
            q.incremental_month_refresh(spark, sf0001).collect())


def test_merges_of_different_months_do_not_write_again(spark, sf0001, scratch):
    raw = read_raw(spark, os.path.join(sf0001, "monthly_performance.parquet"), "monthly_performance")
    root = os.path.join(scratch, "t")
    merges = [incremental.BatchMerge(spark, root, "monthly_performance", raw.where(F.col("Year_Month").isin(*months)))
              for months in (["2023-01", "2023-10"], ["2023-02"])]
    versions = [merge.merged.version for merge in merges]
    for merge in merges:
        merge.publish()
    assert [merge.merged.version for merge in merges] == versions
    rows = incremental.read_latest(spark, root, "monthly_performance")
    assert {r[0].month for r in rows.select("year_month").distinct().collect()} == {1, 2, 10}


def test_jobs_committing_at_once_lose_no_record(spark, scratch):
    def add(worker):
        store = TableStore(spark, scratch)
        for i in range(20):
            while True:
                now = store.current("t") or {"commit": 0, "seen": []}
                if store.commit("t", {"version": f"{worker}-{i}", "seen": now["seen"] + [f"{worker}-{i}"]}, after=now["commit"]):
                    break

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(4)))
    record = TableStore(spark, scratch).current("t")
    assert record["commit"] == 80 and len(set(record["seen"])) == 80


@pytest.mark.parametrize("table", ["employees", *incremental.LATEST_TABLES])
def test_batches_filtered_over_all_columns_merge(spark, sf0001, scratch, table):
    raw = read_raw(spark, os.path.join(sf0001, f"{table}.parquet"), table)
    for batch in _batches(raw, 2):
        if table == "employees":
            incremental.merge_employee_batch(spark, scratch, batch)
        else:
            incremental.merge_batch(spark, scratch, table, batch)
    store = TableStore(spark, scratch)
    name = "employees_current" if table == "employees" else incremental.LATEST_TABLES[table][0]
    assert store.read(name).count() > 0


def test_employee_batch_rewrites_only_its_buckets(spark, sf0001, scratch):
    employees = read_raw(spark, os.path.join(sf0001, "employees.parquet"), "employees")
    incremental.merge_employee_batch(spark, scratch, employees, buckets=8)
    store = TableStore(spark, scratch)
    before = {name: store.current(name)["parts"] for name in ("employee_snapshots", "employees_current", "employee_history")}
    incremental.merge_employee_batch(spark, scratch, employees.limit(1), buckets=5)
    for name, parts in before.items():
        now = store.current(name)["parts"]
        assert len(parts) == 8 and sum(now[p] != parts[p] for p in parts) == 1
