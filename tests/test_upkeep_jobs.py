"""Upkeep of published tables: one table by name, unkeyed rows, repaired keys, erased leavers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shiftwise.operators import analytics_sql, conform, model_sql
from shiftwise.operators.quality import unkeyed_rows
from shiftwise.plans import layers, published, retention
from shiftwise.plans.inputs import staged
from shiftwise.sources.tables import TableStore
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_table_by_name_comes_back_from_csv(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    assert_same(published.publish_one_table(spark, raw_dir), raw_dir, model_sql.DIM_EMPLOYEE_SQL)


def test_publishing_one_table_leaves_others_and_rejects_unknown_names(spark, sf0001, scratch):
    published.publish_one_table(spark, sf0001, scratch, "stores")
    before = TableStore(spark, scratch).current("stores")
    rows = published.publish_one_table(spark, sf0001, scratch, "v_age_vs_performance").collect()
    assert rows == TableStore(spark, scratch).read("v_age_vs_performance").orderBy(*layers.csv_order("v_age_vs_performance")).collect()
    assert TableStore(spark, scratch).current("stores") == before
    with pytest.raises(ValueError):
        published.publish_one_table(spark, sf0001, scratch, "salaries")


def test_csv_copies_keep_odd_text(spark, scratch):
    # Made-up values with the characters that CSV treats specially.
    values = [' a, "b" ', "line\nbreak", "back\\slash", '"', "\\\"", "#", "é\t", None]
    df = spark.createDataFrame([(i, v, 0.1 + i * 1e7) for i, v in enumerate(values)], "i int, t string, d double")
    store = TableStore(spark, scratch)
    store.publish("odd_text", df)
    assert store.read_csv("odd_text").orderBy("i").collect() == df.orderBy("i").collect()


def test_unkeyed_rows_name_column_and_reason(spark):
    schema = "Store_Id string, Department string, Year_Month string, Sales_Actual double"
    rows = [("S1", "HR", "2024-1", 1.0), ("S1", "NA", "2024-13", 2.0), (None, "HR", "", 3.0), (None, "HR", "", 3.0)]
    out = unkeyed_rows({"business_outcomes": spark.createDataFrame(rows, schema)}).collect()
    found = sorted((r.column_name, r.reason, r.raw_value, json.loads(r.record)["Sales_Actual"]) for r in out if r.raw_value is not None)
    assert found == [("Department", "null_key", "NA", 2.0), ("Year_Month", "null_key", "", 3.0), ("Year_Month", "null_key", "", 3.0),
                     ("Year_Month", "unparsed_month", "2024-13", 2.0)]
    assert sum(r.raw_value is None and r.column_name == "Store_Id" for r in out) == 2 and len(out) == 6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repairs_match_sql_and_a_second_repair_changes_nothing(spark, folder, request):
    raw_dir = request.getfixturevalue(folder)
    repairs = published.conform_staged_keys(spark, raw_dir)
    assert_same(repairs, raw_dir, analytics_sql.CONFORMED_KEYS_SQL)
    stores = staged(spark, raw_dir, "stores")
    tables = {t: staged(spark, raw_dir, t) for t in ("employees", "business_outcomes")}
    repaired = {t: conform.repair_keys(df, repairs, t) for t, df in tables.items()}
    assert all(repaired[t].columns == df.columns and repaired[t].count() == df.count() for t, df in tables.items())
    assert conform.key_repairs(*repaired.values(), stores).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_erased_leavers_are_gone_everywhere(spark, folder, request, scratch):
    tables = {t: staged(spark, request.getfixturevalue(folder), t) for t in retention.PERSONAL_TABLES}
    report = retention.erase_expired_leavers(spark, tables, scratch).collect()
    ids, store = [r.employee_id for r in report], TableStore(spark, scratch)
    assert ids and len(set(ids)) == len(ids) and all(r.exit_date < dt.date(2023, 1, 1) and r.employee_rows > 0 for r in report)
    for name, column in retention.PERSONAL_TABLES.items():
        assert tables[name].count() - store.read(name).count() == sum(r[column] for r in report)
        assert store.read(name).where(F.col("employee_id").isin(ids)).isEmpty()
    named = F.col("manager_id").isin(ids) & F.col("manager_name").isNotNull()
    before = tables["employees"].where(named & ~F.col("employee_id").isin(ids)).count()
    assert before == sum(r.names_cleared for r in report)
    assert all(store.read(t).where(named).isEmpty() for t in ("employees", "dim_employee", "dim_manager"))
    again = {t: store.read(t) for t in retention.PERSONAL_TABLES}
    assert retention.erase_expired_leavers(spark, again, f"{scratch}/again").isEmpty()
