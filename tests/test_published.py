"""Publishing queries: same rows as the lazy ones, and the files are there."""

import os

import pytest

from shiftwise.plans import published, queries
from shiftwise.sources.tables import TableStore


@pytest.mark.parametrize("name", ["stage_stores", "dim_manager", "v_store_revenue", "quarantine_raw_rows", "incremental_month_refresh",
                                  "clean_fact_employee_monthly", "upsert_business_outcomes", "scd2_employee_history"])
def test_rows_are_those_of_the_lazy_query(spark, sf0001, name):
    out, lazy = getattr(published, name)(spark, sf0001), getattr(queries, name)(spark, sf0001)
    assert out.columns == lazy.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, lazy.collect()))


def test_parquet_and_csv_are_written_and_order_is_kept(spark, sf0001, scratch):
    rows = published.publish_table(spark, sf0001, scratch, "v_turnover_by_department").collect()
    assert rows == queries.v_turnover_by_department(spark, sf0001).collect()
    store = TableStore(spark, scratch)
    assert all(os.listdir(store.path("v_turnover_by_department", kind)) for kind in ("parquet", "csv"))
