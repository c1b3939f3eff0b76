"""Layer jobs: full refresh, rerun, restart after a stop part-way, and the BI export."""

import os

from pyspark.sql import functions as F

from shiftwise.operators import model
from shiftwise.plans import layers
from shiftwise.plans import queries as q
from shiftwise.sources.tables import TableStore

EXPECTED_TABLES = [
    "employees", "stores", "monthly_performance", "role_kpis", "business_outcomes",
    *layers.ANALYTICS_TABLES,
]


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_all_writes_twenty_tables_with_query_counts(spark, sf0001, scratch):
    result = _counts(layers.refresh_all(spark, sf0001, f"{scratch}/stg", f"{scratch}/an"))
    assert list(result) == EXPECTED_TABLES
    assert result["monthly_performance"] == q.stage_monthly_performance(spark, sf0001).count()
    assert result["fact_employee_monthly"] == q.fact_employee_monthly(spark, sf0001).count()
    assert result["v_promotion_candidates"] == q.v_promotion_candidates(spark, sf0001).count()
    # Views read back from the published tables equal the queries.
    store = TableStore(spark, f"{scratch}/an")
    assert sorted(store.read("v_store_revenue").collect()) == sorted(q.v_store_revenue(spark, sf0001).collect())
    # A rerun replaces every table: same rows, not twice as many.
    again = _counts(layers.refresh_all(spark, sf0001, f"{scratch}/stg", f"{scratch}/an"))
    assert again == result
    assert store.read("fact_employee_monthly").count() == result["fact_employee_monthly"]


def test_restart_after_stop_matches_uninterrupted_run(spark, sf0001, scratch):
    whole = _counts(layers.refresh_all(spark, sf0001, f"{scratch}/a/stg", f"{scratch}/a/an"))
    stg, an = f"{scratch}/b/stg", f"{scratch}/b/an"
    fingerprint = layers.input_fingerprint(spark, sf0001)
    layers.build_staging_layer(spark, sf0001, stg, fingerprint=fingerprint)
    staged = TableStore(spark, stg)
    out = TableStore(spark, an)
    out.publish("dim_employee", model.dim_employee(staged.read("employees")), fingerprint=fingerprint)
    # Data written for a table whose commit never happened, and a stale table from other inputs.
    model.dim_manager(staged.read("employees")).write.parquet(f"{an}/dim_manager/uncommitted/parquet")
    out.publish("dim_date", staged.read("monthly_performance").limit(3), fingerprint="other-inputs")
    before = out.current("dim_employee")["version"]
    restarted = _counts(layers.refresh_restart(spark, sf0001, stg, an))
    assert restarted == whole
    assert out.current("dim_employee")["version"] == before  # finished tables are kept
    assert out.read("dim_date").count() == whole["dim_date"]
    assert sorted(out.read("dim_manager").collect()) == sorted(q.dim_manager(spark, sf0001).collect())


def test_bi_export_round_trips_values(spark, sf0001, scratch):
    layers.refresh_all(spark, sf0001, f"{scratch}/stg", f"{scratch}/an")
    exported = _counts(layers.export_bi_csv(spark, f"{scratch}/an", f"{scratch}/bi"))
    assert list(exported) == list(layers.ANALYTICS_TABLES)
    target = TableStore(spark, f"{scratch}/bi")
    path = target.path("v_store_revenue", "csv")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "E+" not in text and "E7" not in text
    original = TableStore(spark, f"{scratch}/an").read("v_store_revenue")
    back = spark.read.schema(original.schema).option("header", True).option("escape", '"').csv(path)
    assert sorted(back.collect()) == sorted(original.collect())
    assert exported["v_store_revenue"] == original.count()


def test_csv_keeps_spaces_quotes_and_plain_numbers(spark, scratch):
    # Made-up rows with awkward text and a large amount.
    df = spark.createDataFrame([(" lead space", 'say "hi"', 24332751.82), ("trail ", None, 0.5)],
                               "a string, b string, x double")
    store = TableStore(spark, scratch)
    store.publish("t", df)
    path = store.path("t", "csv")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and "24332751.82" in text and " lead space" in text
    back = spark.read.schema(df.schema).option("header", True).option("escape", '"').csv(path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.where(F.col("a") == "trail ").count() == 1


def test_quarantine_table_is_published(spark, sf0001, scratch):
    summary = layers.publish_quarantine(spark, sf0001, scratch).collect()
    expected = q.quarantine_raw_rows(spark, sf0001)
    assert summary[0].row_count == expected.count()
    got = TableStore(spark, scratch).read("quarantined_raw_rows")
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_row_level_csv_copies_are_compressed_and_whole(spark, scratch):
    rows = spark.createDataFrame([(1, 'a "quoted" text,\n in two lines ', 0.1), (2, None, 24332751.82)], "i int, t string, x double")
    store = TableStore(spark, scratch)
    for name in ("fact_employee_monthly", "v_store_revenue"):
        store.publish(name, rows, **{**layers.csv_copy(name), "csv_order": None})
    ends = {n: {f.split(".", 1)[1] for f in os.listdir(store.path(n, "csv")) if f.startswith("part-")} for n in ("fact_employee_monthly", "v_store_revenue")}
    assert ends == {"fact_employee_monthly": {"csv.gz"}, "v_store_revenue": {"csv"}}
    assert sorted(store.read_csv("fact_employee_monthly").collect()) == sorted(rows.collect())
