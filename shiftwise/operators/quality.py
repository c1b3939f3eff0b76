"""Data-quality reports over the raw and staged extracts.

Every report is a set of aggregations that combine partially on the map
side (counts per key before any join), so a hot key such as the agency
placeholder is reduced before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.dates import parse_day_first_date, parse_year_month
from shiftwise.functions.nulls import is_null_token
from shiftwise.sources.csv_format import plain_decimal


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _text(col: Column, dtype: str = "string") -> Column:
    """A value as text; doubles in plain decimal notation (no exponent)."""
    if dtype in ("double", "float"):
        return plain_decimal(col)
    return col.cast("string")


def _typed_value(number: int, column: str, dtype: str) -> Column:
    """A column's number and value, the value in the slot of its type."""
    value = F.col(f"`{column}`")
    slot = {"double": "real", "float": "real", "bigint": "whole", "int": "whole", "timestamp": "whole"}.get(dtype, "text")
    if dtype == "timestamp":
        value = F.unix_micros(value)
    types = {"text": "string", "real": "double", "whole": "bigint"}
    return F.struct(F.lit(number).alias("number"),
                    *[(value if s == slot else F.lit(None)).cast(t).alias(s) for s, t in types.items()])


# Validity rules per raw table: (column, reason, condition on the raw column).
def _rules(table: str) -> list[tuple[str, str, Column]]:
    def bad_date(c: str) -> Column:
        return F.col(c).isNotNull() & parse_day_first_date(F.col(c)).isNull()

    def bad_month(c: str) -> Column:
        return parse_year_month(F.col(c)).isNull()

    def bad_flag(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.lower(F.col(c)).isin("true", "false", "1", "0")

    rules = {
        "employees": [
            ("Hire_Date", "bad_date", bad_date("Hire_Date")),
            ("Exit_Date", "bad_date", bad_date("Exit_Date")),
            ("Age", "age_out_of_range", F.col("Age").isNotNull() & ((F.col("Age") < 0) | (F.col("Age") > 99))),
        ],
        "stores": [("Opening_Date", "bad_date", bad_date("Opening_Date"))],
        "monthly_performance": [
            ("Year_Month", "bad_month", bad_month("Year_Month")),
            ("Training_Hours", "training_out_of_range", (F.col("Training_Hours") < 0) | (F.col("Training_Hours") > 200)),
            ("Promotion_Flag", "flag_unrecognised", bad_flag("Promotion_Flag")),
            ("Salary_Increase_Flag", "flag_unrecognised", bad_flag("Salary_Increase_Flag")),
        ],
        "role_kpis": [("Year_Month", "bad_month", bad_month("Year_Month"))],
        "business_outcomes": [
            ("Year_Month", "bad_month", bad_month("Year_Month")),
            ("Sales_Target", "zero_target", F.col("Sales_Target") == 0),
        ],
    }
    return rules[table]


def quarantine_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (raw row, broken rule): table, first-column id, column, reason and raw value."""
    frames = []
    for table, df in raw_tables.items():
        checks = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(reason).alias("reason"),
                     _text(F.col(col)).alias("raw_value"), F.coalesce(cond, F.lit(False)).alias("broken"))
            for col, reason, cond in _rules(table)])
        first = df.columns[0]
        frames.append(df.select(F.lit(table).alias("table_name"), _text(F.col(first)).alias("record_id"),
                                F.explode(checks).alias("c"))
                      .where(F.col("c.broken"))
                      .select("table_name", "record_id", "c.column_name", "c.reason", "c.raw_value"))
    return _union(frames)


def column_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls (null tokens included), exact distinct values and text min/max per raw column.

    Null counts and typed min/max come from one wide aggregation per table;
    distinct counts from the long form (column number, typed value) reduced by
    a partially aggregated ``distinct`` and then counted per column.
    """
    frames = []
    for table, df in raw_tables.items():
        cols = df.columns
        types = dict(df.dtypes)
        wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                      *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(cols)],
                      *[F.min(F.col(f"`{c}`")).alias(f"lo{i}") for i, c in enumerate(cols)],
                      *[F.max(F.col(f"`{c}`")).alias(f"hi{i}") for i, c in enumerate(cols)])
        stats = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("row_count"),
                     (F.col("__rows") - F.col(f"n{i}")).alias("null_count"),
                     _text(F.col(f"lo{i}"), types[c]).alias("min_value"),
                     _text(F.col(f"hi{i}"), types[c]).alias("max_value"))
            for i, c in enumerate(cols)])).alias("s")).select("s.*")
        long = (df.select(F.explode(F.array(*[_typed_value(i, c, types[c]) for i, c in enumerate(cols)])).alias("v"))
                .select("v.*").where("text is not null or real is not null or whole is not null"))
        distinct = (long.distinct().groupBy("number").agg(F.count(F.lit(1)).alias("distinct_count"))
                    .select(F.element_at(F.array(*map(F.lit, cols)), F.col("number") + 1).alias("column_name"), "distinct_count"))
        frames.append(stats.join(distinct, "column_name", "left").select(
            F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value"))
    return _union(frames).orderBy("table_name", "column_name")


NATURAL_KEYS = {
    "employees": ["employee_id"],
    "stores": ["store_id"],
    "monthly_performance": ["employee_id", "year_month"],
    "role_kpis": ["employee_id", "year_month"],
    "business_outcomes": ["store_id", "department", "year_month"],
}


def unkeyed_rows(extracts: dict[str, DataFrame]) -> DataFrame:
    """Raw rows that no staged key can name: one row per input row and failing key column.

    ``extracts`` hold the values as exported.  The reason is ``null_key`` for a
    null or null token and ``unparsed_month`` for a month text that is none;
    ``record`` is the whole row as JSON.
    """
    frames = []
    for table, df in extracts.items():
        found = []
        for key in (c for c in df.columns if c.lower() in NATURAL_KEYS[table]):
            value = F.col(f"`{key}`")
            reason = F.when(is_null_token(value), "null_key")
            if key == "Year_Month":
                reason = reason.when(parse_year_month(value).isNull(), "unparsed_month")
            found.append(F.struct(F.lit(key).alias("column_name"), reason.alias("reason"), value.alias("raw_value")))
        failing = F.filter(F.array(*found), lambda f: f["reason"].isNotNull())
        frames.append(df.where(F.size(failing) > 0)
                      .select(F.explode(failing).alias("f"), F.to_json(F.struct(*[f"`{c}`" for c in df.columns]),
                                                                       {"ignoreNullFields": "false"}).alias("record"))
                      .select(F.lit(table).alias("table_name"), "f.*", "record"))
    return _union(frames)


def _key_text(df: DataFrame, col: str) -> Column:
    return F.date_format(F.col(col), "yyyy-MM") if dict(df.dtypes)[col] == "date" else F.col(col).cast("string")


def duplicate_key_report(staged_tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys on more than one staged row, with how many distinct full rows they hold.

    Keys are counted first; only the rows of repeated keys are then compared in full.
    """
    frames = []
    for table, df in staged_tables.items():
        keys = NATURAL_KEYS[table]
        cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        repeated = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(*keys)
        rows = df.where(cond).join(repeated, keys, "left_semi")
        per_row = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("__n"))
        per_key = per_row.groupBy(*keys).agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        parts = [_key_text(df, k) for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        frames.append(per_key.select(
            F.lit(table).alias("table_name"), *[p.alias(f"key_{i + 1}") for i, p in enumerate(parts)],
            F.col("row_count").cast("bigint").alias("row_count"), "distinct_rows"))
    return _union(frames).orderBy("table_name", "key_1", "key_2", "key_3")


def orphan_reference_report(staged_tables: dict[str, DataFrame]) -> DataFrame:
    """Referenced ids with no master row, per check, with the number of referencing rows."""
    emp = staged_tables["employees"]
    employee_ids = emp.select(F.col("employee_id").alias("missing_id")).distinct()
    store_ids = staged_tables["stores"].select(F.col("store_id").alias("missing_id")).distinct()
    checks = [
        ("performance_employee", staged_tables["monthly_performance"], "employee_id", employee_ids),
        ("kpi_employee", staged_tables["role_kpis"], "employee_id", employee_ids),
        ("employee_manager", emp, "manager_id", employee_ids),
        ("employee_store", emp, "store_id", store_ids),
        ("outcome_store", staged_tables["business_outcomes"], "store_id", store_ids),
    ]
    frames = []
    for name, df, col, master in checks:
        counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(counts.join(master, "missing_id", "left_anti").select(
            F.lit(name).alias("check_name"), "missing_id", "row_count"))
    return _union(frames).orderBy("check_name", "missing_id")


def late_arrival_report(staged_tables: dict[str, DataFrame], late_days: int = 35) -> DataFrame:
    """Rows per table and month, those extracted more than ``late_days`` after the month ended, and the longest delay."""
    frames = []
    for table in ("monthly_performance", "role_kpis", "business_outcomes"):
        df = staged_tables[table].where(F.col("year_month").isNotNull())
        # Midnight UTC of the first day of the next month, independent of the session time zone.
        month_end_micros = F.unix_date(F.add_months(F.col("year_month"), 1)).cast("bigint") * F.lit(86_400_000_000)
        delay = F.floor((F.unix_micros(F.col("Extracted_At")) - month_end_micros) / F.lit(86_400_000_000))
        frames.append(df.select("year_month", delay.cast("bigint").alias("delay_days"))
                      .groupBy("year_month").agg(
                          F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(F.col("delay_days") > late_days).alias("late_rows"),
                          F.max("delay_days").alias("max_delay_days"))
                      .select(F.lit(table).alias("table_name"), "year_month", "total_rows", "late_rows",
                              "max_delay_days"))
    return _union(frames).orderBy("table_name", "year_month")
