"""Raw extracts, bound by column name.

The five extracts arrive as Parquet (typed) or as CSV with a header row
(all text).  Either way columns are found by header name, text null tokens
become null, and known columns are cast by name to their raw type.  Columns
the schema does not know are kept as they are.  Casts of numbers are strict:
a malformed number fails the job instead of silently becoming null; only
dates and months are lenient, and they stay text here (staging parses them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from shiftwise.functions.nulls import null_if_token
from shiftwise.sources.csv_files import read_csv_files

RAW_TABLES = ("employees", "stores", "monthly_performance", "role_kpis", "business_outcomes")

# Raw column names (export headers) and their types, per table, in export order.
RAW_TYPES: dict[str, list[tuple[str, str]]] = {
    "employees": [
        ("Employee_Id", "string"), ("Full_Name", "string"), ("Age", "bigint"),
        ("Education_Level", "string"), ("Hire_Date", "string"), ("Exit_Date", "string"),
        ("Department", "string"), ("Job_Role", "string"), ("Job_Level", "string"),
        ("Employment_Type", "string"), ("Base_Salary_Annual", "double"),
        ("Store_Location", "string"), ("Store_Location_Latitude", "double"),
        ("Store_Location_Longitude", "double"), ("Store_Id", "string"), ("Manager_Id", "string"),
        ("Manager_Name", "string"), ("Manager_Status", "string"), ("Extracted_At", "timestamp"),
    ],
    "stores": [
        ("Store_Id", "string"), ("Store_Name", "string"), ("City", "string"),
        ("City_Latitude", "double"), ("City_Longitude", "double"), ("Store_Type", "string"),
        ("Opening_Date", "string"),
    ],
    "monthly_performance": [
        ("Employee_Id", "string"), ("Year_Month", "string"), ("Performance_Rating", "double"),
        ("Training_Hours", "double"), ("Overtime_Hours", "double"), ("Absenteeism_Days", "double"),
        ("Promotion_Flag", "string"), ("Salary_Increase_Flag", "string"), ("Monthly_Bonus", "double"),
        ("Benefits_Cost", "double"), ("Employee_Satisfaction", "double"),
        ("Engagement_Index", "double"), ("Manager_Evaluation", "double"), ("Extracted_At", "timestamp"),
    ],
    "role_kpis": [
        ("Employee_Id", "string"), ("Year_Month", "string"), ("Kpi_1_Value", "double"),
        ("Kpi_1_Name", "string"), ("Kpi_2_Value", "double"), ("Kpi_2_Name", "string"),
        ("Kpi_3_Value", "double"), ("Kpi_3_Name", "string"), ("Productivity_Index", "double"),
        ("Extracted_At", "timestamp"),
    ],
    "business_outcomes": [
        ("Store_Id", "string"), ("Department", "string"), ("Year_Month", "string"),
        ("Sales_Target", "bigint"), ("Sales_Actual", "double"), ("Customer_Satisfaction", "double"),
        ("Nps_Score", "double"), ("Waste_Percentage", "double"), ("On_Time_Delivery", "double"),
        ("Extracted_At", "timestamp"),
    ],
}


def raw_path(root: str, table: str) -> str:
    """Location of a raw extract under ``root``: ``<table>.parquet`` unless a CSV is named."""
    return f"{root.rstrip('/')}/{table}.parquet"


def find_raw(spark: SparkSession, root: str, table: str) -> str:
    """Where the extract lies under ``root``: ``<table>.csv`` when only that exists, else ``<table>.parquet``."""
    parquet, csv = raw_path(root, table), f"{root.rstrip('/')}/{table}.csv"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    exists = lambda p: path(p).getFileSystem(conf).exists(path(p))
    return csv if not exists(parquet) and exists(csv) else parquet


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one extract as exported (Parquet, or CSV when the path ends in ``.csv``), all values untouched."""
    return read_csv_files(spark, path) if _is_csv(path) else spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str, table: str, free_text: Sequence[str] = ()) -> DataFrame:
    """Read one raw extract, bound by name.

    Text columns except ``free_text`` have null tokens turned into null; known columns are cast
    to their raw type by name; unknown columns are kept in place.
    """
    return bind_raw(read_extract(spark, path), table, free_text)


def raw_schema(table: str) -> StructType:
    """The declared schema of a raw extract (for streaming reads, which do not infer)."""
    return StructType([StructField(name, _TYPES[t], True) for name, t in RAW_TYPES[table]])


_TYPES = {"string": StringType(), "bigint": LongType(), "double": DoubleType(), "timestamp": TimestampType()}


def bind_raw(df: DataFrame, table: str, free_text: Sequence[str] = ()) -> DataFrame:
    """Null tokens to null in text columns, known columns cast by name, unknown columns kept."""
    types = dict(RAW_TYPES[table])
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"raw {table} lacks columns {missing}")
    current = dict(df.dtypes)
    cols = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if current[name] == "string" and name not in free_text:
            col = null_if_token(col)
        if name in types and current[name] != types[name]:
            if types[name] == "bigint" and current[name] == "string":
                col = col.cast("double")  # exports write whole numbers as 34.0 where the column has gaps
            if types[name] == "timestamp" and current[name] == "string":
                # times without an offset are UTC, whatever the session's zone
                col = F.when(col.rlike("^[0-9-]+[T ][0-9:.]+$"), F.concat(col, F.lit("Z"))).otherwise(col)
            col = col.cast(types[name])
        if types.get(name) == "double":
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(name))
    return df.select(*cols)


def read_raw_tables(spark: SparkSession, root: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw extracts found under ``root`` as ``<name>.parquet``."""
    return {t: read_raw(spark, find_raw(spark, root, t), t) for t in tables}
