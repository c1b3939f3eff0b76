"""CSV copies for reporting tools.

Spark's CSV writer prints doubles such as 24332751.82 as ``2.433275182E7``,
escapes quotes with a backslash and trims spaces.  Reporting tools expect
plain decimals, ISO dates and standard (RFC 4180) quoting, so columns are
rendered to text first: doubles through a DECIMAL(38,18) with trailing zeros
removed, dates as ``yyyy-MM-dd``, timestamps with microseconds.  Doubles
with an integer part above 20 digits keep Spark's own notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def plain_decimal(col: Column) -> Column:
    """A DOUBLE as plain decimal text, with no exponent and no trailing zeros.

    Spark prints doubles in their shortest round-trip form, which is already
    plain between 1e-3 and 1e7; only values outside that range take the
    DECIMAL(38,18) route and have their trailing zeros trimmed.
    """
    magnitude = F.abs(col)
    needs_rewrite = (magnitude >= F.lit(1e7)) | ((magnitude < F.lit(1e-3)) & (magnitude > F.lit(0.0)))
    text = col.try_cast("decimal(38,18)").cast("string")
    text = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    rewritten = F.coalesce(text, col.cast("string"))
    special = F.isnan(col) | (magnitude == F.lit(float("inf")))
    return F.when(needs_rewrite & ~special, rewritten).otherwise(col.cast("string"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Render doubles, dates and timestamps as text in the reporting formats."""
    cols = []
    for name, dtype in df.dtypes:
        col = F.col(f"`{name}`")
        if dtype in ("double", "float"):
            col = plain_decimal(col)
        elif dtype == "date":
            col = F.date_format(col, "yyyy-MM-dd")
        elif dtype.startswith("timestamp"):
            col = F.date_format(col, TIMESTAMP_FORMAT)
        cols.append(col.alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """CSV with a header, doubled quotes, untrimmed text and empty fields for nulls; ``compression`` may be ``gzip``."""
    (df.write.mode(mode)
       .option("compression", compression)
       .option("header", True)
       .option("quote", '"')
       .option("escape", '"')
       .option("escapeQuotes", True)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""')
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a CSV copy made by ``write_csv``, in the types of ``schema``."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("lineSep", "\n")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
