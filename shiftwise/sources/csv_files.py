"""CSV files read by many tasks, also where quoted fields hold line breaks.

Spark reads the lines of a file in splits, but whether a split starts inside a quoted field
depends on all the text before it.  A first pass counts the quotes of each split: an odd number of them
before a split means that it starts inside quotes.  With that known, a second pass joins the lines of each
record within its split.  Only records that run across a border between splits go through a
shuffle, piece by piece.  Spark's own CSV parser then reads the records.

A quote inside a field must be doubled and its field quoted, as all common writers do.
Lines end in LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shiftwise.session import saved, session_like

CSV_OPTIONS = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "emptyValue": ""}
SPLIT_BYTES = 128 << 20


def read_csv_files(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All rows of the CSV file or folder at ``path`` as text columns named by its header.

    The parsed rows are saved once (see ``session.saved``), column by column, which takes less than half the space of their text.
    """
    columns = spark.read.options(**CSV_OPTIONS).option("header", True).csv(path).columns
    lines = _fixed_splits(spark, split_bytes).read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # A line feed ends every record, so what is left of CRLF stands at its end, outside quotes.
    text = F.regexp_replace("record", "\r$", "")
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(columns))])
    fields = F.from_csv(text, schema.simpleString()[7:-1].replace(":", " "), CSV_OPTIONS).alias("r")
    whole = F.col("opened").isNull()
    found = saved(_records(lines, _splits(lines)).where(~whole | (text != ""))
                  .select(F.when(whole, fields).alias("r"), F.when(~whole, F.col("record")).alias("record"),
                          "file", "start", "opened", "header"), "csv-records")
    pieces = (found.where("opened is not null").groupBy("file", "opened")
              .agg(F.array_sort(F.collect_list(F.struct("start", "record"))).alias("p"), F.max("header").alias("header"))
              .where(~F.col("header")).select(F.array_join("p.record", "\n").alias("record")))
    return (found.where(whole).select("r").unionByName(pieces.where(text != "").select(fields))
            .select(*[F.col(f"r.c{i}").alias(c) for i, c in enumerate(columns)]))


def _fixed_splits(spark: SparkSession, split_bytes: int) -> SparkSession:
    """A session like ``spark`` that cuts files at multiples of ``split_bytes``, however many executors there are.

    Both passes must see the same splits, also when executors come or go in between.
    """
    return session_like(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.minPartitionNum": "1"})


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: whether it starts inside quotes and, if so, the split in which that record was opened.

    One row per split: a file of 100 TB has under a million.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2 == 1
    counted = (lines.select("file", "start", odd.alias("odd"), F.monotonically_increasing_id().alias("line"))
               .groupBy("file", "start").agg(F.count_if("odd").alias("odd_lines"), F.max_by("odd", "line").alias("last_odd")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    known = counted.withColumn("inside", F.coalesce(F.sum("odd_lines").over(before) % 2 == 1, F.lit(False)))
    # Inside quotes, a record can only start after a line that closes them.
    starts_record = ~F.col("inside") | (F.col("odd_lines") - F.col("last_odd").cast("int") > 0)
    opened = F.last(F.when(starts_record, F.col("start")), ignorenulls=True).over(before)
    return known.select("file", "start", "inside", opened.alias("opened"))


def _records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Whole records with a null ``opened``, and the pieces of those that cross a border with the split that opened them.

    A broadcast join keeps the lines of a split in order.
    """
    return (lines.join(F.broadcast(splits), ["file", "start"])
            .mapInArrow(_join_lines, "record string, file long, start long, opened long, header boolean"))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, opened, quoted, first, held = None, None, False, False, []

    def out(records: pa.Array, piece_of: int | None = None, header: bool = False) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays(
            [records.cast(pa.string()), pa.array([split[0]] * n, pa.int64()), pa.array([split[1]] * n, pa.int64()),
             pa.array([piece_of] * n, pa.int64()), pa.array([header] * n, pa.bool_())], ["record", "file", "start", "opened", "header"])

    def held_record(cut: bool) -> Iterator[pa.RecordBatch]:
        """The lines held back: a whole record unless it began in an earlier split or is ``cut`` by the end of this one."""
        if held and (opened is not None or cut):
            yield out(pa.array(["\n".join(held)]), split[1] if opened is None else opened, first and opened is None)
        elif held and not first:
            yield out(pa.array(["\n".join(held)]))

    for batch in batches:
        files, starts = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("file", "start"))
        borders = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for low, high in zip([0, *borders], [*borders, len(files)]):
            if low == high:
                continue
            run = batch.slice(low, high - low)
            if split != (files[low], starts[low]):
                yield from held_record(cut=quoted)
                split, held = (int(files[low]), int(starts[low])), []
                quoted = run.column(run.schema.get_field_index("inside"))[0].as_py()
                opened = run.column(run.schema.get_field_index("opened"))[0].as_py() if quoted else None
                first = split[1] == 0  # the first record of a file is its header
            values = run.column(run.schema.get_field_index("value"))
            quotes = np.cumsum(pc.count_substring(values, '"').to_numpy()) + quoted
            inside = np.concatenate([[quoted], quotes[:-1] % 2 == 1])
            begins = np.flatnonzero(~inside)
            quoted = bool(quotes[-1] % 2)
            if not len(begins):
                held += values.to_pylist()
                continue
            held += values.slice(0, begins[0]).to_pylist()
            yield from held_record(cut=False)
            first, opened = first and not held, None
            if len(begins) > 1:
                rows = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), values.slice(0, begins[-1]))
                yield out(pc.binary_join(rows.slice(int(first)), "\n"))
                first = False
            held = values.slice(begins[-1]).to_pylist()
    if split:
        yield from held_record(cut=quoted)
