"""Published tables: versioned folders with an atomic commit record.

A table named ``t`` under ``root`` is laid out as::

    root/t/<version>/parquet/   the data, written by Spark
    root/t/<version>/csv/       the same rows as CSV for reporting tools
    root/t/_commits/<seq>/      one record per published version

A version becomes visible only when its commit record appears, by a single
rename of a folder.  Readers always take the highest commit, so they see either
the previous complete version or the new complete one, never a half-written
folder.  Of two jobs that rename to one number, the second finds the first one's
record there and knows that it lost.  A job stopped
part-way leaves at most an uncommitted version folder, which no reader
looks at.  Older versions are kept for readers still scanning them; they
expire through the storage's own retention, not through this code.

Each commit records the row count and a caller-supplied fingerprint of the
inputs, which is how a restarted refresh tells finished tables from
unfinished ones.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftwise.session import PARQUET_CODEC
from shiftwise.sources.csv_format import csv_ready, read_csv, write_csv


class TableStore:
    """Publishes and reads versioned tables under one root URI."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._jvm = jvm

    # -- commit records -------------------------------------------------
    def _commit_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _latest(self, name: str) -> int:
        """Number of the latest commit of ``name``; 0 when there is none."""
        path = self._Path(self._commit_dir(name))
        if not self._fs.exists(path):
            return 0
        return max((int(n) for n in self.folders(self._commit_dir(name)) if n.isdigit()), default=0)

    def _record(self, name: str, number: int) -> dict:
        stream = self._fs.open(self._Path(f"{self._commit_dir(name)}/{number:012d}/record.json"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "".join(iter(reader.readLine, None))
        finally:
            stream.close()
        return {**json.loads(text), "commit": number}

    def current(self, name: str) -> dict | None:
        """The latest commit record of ``name`` with its number as ``commit``, or None when it was never published."""
        number = self._latest(name)
        return self._record(name, number) if number else None

    def commit(self, name: str, record: dict, after: int | None = None) -> bool:
        """Make ``record`` the current one of ``name``; it needs a ``version`` of its own.

        With ``after``, only if the commit of that number is still the latest; returns whether it was.
        """
        body = json.dumps(record, sort_keys=True)
        made = self._Path(f"{self._commit_dir(name)}/.{record['version']}-{uuid.uuid4().hex[:8]}")
        out = self._fs.create(self._Path(made, "record.json"), False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        while True:
            latest = self._latest(name)
            if after is not None and latest != after:
                return False
            # A folder never replaces one that holds a record, on any file system: whose record lies there has won.
            target = self._Path(f"{self._commit_dir(name)}/{latest + 1:012d}")
            renamed = self._fs.rename(made, target)
            if renamed and self._record(name, latest + 1)["version"] == record["version"]:
                return True
            if not renamed and self._latest(name) == latest:
                raise RuntimeError(f"could not commit a new version of {name}")
            made = made if self._fs.exists(made) else self._Path(target, made.getName())

    def folders(self, path: str) -> list[str]:
        """Names of what lies directly below ``path``."""
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    # -- publish / read --------------------------------------------------
    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        fingerprint: str | None = None,
        csv_order: list | None = None,
        partition_by: list[str] | None = None,
        with_csv: bool = True,
        csv_compression: str = "none",
    ) -> dict:
        """Write ``df`` as a new version of ``name`` (Parquet, then CSV made from it) and commit it.

        ``csv_order`` re-sorts rows for the CSV copy, since a Parquet scan
        does not keep the row order of a sorted result.  ``csv_compression``
        (``gzip``) makes the copy several times smaller; its files then end in ``.csv.gz``.
        """
        version = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        base = f"{self.root}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}/parquet", compression=PARQUET_CODEC)
        written = self.spark.read.parquet(f"{base}/parquet")
        rows = written.count()
        if with_csv:
            columns = df.columns
            ordered = written.select(*columns)
            if csv_order:
                ordered = ordered.orderBy(*csv_order)
            write_csv(csv_ready(ordered), f"{base}/csv", compression=csv_compression)
        record = {
            "table": name,
            "version": version,
            "row_count": rows,
            "fingerprint": fingerprint,
            "columns": df.columns,
            "published_at": time.time(),
        }
        self.commit(name, record)
        return record

    def publish_csv(self, name: str, df: DataFrame, *, row_count: int, csv_order: list | None = None) -> dict:
        """Write ``df`` as a CSV-only version of ``name`` and commit it (for exports)."""
        version = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        ordered = df.orderBy(*csv_order) if csv_order else df
        write_csv(csv_ready(ordered), f"{self.root}/{name}/{version}/csv")
        record = {"table": name, "version": version, "row_count": row_count, "fingerprint": None,
                  "columns": df.columns, "published_at": time.time(), "format": "csv"}
        self.commit(name, record)
        return record

    def path(self, name: str, kind: str = "parquet") -> str:
        record = self.current(name)
        if record is None:
            raise FileNotFoundError(f"table {name} was never published under {self.root}")
        return f"{self.root}/{name}/{record['version']}/{kind}"

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The latest committed version of ``name``, columns in published order.

        Of a table stored in parts, ``parts`` picks those to read.
        """
        record = self.current(name)
        if record is None:
            raise FileNotFoundError(f"table {name} was never published under {self.root}")
        if "parts" in record:
            schema = StructType.fromJson(json.loads(record["schema"]))
            folders = [f for p, f in record["parts"].items() if parts is None or p in set(parts)]
            return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(f"{self.root}/{name}/{record['version']}/parquet")
        return df.select(*[f"`{c}`" for c in record["columns"]])

    def read_csv(self, name: str) -> DataFrame:
        """The CSV copy of the latest committed version, in the types of the table."""
        return read_csv(self.spark, self.path(name, "csv"), self.read(name).schema)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the latest committed version of a published table."""
    return TableStore(spark, root).read(name)
