"""Tables stored in parts (months or hash buckets) of which a merge rewrites only those it touches.

The rows of the touched parts are read back, the batch is merged into them and the result goes
to a new folder.  One commit record then names the folder of every part, so readers see
either all parts as they were or all as they are now.  A merge that stops before the record
leaves nothing but an unused folder, and replaying it starts from the same rows; a merge that
is replayed after the record changes nothing.

Jobs may merge into one table at the same time.  A record only follows the one its writer has
seen: when another job was faster, parts that it left alone are kept as written, and parts that it
changed are merged again from what it published.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators.dedup import latest_per_key
from shiftwise.operators.skew import hot_keys
from shiftwise.session import PARQUET_CODEC
from shiftwise.sources.tables import TableStore

MONTH = "year_month"
FOLDER = "part_folder"
NO_PART = "none"


def _store(spark: SparkSession, path: str) -> tuple[TableStore, str]:
    root, name = path.rstrip("/").rsplit("/", 1)
    return TableStore(spark, root), name


def read_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None, parts: list | None = None) -> DataFrame:
    """The committed rows of the table at ``path``; only the folders of ``parts`` are read when given."""
    store, name = _store(spark, path)
    rows = store.read(name, parts)
    return rows.select(*columns) if columns else rows


def _part(expression: str):
    return F.coalesce(F.expr(expression).cast("string"), F.lit(NO_PART))


def month_folder():
    """The column ``FOLDER`` of tables divided by month."""
    return _part(MONTH)


class PartRewrite:
    """New contents for some parts of a table: written when made, visible to readers after ``publish``.

    ``build`` returns all rows the parts shall hold.  It is called again when another
    job publishes one of the parts in between, so it must read its inputs anew.  Rows that already
    lie together by part come with the part in the column ``FOLDER``; others are shuffled for it.
    ``part`` is the SQL expression that divides a new table; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, path: str, part: str, touched: DataFrame, build: Callable[[list[str]], DataFrame]):
        self.path, self.build = path.rstrip("/"), build
        self.store, self.name = _store(spark, path)
        self.part = self._record()["part"] or part
        self.parts = [r[0] for r in touched.select(_part(self.part)).distinct().collect()]
        self._write()

    def _record(self) -> dict:
        return self.store.current(self.name) or {"parts": {}, "part": None, "commit": 0}

    def _write(self) -> None:
        record = self._record()  # read before the rows, so that no later change to them goes unnoticed
        self.seen = record["parts"]
        self.idle = bool(record["commit"]) and not self.parts
        if self.idle:
            return
        rows = self.build(self.parts)
        self.version = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{self.version}"
        placed = rows if FOLDER in rows.columns else rows.withColumn(FOLDER, _part(self.part)).hint("rebalance", F.col(FOLDER))
        placed.write.partitionBy(FOLDER).parquet(folder, compression=PARQUET_CODEC)
        self.schema = rows.drop(FOLDER).schema.json()
        self.written = {f.split("=", 1)[1]: f"{folder}/{f}" for f in self.store.folders(folder) if f.startswith(FOLDER)}

    def publish(self) -> None:
        """Make the parts current, merging again those that another job published since they were read."""
        while not self.idle:
            now = self._record()
            if now["part"] not in (None, self.part):
                raise ValueError(f"table {self.path} was created by another job, divided by {now['part']}")
            if any(now["parts"].get(p) != self.seen.get(p) for p in self.parts):
                self._write()
                continue
            kept = {p: f for p, f in now["parts"].items() if p not in set(self.parts)}
            record = {"version": self.version, "part": self.part, "parts": kept | self.written, "schema": self.schema}
            if self.store.commit(self.name, record, after=now["commit"]):
                return


def prepare_merge(spark: SparkSession, path: str, batch: DataFrame, reduce: Callable[[DataFrame], DataFrame],
                  part: str = MONTH) -> PartRewrite:
    """Merge ``batch`` into the parts it touches without publishing them yet.

    ``reduce`` collapses the union of existing and new rows.  ``batch`` is read
    more than once: it should come from files.  The parts it touches are read back to the
    driver; their number is bounded by the batch's months or the table's buckets.
    """
    return PartRewrite(spark, path, part, batch,
                       lambda parts: reduce(_with_stored(spark, path, batch, parts)).select(*batch.columns))


def _with_stored(spark: SparkSession, path: str, batch: DataFrame, parts: list[str]) -> DataFrame:
    store, name = _store(spark, path)
    return store.read(name, parts).select(*batch.columns).unionByName(batch) if store.current(name) else batch


def prepare_latest(spark: SparkSession, path: str, batch: DataFrame, keys: list[str]) -> PartRewrite:
    """Merge ``batch`` by month as ``prepare_merge`` does; the latest extract of each of ``keys``, which include the month, wins.

    One shuffle by month and a hash of the first key serves both the choice of the latest rows and
    the files of the months.  Only keys with a large share of the rows are reduced before it.
    """
    def merged(parts: list[str]) -> DataFrame:
        rows = _with_stored(spark, path, batch, parts)
        hot = F.broadcast(hot_keys(rows, keys[0]))
        is_hot = F.col(keys[0]) == F.col("__hot")
        rows = rows.join(hot, is_hot, "left_anti").unionByName(latest_per_key(rows.join(hot, is_hot, "left_semi"), keys))
        # So many pieces that every task of the shuffle has work; a month has no more files than pieces.
        pieces = 1 + 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) // max(len(parts), 1)
        # The folder stands for the month and what follows from it, which are left out of the shuffle.
        month = F.col(FOLDER).try_cast("date")
        derived = {c: v for c, v in ((MONTH, month), ("year", F.year(month)), ("month", F.month(month))) if c in rows.columns}
        dealt = (rows.withColumns({FOLDER: month_folder(), "__piece": F.pmod(F.hash(keys[0]), F.lit(pieces))})
                 .drop(*derived).repartition(FOLDER, "__piece"))
        latest = latest_per_key(dealt, [FOLDER, "__piece", *[k for k in keys if k != MONTH]])
        return latest.withColumns(derived).select(*batch.columns, FOLDER)

    return PartRewrite(spark, path, MONTH, batch, merged)


def merge_months(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], reduce=None) -> None:
    """Merge a staged batch (non-null keys) into the table at ``path`` by month; the latest extract wins unless ``reduce`` is given."""
    (prepare_merge(spark, path, batch, reduce) if reduce else prepare_latest(spark, path, batch, keys)).publish()
