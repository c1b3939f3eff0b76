"""Approximate nearest neighbours by largest inner product: cross-polytope hashing with multiprobe tables.

Vectors are scaled to unit length in one more dimension, so that the largest
inner product is the smallest angle.  Candidates are hashed in bands, each
holding lengths within a factor of two and scaled by its own longest vector, so that a few
long vectors do not crowd the others together; queries look into all bands.  In every table a pseudo-rotation (three
rounds of random signs and a fast Hadamard transform) turns them, and the
nearest signed axis is a vector's bucket.  A query looks into the buckets of its
``probes`` nearest signed axes and compares itself exactly with all it finds.

Buckets are dealt out in pieces of about ``piece_rows`` vectors: a task keeps one piece and
lets the queries stream past, so neither a hot bucket nor many queries pile up,
and no candidate is left out.  Queries that find too few vectors in their buckets are compared with all.

``axes`` sets the number of buckets (twice as many).  The work per query is the
share of vectors in the probed buckets; for larger collections raise ``axes``, so that
buckets stay the same size: near neighbours get nearer as vectors get denser, and the
recall holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.frames import saved

TABLES = 8
PROBES = 28
NEIGHBOURS = 20
PIECE_ROWS = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row; the length is a power of two."""
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, length // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, length)
        half *= 2
    return rows / np.sqrt(length)


def rotated(unit: np.ndarray, axes: int, table: int) -> np.ndarray:
    """The pseudo-rotation of one table, after padding with zeros to ``axes`` dimensions."""
    signs = np.random.Generator(np.random.PCG64(table)).integers(0, 2, (3, axes)) * 2 - 1
    out = np.zeros((len(unit), axes))
    out[:, :unit.shape[1]] = unit
    for flip in signs:
        out = hadamard(out * flip)
    return out


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of every row, nearest first: axis i is i, its opposite ``axes + i``."""
    both = np.concatenate([turned, -turned], axis=1)
    if count >= both.shape[1]:
        return np.argsort(-both, axis=1, kind="stable")
    some = np.argpartition(-both, count - 1, axis=1)[:, :count]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(both, some, 1), axis=1, kind="stable"), 1)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    vectors = batch.column(batch.schema.get_field_index(name))
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)


def _hashed(axes: int, tables: int, probes: int, longest: dict[int, float]):
    """A row for each table of a candidate, for each probed bucket of a query."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, len(whole), 1024):
                batch = whole.slice(low, 1024)
                vectors = _matrix(batch, "vector")
                query = batch.column(1).to_numpy(zero_copy_only=False)
                scaled = vectors[~query] / np.array([longest[band] for band in batch.column(3).to_numpy()[~query]])[:, None]
                candidate = np.c_[scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))]
                asked = vectors[query] / np.abs(vectors[query]).max(axis=1, keepdims=True)
                asked = np.c_[asked / np.sqrt((asked ** 2).sum(axis=1, keepdims=True)), np.zeros(len(asked))]
                for table in range(tables):
                    own = nearest_axes(rotated(candidate, axes, table), 1).ravel()
                    probed = nearest_axes(rotated(asked, axes, table), probes)
                    row = np.r_[np.flatnonzero(~query), np.repeat(np.flatnonzero(query), probed.shape[1])]
                    asks = np.r_[np.zeros(len(own), bool), np.ones(probed.size, bool)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(asks),
                         pa.array((np.r_[own, probed.ravel()] + table * 2 * axes).astype(np.int32)),
                         batch.column(3).take(pa.array(row)), batch.column(2).take(pa.array(row))],
                        names=["id", "asks", "bucket", "band", "vector"])
    return emit


def _compared(neighbours: int):
    """Rows come sorted by bucket and piece, candidates first: the nearest of one piece for every query."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, vectors = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            where = batch.column(2).to_numpy().astype(np.int64) << 32 | batch.column(3).to_numpy()
            asks, own = batch.column(1).to_numpy(zero_copy_only=False), batch.column(0).to_numpy()
            matrix = _matrix(batch, "vector")
            cuts = np.flatnonzero((np.diff(where) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(where)].tolist()):
                if where[a] != place:
                    place, ids, vectors = where[a], [], []
                if not asks[a]:
                    ids.append(own[a:b])
                    vectors.append(matrix[a:b])
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                for low in range(a, b, 512):
                    high = min(b, low + 512)
                    yield from _best(own[low:high], matrix[low:high], ids[0], vectors[0], neighbours)
    return compare


def _best(queries: np.ndarray, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, neighbours: int) -> Iterator[pa.RecordBatch]:
    scores = asked @ vectors.T
    scores[queries[:, None] == ids[None, :]] = -np.inf
    kept = min(neighbours, len(ids))
    # all that reach the last kept score, less what another order of summing may change; sums in one order settle ties
    least = np.partition(scores, len(ids) - kept, axis=1)[:, len(ids) - kept]
    row, column = np.nonzero((scores >= (least - 1e-12 * np.abs(least))[:, None]) & (scores > -np.inf))
    for low in range(0, len(row), 1 << 14):
        i, j = row[low:low + (1 << 14)], column[low:low + (1 << 14)]
        yield pa.RecordBatch.from_arrays([pa.array(queries[i]), pa.array(ids[j]), pa.array((asked[i] * vectors[j]).sum(axis=1))],
                                         names=["query_id", "vec_id", "score"])


def _nearest(dealt: DataFrame, neighbours: int) -> DataFrame:
    """Compares queries with candidates (id, asks, bucket, piece, vector) of the same piece and ranks what they find."""
    found = (dealt.repartition("bucket", "piece").sortWithinPartitions("bucket", "piece", "asks")
             .mapInArrow(_compared(neighbours), "query_id long, vec_id long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # the tables find many pairs more than once: equal rows share a dense rank
    return (found.withColumn("rank", F.dense_rank().over(by_score)).where(F.col("rank") <= neighbours).distinct()
            .select("query_id", "rank", "vec_id", "score"))


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, id_column: str = "vec_id", vector_column: str = "embedding", *,
                       neighbours: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES, axes: int | None = None,
                       piece_rows: int = PIECE_ROWS) -> DataFrame:
    """The ``neighbours`` rows with the largest inner product for every row that ``queries`` holds for.

    Columns: query_id, rank (from 1), vec_id and score, the inner product of the
    original vectors in double precision; ties go to the smaller id.  Ids are
    integers, and a row is never its own neighbour.  Vectors that are null, all
    zero or hold a null, NaN or infinite component take no part, nor do those
    without the commonest number of dimensions (of equally common ones, the
    largest).  Repeated rows count once.  ``axes`` is a power of
    two above the number of dimensions, by default the next one.

    Copies of one vector are kept up to ``neighbours + 1`` times as candidates,
    smallest ids first: no query can return more of them.
    """
    spark = vectors.sparkSession
    good = (vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("query"),
                           F.col(vector_column).alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector"))))
    # vectors too short for their squares count as the shortest that have some
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    norm = F.greatest(F.sqrt(squares), F.lit(1e-162))
    commonest = (good.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("norm"))
                 .agg(F.max(F.struct("rows", "size", "norm")).alias("one")).first()["one"])
    if commonest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    _, dimensions, longest = commonest
    axes = axes or 1 << dimensions.bit_length()
    band = F.floor(F.log2(F.lit(longest) / norm)).cast("int")
    in_band = {r["band"]: r["norm"] for r in good.where(F.size("vector") == dimensions).groupBy(band.alias("band"))
               .agg(F.max(norm).alias("norm")).collect()}
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    same = good.where(F.size("vector") == dimensions).dropDuplicates(["id", "vector"])
    kind = good.schema["vector"].dataType.simpleString()
    candidates = same.withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).select(
        "id", F.lit(False).alias("query"), "vector", band.alias("band"))
    asked = same.where("query").select("id", "query", "vector", F.lit(0).alias("band"))
    entries = saved(candidates.union(asked).mapInArrow(
        _hashed(axes, tables, probes, in_band), f"id long, asks boolean, bucket int, band int, vector {kind}"), "hash-tables")
    pieces = (entries.where("not asks").groupBy("bucket", F.col("band").alias("of_band"))
              .agg(F.ceil(F.count(F.lit(1)) / piece_rows).cast("int").alias("pieces")))
    dealt = entries.join(F.broadcast(pieces), "bucket").where("asks OR band = of_band").select(
        "id", "asks", (F.col("of_band") * (2 * axes * tables) + F.col("bucket")).alias("bucket"), F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("pieces") - 1))
                                          .otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")))).alias("piece"), "vector")
    best = saved(_nearest(dealt, neighbours), "nearest")
    # one table holds every candidate once
    table = entries.where(F.col("bucket") < 2 * axes)
    every = table.where("not asks")
    total = every.count()
    full = best.groupBy("query_id").count().where(F.col("count") >= min(neighbours, total - 1)).select(F.col("query_id").alias("id"))
    short = saved(table.where("asks").select("id", "vector").distinct().join(full, "id", "left_anti"), "short-queries")
    if total < 2 or short.isEmpty():
        return best
    blocks = -(-total // piece_rows)
    place = lambda asks, piece: (F.lit(asks).alias("asks"), F.lit(0).alias("bucket"), piece.cast("int").alias("piece"), "vector")
    compared = _nearest(every.select("id", *place(False, F.pmod(F.xxhash64("id"), F.lit(blocks)))).union(
        short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select("id", *place(True, F.col("block")))), neighbours)
    return best.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(compared)
