"""Vectors compressed to a few bytes: each part of a vector is replaced by the nearest entry of a learned codebook.

The codebooks are learned by Lloyd's method on integer components, so results are exact and do
not depend on how rows are spread over tasks.  The assignments of a round are saved with their exact distances.
In the next round, a part whose entry stayed where it was only looks at the entries that moved, as no other
entry can have come nearer; all other parts look at the whole codebook.  The driver sees
codebooks and their sums only, whose size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.operators.skew import hot_keys, split_join
from shiftwise.session import saved

STATE = "id long, label string, vector array<int>, codes array<int>, distances array<long>"


def compress_vectors(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """One row per vector: its ``code``, squared ``error``, the errors summed over its ``label`` and a digest of the codebooks.

    Components become ``floor(scale * x)``.  Each part starts from the ``entries`` smallest ids.  Rows whose vector
    is null or holds null or non-finite components are left out.  Rows of another length than most (ties: the longer), and
    rows whose distances 64-bit floats can't hold exactly (components beyond some thousands), keep their place with a
    null code and error.  A length that ``parts`` does not divide is filled up with zeros.  Repeated rows count each time.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.where(F.col(vector).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.concat(F.lit("="), F.col(label).cast("string")).alias("label"), F.col(vector).alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = common["n"] if common else 0
    width = -(-length // parts)
    largest = isqrt((1 << 53) // max(width, 1)) // 2 // scale
    usual = (F.size("vector") == length) & ~F.exists("vector", lambda x: F.abs(x) >= largest)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), width * parts - length))
    nothing = [F.lit(None).cast("array<int>").alias("codes"), F.lit(None).cast("array<long>").alias("distances")]
    state = saved(rows.where(usual).select("id", "label", padded.alias("vector"), *nothing), "vectors")
    first = state.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width)
    books = [start[:, p] for p in range(parts)]
    moved = [np.arange(len(first))] * parts
    for done in range(rounds + 1 if first else 0):
        state = saved(state.mapInArrow(_assign(books, moved), STATE), "vector-codes")
        if done < rounds:
            new = _means(state, books)
            moved = [np.flatnonzero((a != b).any(axis=1)) for a, b in zip(books, new)]
            books = new
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    coded = state.select("id", "label", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
                         F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error"))
    other = rows.where(~usual).select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = coded.unionByName(other).withColumn("label", F.coalesce("label", F.lit("")))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return (split_join(coded, totals, ["label"], hot_keys(coded, "label"), ["id"])
            .select(F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def _assign(books: list[np.ndarray], moved: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nearest entries and distances of every part, given those of the round before and which entries moved since."""
    books = [book.astype(np.float64) for book in books]

    def nearest(vectors: np.ndarray, book: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = book[entries]
        away = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ some.T + (some ** 2).sum(1)
        best = away.argmin(1)  # the first of equals, so the lowest index
        return entries[best], away[np.arange(len(vectors)), best].astype(np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids, labels, vectors, codes, distances = batch.columns
            values = vectors.flatten().to_numpy().reshape(n, len(books), -1).astype(np.float64)
            known = codes.null_count == 0
            code = codes.flatten().to_numpy().reshape(n, -1).astype(np.int64) if known else np.full((n, len(books)), -1)
            away = distances.flatten().to_numpy().reshape(n, -1).copy() if known else np.zeros((n, len(books)), np.int64)
            for p, book in enumerate(books):
                stayed = ~np.isin(code[:, p], moved[p]) & known
                if stayed.any() and len(moved[p]):
                    entry, distance = nearest(values[stayed, p], book, moved[p])
                    old, kept = away[stayed, p], code[stayed, p]
                    nearer = (distance < old) | ((distance == old) & (entry < kept))
                    code[stayed, p], away[stayed, p] = np.where(nearer, entry, kept), np.where(nearer, distance, old)
                if not stayed.all():
                    code[~stayed, p], away[~stayed, p] = nearest(values[~stayed, p], book, np.arange(len(book)))
            ends = np.arange(n + 1, dtype=np.int32) * len(books)
            yield pa.RecordBatch.from_arrays(
                [ids, labels, vectors, pa.ListArray.from_arrays(ends, code.ravel().astype(np.int32)),
                 pa.ListArray.from_arrays(ends, away.ravel())], ["id", "label", "vector", "codes", "distances"])

    return assign


def _means(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry moved to the floor of its parts' mean; entries without parts stay."""
    width = books[0].shape[1]
    cut = F.explode(F.array(*[F.struct(F.lit(p).alias("part"), F.col("codes")[p].alias("entry"), F.slice("vector", p * width + 1, width).alias("v"))
                              for p in range(len(books))]))
    sums = (state.select(cut.alias("c")).groupBy("c.part", "c.entry")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("c.v")[i]) for i in range(width)]).alias("sums")))
    new = [book.copy() for book in books]
    for r in sums.collect():
        new[r["part"]][r["entry"]] = [total // r["n"] for total in r["sums"]]
    return new
