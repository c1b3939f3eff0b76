"""Removal of passages that stand more than once in a corpus, byte for byte.

A byte goes when some ``length``-byte string that covers it also starts
anywhere else, in another document or the same one.  That asks for the
equal groups of all suffixes ordered by their first ``length`` bytes, which
a most-significant-digit radix sort finds pass by pass, keeping only groups
of two or more:

1. *First digit.*  Every ``length``-byte window holds one anchor: its gram
   (``gram`` bytes) with the smallest hash.  Equal windows have equal anchors
   at equal places, so one record per run of windows with the same anchor
   stands for dozens of suffixes.  Runs whose gram occurs once end here.
2. *Second digit.*  Runs around one gram are ordered by their whole content.
   Where two or more are alike, all their windows are repeated.
3. *Last digit.*  Different contents around the same gram are the edges of
   shared passages: one copy of each goes on window by window, and windows
   that meet again are repeated.

Contents are compared by two independent 64-bit hashes.  Copies within a task
are settled there, and one of them goes on to meet the others, so a passage
that fills the corpus sends one record per task; sorting spills to disk, and no
group is gathered in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.frames import saved
from shiftwise.llm.text_arrays import PrefixHash, mix, text_blocks

LENGTH = 200
GRAM = 100
RUNS_AT_ONCE = 1 << 19
LOW32 = np.uint64(0xFFFFFFFF)


def anchor_runs(content: np.ndarray, offsets: np.ndarray, length: int, gram: int, first: PrefixHash, second: PrefixHash
                ) -> tuple[np.ndarray, ...]:
    """Runs of window starts sharing an anchor: row, first start, last start, anchor, gram hash, content hash."""
    span = length - gram + 1
    sizes = np.diff(offsets)
    long_rows = np.flatnonzero(sizes >= length)
    if not len(long_rows):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = first.sums(content)
    grams = first.windows(sums, gram)
    order = (mix(grams) & ~LOW32) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(order) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(order)] = order
    table = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    counts = sizes[long_rows] - length + 1
    rows = np.repeat(long_rows, counts)
    starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[rows]
    anchors = (np.minimum(behind[starts], ahead[starts + span - 1]) & LOW32).astype(np.int64)
    edge = np.flatnonzero(np.diff(anchors)) + 1
    low, high = np.r_[0, edge], np.r_[edge, len(anchors)] - 1
    begin, end, anchor = starts[low], starts[high], anchors[low]
    whole = second.of(second.sums(content), begin, end + length)
    shape = ((anchor - begin) * (2 * length) + (end - begin)).astype(np.uint64)
    return rows[low], begin, end, anchor, grams[anchor], mix(whole + mix(shape))


def _settled(gram: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Mark runs that a task holds twice as repeated, all but one of each, which still has to meet those of other tasks."""
    order = np.lexsort((whole, gram))
    again = np.zeros(len(order), bool)
    again[1:] = (gram[order][1:] == gram[order][:-1]) & (whole[order][1:] == whole[order][:-1])
    first = np.r_[again[1:], False] & ~again
    state = np.zeros(len(order), np.int8)  # 0: unknown, 1: repeated and going on, 2: repeated and settled
    state[order[first]], state[order[again]] = 1, 2
    return state


def _emit_runs(length: int, gram: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = PrefixHash(1), PrefixHash(2)
        held, ids, keys, count = [], [], [], 0

        def close() -> pa.RecordBatch:
            runs = [np.concatenate(part) for part in zip(*held)]
            state, at = _settled(runs[2], runs[3]), pa.array(runs[0])
            # settled runs meet nobody: a group of their own spreads them
            alone = mix(runs[2] + np.arange(len(state), dtype=np.uint64))
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(at), pa.concat_arrays(keys).take(at), pa.array(runs[1]),
                 pa.array(np.where(state == 2, alone, runs[2]).view(np.int64)), pa.array(runs[3].view(np.int64)), pa.array(state)],
                names=["id", "key", "run", "gram", "whole", "state"])

        rows_before = 0
        for rows, content, offsets in text_blocks(batches, "text"):
            row, begin, end, anchor, grams, whole = anchor_runs(content, offsets, length, gram, first, second)
            if len(row):
                packed = (begin - offsets[row] << 32) | (end - begin << 16) | (anchor - begin)
                held.append((row + rows_before, packed, grams, whole))
                ids.append(rows.column(0))
                keys.append(rows.column(1))
                rows_before += len(rows)
                count += len(row)
            if count >= RUNS_AT_ONCE:
                yield close()
                held, ids, keys, count, rows_before = [], [], [], 0, 0
        if held:
            yield close()
    return emit


def _emit_windows(length: int):
    """Every window of the listed runs with the hash of its anchor's gram, its place around it and its content."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second = PrefixHash(3)
        for rows, content, offsets in text_blocks(batches, "text"):
            edges = rows.column(rows.schema.get_field_index("edges"))
            owner = np.repeat(np.arange(len(rows)), np.diff(np.asarray(edges.offsets)))
            run, gram, known = (edges.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
            begin, more, lead = run >> 32, run >> 16 & 0xFFFF, run & 0xFFFF
            counts = more + 1
            step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            each = np.repeat(np.arange(len(begin)), counts)
            starts = begin[each] + step
            at = starts + offsets[owner[each]]
            sums = second.sums(content)
            whole = second.of(sums, at, at + length) + mix((lead[each] - step).astype(np.uint64))
            address = pa.array(owner[each])
            for low in range(0, len(each), 1 << 17):
                cut = slice(low, low + (1 << 17))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(address[cut]), rows.column(1).take(address[cut]), pa.array(starts[cut] << 32),
                    pa.array(known[each][cut]), pa.array((gram[each][cut] & 0xFFFFFFFF).astype(np.int64)),
                    pa.array(whole[cut].view(np.int64))], names=["id", "key", "run", "known", "gram", "whole"])
    return emit


def _cut(length: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text = memoryview(text.as_buffer())
                merged: list[list[int]] = []
                for span in np.sort(np.array(spans.as_py() or [], np.int64)).tolist() if spans.is_valid else ():
                    begin = span >> 32
                    end = begin + (span >> 16 & 0xFFFF) + length
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                digest, kept = hashlib.sha256(), 0
                for begin, end in merged:
                    digest.update(text[kept:begin])
                    kept = end
                digest.update(text[kept:])
                out.append((len(text), sum(e - b for b, e in merged), len(merged), digest.hexdigest(),
                            [{"start": b, "end": e} for b, e in merged]))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return cut


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                      length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """What to cut from each document: one row per input row.

    Columns: the id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the bytes that stay, in order) and spans (byte offsets,
    end exclusive).  A null text is empty.  Rows repeated with the same id
    and text are copies like any others: both lose all that they share.
    Other columns are ignored; an empty table gives an empty result.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    texts = documents.select(F.col(id_column).alias("id"), F.hash(text_column).alias("key"), content.alias("text"))
    address = f"id {id_type}, key int, run long"
    runs = texts.mapInArrow(_emit_runs(length, gram), f"{address}, gram long, whole long, state byte")
    by_gram, by_content = Window.partitionBy("gram"), Window.partitionBy("gram").orderBy("whole")
    met = lambda column, order: (F.lag(column).over(order).eqNullSafe(F.col(column)) | F.lead(column).over(order).eqNullSafe(F.col(column)))
    marks = (runs.withColumns({
        "repeated": (F.col("state") > 0) | met("whole", by_content),
        "mixed": F.min("whole").over(by_gram) != F.max("whole").over(by_gram),
        "one": ~F.lag("whole").over(by_content).eqNullSafe(F.col("whole"))})
        .select("id", "key", F.when(F.col("repeated"), F.col("run")).alias("full"),
                F.when(F.col("mixed") & F.col("one"), F.struct("run", "gram", F.col("repeated").alias("known"))).alias("edge"))
        .where("full is not null or edge is not null"))
    listed = saved(marks.groupBy("id", "key").agg(F.collect_list("full").alias("full"), F.collect_list("edge").alias("edges")), "passages")
    there = lambda right: texts["id"].eqNullSafe(right["id"]) & (texts["key"] == right["key"])
    edges = listed.where(F.size("edges") > 0).select("id", "key", "edges")
    windows = (texts.join(edges, there(edges)).select(texts["id"], texts["key"], texts["text"], edges["edges"])
               .mapInArrow(_emit_windows(length), f"{address}, known boolean, gram long, whole long"))
    same_gram = Window.partitionBy("gram", "whole").orderBy("known")
    partial = (windows.withColumn("again", F.lag("whole").over(same_gram).isNotNull() | F.lead("whole").over(same_gram).isNotNull())
               .where("again and not known").groupBy("id", "key").agg(F.collect_list("run").alias("full")))
    found = (listed.select("id", "key", "full").union(partial).groupBy("id", "key").agg(F.flatten(F.collect_list("full")).alias("found")))
    return (texts.join(found, there(found), "left").select(texts["id"], texts["text"], found["found"])
            .mapInArrow(_cut(length), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                      "spans array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_column))
