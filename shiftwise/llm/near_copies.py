"""Near copies by SimHash: fingerprints, links within a few bits, and connected groups.

Distinct fingerprints are linked through a Gray-order hierarchical index:

* Two fingerprints within ``max_bits`` agree on one of ``max_bits + 1`` blocks
  of bits, so every fingerprint goes to one bucket per block (an equi-
  partitioning: no link is lost, no bucket is capped).
* Inside a task the fingerprints of each bucket are sorted by Gray rank, which
  puts values with few differing bits side by side.  ``PatternTree`` factors
  the bits that neighbours share into upper nodes: a mask of the agreed bits and
  their pattern.  Pairs of nodes are compared from the top; a pair goes as soon
  as the differences of the agreed bits exceed ``max_bits``, or when both
  nodes already lie in one group.
* A task hands on a spanning forest of its links, never the pairs themselves.

Exact copies collapse into one fingerprint first, so a text copied a billion
times costs one index entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.frames import components, saved
from shiftwise.llm.text_arrays import text_blocks

SHINGLE_WORDS = 3
MAX_BITS = 3
FAN_OUT = 4
PAIRS_AT_ONCE = 1 << 17
# A byte's eight bits, each as the lowest bit of one byte of a 64-bit number.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text: each bit as in more than half of the shingles' XXH64 hashes.

    A to Z are lower-cased, words are split at ASCII white space, repeated
    shingles count again, a shorter text is one shingle, and a text without
    words has fingerprint 0.
    """
    found = text.translate(LOWER).split()
    if not found:
        return 0
    line = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    last = ends[min(shingle_words, len(found)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, last)], ">u8")
    lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
    # lanes hold sums up to 255
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0).view(np.uint8).reshape(-1, 64)
    bits = 2 * sums.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, content, offsets in text_blocks(batches, "text"):
            data = memoryview(content)
            values = np.array([fingerprint(bytes(data[a:b]), shingle_words) for a, b in zip(offsets[:-1], offsets[1:])],
                              np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(values.view(np.int64))], names=["id", "bits"])
    return emit


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class PatternTree:
    """Fingerprints sorted by bucket and Gray rank, with upper nodes of ``FAN_OUT`` neighbours each.

    A node holds the bits set in all and in any of its fingerprints; where the two
    agree, the node's pattern is fixed.
    """

    def __init__(self, buckets: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), buckets))
        self.values, buckets = values[order], buckets[order]
        self.group = np.arange(len(values))
        self.levels = [(self.values, self.values, buckets, buckets)]
        while len(self.levels[-1][0]) > 1:
            every, some, low, high = self.levels[-1]
            at = np.arange(0, len(every), FAN_OUT)
            self.levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at), low[at],
                                np.maximum.reduceat(high, at)))

    def _merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the groups of linked fingerprints, each named by its first member."""
        while len(left):
            a, b = self.group[left], self.group[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.group, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = self.group[self.group]
                if np.array_equal(up, self.group):
                    break
                self.group = up

    def _within(self, level: int, a: np.ndarray, b: np.ndarray, max_bits: int, one_group: np.ndarray) -> np.ndarray:
        every, some, low, high = self.levels[level]
        differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
        near = (np.bitwise_count(differ) <= max_bits) & (low[b] <= high[a])
        return near & ((one_group[a] < 0) | (one_group[a] != one_group[b]))

    def _one_group(self, level: int) -> np.ndarray:
        """The group that all fingerprints of a node lie in, or -1."""
        at = np.arange(0, len(self.values), FAN_OUT ** level)
        low, high = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return np.where(low == high, low, -1)

    def link(self, max_bits: int) -> np.ndarray:
        """Groups of fingerprints connected by links within ``max_bits`` inside their bucket."""
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(self.values) else []
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            keep = self._within(level, a, b, max_bits, self._one_group(level))
            a, b = a[keep], b[keep]
            if not len(a):
                continue
            if level == 0:
                self._merge(a, b)
                continue
            below, step = len(self.levels[level - 1][0]), np.arange(FAN_OUT)
            left = np.repeat(a[:, None] * FAN_OUT + step, FAN_OUT, axis=1).ravel()
            right = np.tile(b[:, None] * FAN_OUT + step, (1, FAN_OUT)).ravel()
            real = (left < below) & (right < below) & ((left < right) | ((left == right) & (level > 1)))
            waiting.append((level - 1, left[real], right[real]))
        return self.group


def _forest(max_bits: int, rows_at_once: int = 1 << 19):
    """Links inside each bucket of rows sorted by bucket, as (fingerprint, first fingerprint of its group)."""
    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        buckets, values = table["bucket"].to_numpy(), table["bits"].to_numpy().view(np.uint64)
        tree = PatternTree(buckets, values)
        group = tree.link(max_bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        return pa.RecordBatch.from_arrays([pa.array(tree.values[linked].view(np.int64)),
                                           pa.array(tree.values[group[linked]].view(np.int64))], names=["a", "b"])

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if rows >= rows_at_once:  # hand on all but the last bucket, which may go on
                table = pa.Table.from_batches(held).combine_chunks()
                buckets = table["bucket"].to_numpy()
                cut = int(np.searchsorted(buckets, buckets[-1]))
                if cut:
                    yield links(table.slice(0, cut).to_batches())
                    held, rows = table.slice(cut).to_batches(), len(table) - cut
            held.append(batch)
            rows += len(batch)
        if held:
            yield links(held)
    return emit


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """A spanning forest (a, b) of all links within ``max_bits`` between the distinct values of column ``bits``."""
    blocks = max_bits + 1
    width = -(-64 // blocks)
    keys = [F.shiftrightunsigned("bits", i * width).bitwiseAND(F.lit((1 << min(width, 64 - i * width)) - 1 if width < 64 else -1))
            for i in range(blocks)]
    entries = (fingerprints.where("bits is not null").select("bits").distinct()
               .select("bits", F.posexplode(F.array(*keys)).alias("block", "part"))
               .select("bits", F.xxhash64("block", "part").alias("bucket")))
    return (entries.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_forest(max_bits), "a long, b long"))


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and group: one row per input row.

    ``component_id`` is the smallest id reachable over links of ``max_bits``
    or fewer differing bits, itself included; rows without an id take part and
    leave it null only if no row of the group has one.  A null text counts as
    empty.  Empty texts have fingerprint 0 and are linked like any others.
    Repeated rows come back as often as they came in; other columns are ignored.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"),
                             F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    prints = saved(texts.mapInArrow(_fingerprints(shingle_words), f"id {id_type}, bits long"), "fingerprints")
    groups = components(near_links(prints, max_bits))
    first = (prints.groupBy("bits").agg(F.min("id").alias("first"))
             .join(groups, F.col("bits") == F.col("node"), "left")
             .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("bits", "component_id")
    return (prints.join(named, "bits").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
