"""Documents that contain benchmark items, whole or in reordered pieces: greedy string tiling.

A document and an item that share a run of ``min_match`` words are tiled: the
longest run of words that both still have free is marked in both, again and
again, until no free run of ``min_match`` words is left.  The share of the
item's words under tiles is its coverage, whatever order the pieces stand in.
Running Karp-Rabin hashes of ``min_match`` words join the two sides.  Only
pairs whose shared hashes could cover enough of the item are tiled.  Items too
short for such a run are found where all their words stand in a row.

The items are the stated query set and are held against every document in
blocks: a block holds about ``block_words`` words, so what each task keeps is
bounded however many items there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import PrefixHash, mix, separator_table, text_blocks, words

MIN_MATCH = 5
MIN_COVERAGE = 0.6
BLOCK_WORDS = 1 << 20
FILTER_BITS = 22
POSTINGS = 1 << 20
SEPARATORS = separator_table()
# Scripts written without spaces between words: each character counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def spaced(text: Column) -> Column:
    """Lower-case text with blanks around characters of unspaced scripts and in place of punctuation beyond ASCII.

    The pattern first looks whether a character is ASCII, which is several times faster than trying all scripts.
    """
    return F.regexp_replace(F.lower(text), rf"(?=[^\x00-\x7F])(?:([{UNSPACED}])|[^\p{{L}}\p{{M}}\p{{N}}])", " $1 ")


def expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), and which range each comes from."""
    counts = high - low
    source = np.repeat(np.arange(len(low)), counts)
    return np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + low[source], source


def word_hashes(content: np.ndarray, offsets: np.ndarray, letters: PrefixHash) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each row's words begin (one more entry than rows)."""
    starts, ends = words(content, offsets, SEPARATORS)
    return mix(letters.of(letters.sums(content), starts, ends)), np.searchsorted(starts, offsets)


def tiles(text: np.ndarray, item: np.ndarray, pairs: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, length) of two word arrays, longest first.

    ``pairs`` are all (text, item) places where the same ``min_match`` words
    begin.  Ties go to the earliest place in the text, then in the item.
    """
    diagonal = pairs[:, 0] - pairs[:, 1]
    pairs = pairs[np.lexsort((pairs[:, 0], diagonal))]
    diagonal = pairs[:, 0] - pairs[:, 1]
    cut = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(pairs[:, 0]) != 1)) + 1
    low, high = np.r_[0, cut], np.r_[cut, len(pairs)]
    queue = [(-(int(b - a) + min_match - 1), int(pairs[a, 0]), int(pairs[a, 1])) for a, b in zip(low, high)]
    heapq.heapify(queue)
    used_text, used_item, out = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    while queue:
        length, i, j = heapq.heappop(queue)
        length = -length
        taken = used_text[i:i + length] | used_item[j:j + length]
        if not taken.any():
            used_text[i:i + length] = used_item[j:j + length] = True
            out.append((i, j, length))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True].astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= min_match:
                heapq.heappush(queue, (-(b - a), i + a, j + a))
    return out


class Runs:
    """Items found by any ``length`` of their words in a row."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int, sequence: PrefixHash):
        self.length, self.sequence = length, sequence
        runs = self.hashes(hashes)
        item = np.searchsorted(bounds, np.arange(len(runs)), "right") - 1
        inside = np.flatnonzero(np.arange(len(runs)) + length <= bounds[item + 1])
        order = inside[np.argsort(runs[inside], kind="stable")]
        self.run, self.item, self.at = runs[order], item[order], order - bounds[item[order]]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.run >> np.uint64(64 - FILTER_BITS)] = True

    def hashes(self, words: np.ndarray) -> np.ndarray:
        return mix(self.sequence.windows(self.sequence.sums(words, symbols_are_hashes=True), self.length))

    def found(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row and place of every run of a text that an item has too, and the range of its entries here."""
        runs = self.hashes(words)
        maybe = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.run, runs[maybe], side) for side in ("left", "right"))
        row = np.searchsorted(bounds, maybe, "right") - 1
        real = (high > low) & (maybe + self.length <= bounds[row + 1])
        return row[real], (maybe - bounds[row])[real], low[real], high[real]


class ItemIndex:
    """The items of one block, found by ``min_match`` words in a row or, where they have fewer, by all of them."""

    def __init__(self, items: list[tuple], min_match: int, min_coverage: float):
        self.min_match, self.min_coverage, self.letters, sequence = min_match, min_coverage, PrefixHash(5), PrefixHash(6)
        self.ids = [i for i, _ in items]
        texts = [t.encode() for _, t in items]
        content = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)].astype(np.int64)
        self.words, self.bounds = word_hashes(content, offsets, self.letters)
        self.sizes = np.diff(self.bounds)
        self.seeds = Runs(self.words, self.bounds, min_match, sequence)
        self.first = np.searchsorted(self.seeds.run, self.seeds.run)  # equal seeds share the first one's number
        self.of_item = np.argsort(self.seeds.item, kind="stable")
        self.item_bounds = np.searchsorted(self.seeds.item[self.of_item], np.arange(len(items) + 1))
        self.short = []
        for length in np.unique(self.sizes[(self.sizes > 0) & (self.sizes < min_match)]).tolist():
            own = np.flatnonzero(self.sizes == length)
            words, _ = expanded(self.bounds[own], self.bounds[own + 1])
            self.short.append((own, Runs(self.words[words], np.arange(len(own) + 1) * length, length, sequence)))

    def matches(self, content: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item number, words matched, words in the item, tiles) of every pair with enough coverage."""
        words, bounds = word_hashes(content, offsets, self.letters)
        for own, runs in self.short:
            row, _, low, high = runs.found(words, bounds)
            row, low, high = np.unique(np.c_[row, low, high], axis=0).T
            entry, source = expanded(low, high)
            for r, item in zip(row[source].tolist(), own[runs.item[entry]].tolist()):
                yield r, item, runs.length, runs.length, 1
        row, at, low, high = self.seeds.found(words, bounds)
        for r, item in self.candidates(row, low, high):
            a, b = np.searchsorted(row, [r, r + 1])
            order = a + np.argsort(low[a:b], kind="stable")
            own = self.of_item[self.item_bounds[item]:self.item_bounds[item + 1]]
            place, source = expanded(*(np.searchsorted(low[order], self.first[own], side) for side in ("left", "right")))
            laid = tiles(words[bounds[r]:bounds[r + 1]], self.words[self.bounds[item]:self.bounds[item + 1]],
                         np.c_[at[order[place]], self.seeds.at[own[source]]], self.min_match)
            matched = sum(length for _, _, length in laid)
            if matched >= self.min_coverage * self.sizes[item]:
                yield r, item, matched, int(self.sizes[item]), len(laid)

    def candidates(self, row: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows and items whose shared seeds, laid over the item, cover enough of it: tiles never cover more.

        A row meets every entry of the index once at most, so rows are taken together up to ``POSTINGS`` entries.
        """
        row, low, high = np.unique(np.c_[row, low, high], axis=0).T
        done, total = 0, np.cumsum(high - low)
        while done < len(row):
            reach = np.searchsorted(total, (total[done - 1] if done else 0) + POSTINGS, "right")
            stop = max(np.searchsorted(row, row[min(reach, len(row) - 1)]) if reach < len(row) else len(row),
                       np.searchsorted(row, row[done], "right"))
            entry, source = expanded(low[done:stop], high[done:stop])
            pair, at = row[done:stop][source] * len(self.ids) + self.seeds.item[entry], self.seeds.at[entry]
            order = np.lexsort((at, pair))
            pair, at = pair[order], at[order]
            starts = np.flatnonzero(np.r_[True, np.diff(pair) != 0])
            covers = np.minimum(np.r_[np.diff(at), self.min_match], self.min_match)
            covers[np.r_[starts[1:], len(pair)] - 1] = self.min_match
            item = pair[starts] % len(self.ids)
            enough = np.add.reduceat(covers, starts) >= self.min_coverage * self.sizes[item]
            yield from zip((pair[starts] // len(self.ids))[enough].tolist(), item[enough].tolist())
            done = stop


def _held_against(items: list[tuple], min_match: int, min_coverage: float):
    shared = items

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, min_match, min_coverage)
        for rows, content, offsets in text_blocks(batches, "text"):
            hits = list(index.matches(content, offsets))
            if hits:
                row, item, matched, size, count = map(list, zip(*hits))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array([index.ids[i] for i in item]).cast(pa.int64()),
                     pa.array(matched, pa.int64()), pa.array(size, pa.int64()), pa.array(count, pa.int64()),
                     pa.array(np.array(matched) / np.array(size))],
                    names=["id", "item", "matched", "words", "tiles", "coverage"])
    return compare


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", item_text_column: str = "text", *, min_match: int = MIN_MATCH,
                           min_coverage: float = MIN_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document that covers an item by ``min_coverage`` or more: one row per document row and item.

    Columns: the document's id, the item's (an integer), matched_words,
    item_words, tiles and coverage.  Words are runs of letters and digits in
    lower case; in scripts without spaces every character is a word.  Items of
    fewer than ``min_match`` words match where they stand in full.  Empty and
    null items match nothing; nor do empty or null texts.  Repeated items
    count once; ids that are null stay null.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"),
                             spaced(F.col(item_text_column)).alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (6 * block_words)))
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), spaced(F.col(text_column)).alias("text"))
    schema = f"id {id_type}, item long, matched long, words long, tiles long, coverage double"
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text")
        held = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        parts.append(texts.mapInArrow(_held_against(held, min_match, min_coverage), schema))
    return reduce(DataFrame.union, parts).select(
        F.col("id").alias(id_column), F.col("item").alias("item_id"), F.col("matched").alias("matched_words"),
        F.col("words").alias("item_words"), "tiles", "coverage")
