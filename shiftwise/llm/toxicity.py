"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, word pairs and pairs with one word between
of a whole text, hashed to ``2^HASH_BITS`` coordinates.  Each coordinate
has its own learning rate, and an L1 penalty keeps the weight of all but the
telling ones at zero, so the fitted model is a short list that every task can
hold.  The model is fitted on at most ``sample_rows`` labelled texts; scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import PrefixHash, mix, separator_table, text_blocks, words

HASH_BITS = 20
SAMPLE_ROWS = 12_000
SEPARATORS = separator_table(keep=b"'")


@dataclass(frozen=True)
class FtrlSettings:
    """``alpha`` and ``beta`` shape the per-coordinate rates, ``l1`` and ``l2`` the penalties.

    The L1 penalty is ``l1`` times the square root of the number of examples,
    as the summed noise of an untelling coordinate grows with that root.
    ``alpha`` and ``l1`` had the least log loss in cross-validation over 12,000 training texts.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.0
    epochs: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by coordinate, and the score of a text without any of them, before the logistic function."""

    coordinates: np.ndarray
    weights: np.ndarray
    offset: float


def features(content: np.ndarray, offsets: np.ndarray, hashes: PrefixHash) -> tuple[np.ndarray, np.ndarray]:
    """Row and coordinate of every word, word pair and skip pair, repeats included."""
    starts, ends = words(content, offsets, SEPARATORS)
    row = np.searchsorted(offsets, starts, "right") - 1
    word = mix(hashes.of(hashes.sums(content), starts, ends))
    rows, coordinates = [row], [word]
    for gap in (1, 2):
        together = row[gap:] == row[:-gap] if len(row) > gap else np.zeros(0, bool)
        rows.append(row[gap:][together])
        coordinates.append(mix(word[:-gap] * np.uint64(3) + word[gap:] + np.uint64(gap))[together] if len(row) > gap
                           else np.zeros(0, np.uint64))
    return np.concatenate(rows), (np.concatenate(coordinates) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = PrefixHash(4)
    for rows, content, offsets in text_blocks(batches, "text"):
        row, at = features(content, offsets, hashes)
        distinct = np.unique((row << HASH_BITS) | at)
        ends = np.searchsorted(distinct >> HASH_BITS, np.arange(len(rows) + 1))
        yield pa.RecordBatch.from_arrays([
            rows.column(0), rows.column(1),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                     pa.array((distinct & ((1 << HASH_BITS) - 1)).astype(np.int32)))],
            names=["label", "turn", "at"])


def ftrl(examples: list[tuple[int, np.ndarray]], settings: FtrlSettings) -> ToxicityModel:
    """Fit on (label, coordinates) examples in the given order."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    positive = sum(label for label, _ in examples)
    share = (positive + 0.1) / (len(examples) + 1)
    offset = float(np.log(share / (1 - share))) if share < 1 else 10.0
    l1 = settings.l1 * np.sqrt(len(examples))

    def weight(at):
        zi = z[at]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi)
                        / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    for _ in range(settings.epochs):
        for label, at in examples:
            w = weight(at)
            g = 1 / (1 + np.exp(-np.clip(offset + w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += g * g
    every = weight(np.arange(1 << HASH_BITS))
    kept = np.flatnonzero(every)
    return ToxicityModel(kept, every[kept], offset)


def _fit(settings: FtrlSettings):
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for label, at in zip(batch.column(0).to_pylist(), batch.column(1)):
                examples.append((label, at.values.to_numpy().copy()))
        model = ftrl(examples, settings)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, model.coordinates]), pa.array(np.r_[model.offset, model.weights])],
                                         names=["at", "weight"])
    return fit


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", *, sample_rows: int = SAMPLE_ROWS, settings: FtrlSettings = FtrlSettings()
                 ) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows with a null id or label teach nothing; an id labelled more than once
    counts as toxic if any label says so.  Without labels every text scores
    low.  The sample is bounded, so it is broadcast to find its texts, and one
    task fits it; only the non-zero weights come back.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    sample = (known.groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = documents.select(F.col(id_column).alias("id"), F.lower(F.coalesce(F.col(text_column), F.lit(""))).alias("text"))
    hashed = (texts.join(F.broadcast(sample), "id")
              .select((F.col("label") > 0).cast("int").alias("label"), F.xxhash64("text").alias("turn"), "text")
              .mapInArrow(_hashed, "label int, turn long, at array<int>"))
    rows = (hashed.repartition(1).sortWithinPartitions("turn", "label").select("label", "at")
            .mapInArrow(_fit(settings), "at long, weight double").collect())
    offset = next((r["weight"] for r in rows if r["at"] < 0), -5.0)
    found = sorted((r["at"], r["weight"]) for r in rows if r["at"] >= 0)
    return ToxicityModel(np.array([a for a, _ in found], np.int64), np.array([w for _, w in found]), offset)


def _score(model: ToxicityModel):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights = PrefixHash(4), np.zeros(1 << HASH_BITS)
        weights[model.coordinates] = model.weights
        for rows, content, offsets in text_blocks(batches, "scored_text"):
            row, at = features(content, offsets, hashes)
            telling = np.flatnonzero(weights[at])
            distinct = np.unique((row[telling] << HASH_BITS) | at[telling])
            total = np.bincount(distinct >> HASH_BITS, weights[distinct & ((1 << HASH_BITS) - 1)], len(rows))
            score = 1 / (1 + np.exp(-np.clip(total + model.offset, -35, 35)))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(score)], names=[*rows.schema.names[:-1], "score"])
    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``documents`` with a last column ``score`` from 0 to 1, one row per input row.

    Only the text decides the score; a null or empty one gets the score of a
    text without telling words.  A column named ``score`` is replaced.
    """
    rest = documents.drop("score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "score double"])
    return (rest.select("*", F.lower(F.coalesce(F.col(text_column), F.lit(""))).alias("scored_text"))
            .mapInArrow(_score(model), schema))
