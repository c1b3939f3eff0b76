import random

import numpy as np
import pytest

from shiftwise.llm import decontamination
from shiftwise.llm.decontamination import contaminated_documents


def plain_coverage(text, item, shortest):
    """Greedy tiling by trying every pair of places for the longest free match."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    covered = 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free_text[i + n]
                       and free_item[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered / len(item) if item else 0
        for k in range(n):
            free_text[i + k] = free_item[j + k] = False
        covered += n


@pytest.mark.parametrize("block_words", [1, 1 << 20])
def test_same_as_trying_every_match(spark, block_words):
    rng = random.Random(2)
    make = lambda n: [rng.choice("Ab cd éf g1 h".split()) for _ in range(n)]
    items = [make(size) for size in (3, 5, 7, 8, 10, 11, 13, 13, 2)]
    texts = []
    for _ in range(50):  # made-up documents that hold items in shuffled pieces
        text = make(rng.randrange(8))
        for _ in range(rng.randrange(3)):
            item = rng.choice(items)
            cut = rng.randrange(len(item))
            text += item[cut:] + make(rng.randrange(3)) + item[:cut]
        texts.append(text)
    rows = spark.createDataFrame([(i, ", ".join(t), i) for i, t in enumerate(texts)] + [(None, None, 0), (99, "", 0)],
                                 "doc_id long, text string, item_id long")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    out = contaminated_documents(rows, tests, min_match=3, min_coverage=0.5, block_words=block_words).collect()
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            share = plain_coverage([w.lower() for w in text], [w.lower() for w in item], min(3, len(item)))
            if share >= 0.5:
                expected[i, j] = round(share, 6)
    assert {(r.doc_id, r.item_id): round(r.coverage, 6) for r in out} == expected and len(out) == len(expected) > 20


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "One two three four five six!")] * 2, "doc_id long, text string")
    tests = spark.createDataFrame([(7, "one two three four five")] * 2, "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in contaminated_documents(rows, tests).collect()] == [(1, 7, 1.0)] * 2
    assert contaminated_documents(rows, tests.limit(0)).count() == 0
    assert contaminated_documents(rows.limit(0), tests).count() == 0


def test_short_items_and_texts_without_spaces(spark):
    # Made-up items and documents.
    tests = spark.createDataFrame([(1, "Blue whale"), (2, "東京は日本の首都で、人口が最も多い都市です。"), (3, "whale"), (4, "?!")],
                                  "item_id long, text string")
    rows = spark.createDataFrame([(1, "A blue «whale»!"), (2, "人口が最も多い都市です。東京は日本の首都で"), (3, "blue whales, 日本の都市"), (4, "whale blue")],
                                 "doc_id long, text string")
    out = contaminated_documents(rows, tests)
    assert sorted((r.doc_id, r.item_id) for r in out.collect()) == [(1, 1), (1, 3), (2, 2), (4, 3)]


def test_phrase_shared_by_many_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "POSTINGS", 50)
    phrase = "which of these answers is the right one"
    items = [(i, f"{phrase} " + " ".join(f"w{i}x{k}" for k in range(20))) for i in range(300)]
    index = decontamination.ItemIndex(items, 5, 0.6)
    texts = [f"{phrase} " * 40, items[7][1], "", f"{items[9][1]} and {items[250][1]}"]
    content = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    assert sorted(index.matches(content, offsets)) == [(1, 7, 28, 28, 1), (3, 9, 28, 28, 1), (3, 250, 28, 28, 1)]
