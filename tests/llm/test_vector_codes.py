"""Codes, errors and codebooks against a plain loop that compares every part with every entry in every round."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from shiftwise.llm.vector_codes import compress_vectors


def _expected(rows, parts, entries, rounds):
    rows = [(i, label, [math.floor(1024 * x) for x in v]) for i, v, label in rows]
    width = len(rows[0][2]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    start = sorted(rows, key=lambda r: (r[0], r[2]))[:entries]
    books = [[cut(r[2], p) for r in start] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((away(v, entry), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for r in rows:
                members.setdefault(nearest(cut(r[2], p), book)[1], []).append(cut(r[2], p))
            for i, vs in members.items():
                book[i] = [sum(c) // len(vs) for c in zip(*vs)]
    out, by_label = [], {}
    for i, label, v in rows:
        found = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, label, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
        by_label[label] = by_label.get(label, 0) + out[-1][3]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for i, label, code, error in out)


def test_same_as_a_full_search(spark):
    rng = random.Random(3)
    # few different values, so that distances tie and entries end up unused
    rows = [(i, [rng.choice([-1.5, -0.001, 0.0, 0.25, 1.0]) for _ in range(8)], rng.choice(["a", "b", None])) for i in range(300)]
    rows += rows[:5] + [(1000 + i, [rng.gauss(0, 1) for _ in range(8)], "g") for i in range(200)]
    odd = [(7, None, "a"), (8, [1.0] * 7 + [None], "a"), (9, [1.0] * 7 + [float("nan")], "a"), (10, [float("-inf")] * 8, "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").withColumn("code", F.lit(1))
    for entries, rounds in ((16, 4), (3, 6), (256, 1)):
        got = compress_vectors(df.repartition(5), entries=entries, rounds=rounds)
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert sorted(map(tuple, got.collect())) == _expected(rows, 4, entries, rounds)


def test_odd_lengths_keep_their_rows_and_empty_tables_give_none(spark):
    df = spark.createDataFrame([(1, [1.0] * 6, 1), (2, [2.0] * 6, None), (3, [1.0], 1), (4, [1e30] * 6, 1), (5, [], 2)],
                               "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in compress_vectors(df).collect()}
    assert got == {1: ("00000000", 0, 0), 2: ("01010100", 0, 0), 3: (None, None, 0), 4: (None, None, 0), 5: (None, None, None)}
    assert compress_vectors(df.limit(0)).collect() == []
