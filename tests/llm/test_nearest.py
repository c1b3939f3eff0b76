import numpy as np
from pyspark.sql import functions as F

from shiftwise.llm.nearest import hadamard, nearest_neighbours


def plain(ids, vectors, count):
    """By comparing every query with every row."""
    scores = np.array([[float((a * b).sum()) for b in vectors] for a in vectors[np.array(ids) % 20 == 0]])
    for query, row in zip([i for i in ids if i % 20 == 0], scores):
        order = sorted((-s, i) for s, i in zip(row, ids) if i != query)[:count]
        yield query, [(i, -s) for s, i in order]


def test_transform_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(3, 16))
    assert np.allclose((hadamard(rows) ** 2).sum(1), (rows ** 2).sum(1)) and np.allclose(hadamard(hadamard(rows)), rows)


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 20)) * rng.uniform(0.5, 2, (900, 1))).astype(np.float32)
    vectors[300:500] = vectors[300]  # one vector many times over
    rows = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score double")
    out = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, probes=14, piece_rows=50).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    found = 0
    for query, best in plain(list(range(900)), vectors.astype(np.float64), 20):
        own = got.pop(query)
        assert len(own) == 20 and own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert all(np.isclose(s, vectors[query].astype(float) @ vectors[i].astype(float)) for i, s in own)
        found += len({i for i, _ in own} & {i for i, _ in best})
    assert not got and found >= 0.9 * 45 * 20


def test_odd_vectors(spark):
    rows = spark.createDataFrame(
        [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
         (6, [float("inf"), 1.0]), (7, [1.0]), (8, [2.0, 1.0]), (None, [1.0, 1.0]), (20, [])], "vec_id long, embedding array<double>")
    search = lambda df: sorted(tuple(r) for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, probes=99).collect())
    assert search(rows) == [(0, 1, 1, 2.0), (0, 2, 8, 2.0)]
    assert search(rows.limit(0)) == []


def test_one_very_long_vector_leaves_the_others_findable(spark):
    vectors = np.random.default_rng(2).normal(size=(1000, 64))
    vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
    vectors[7] *= 100
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(rows, F.col("vec_id") % 20 == 0).collect()}
    best = {(query, i) for query, row in plain(list(range(1000)), vectors, 20) for i, _ in row}
    assert len(best) == 1000 and len(got & best) >= 900


def test_small_tables_return_all_candidates(spark):
    vectors = np.random.default_rng(3).normal(size=(41, 64))
    for size, piece_rows in ((15, 4096), (41, 10)):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[:size])], "vec_id long, embedding array<double>")
        out = nearest_neighbours(rows, F.col("vec_id") % 20 == 0, piece_rows=piece_rows).orderBy("query_id", "rank").collect()
        count = min(20, size - 1)
        assert [(r.query_id, r.rank) for r in out] == [(q, k) for q in range(0, size, 20) for k in range(1, count + 1)]
        if size == 15:
            assert [(r.query_id, r.vec_id) for r in out] == [(q, i) for q, row in plain(list(range(size)), vectors[:size], 20) for i, _ in row]


def test_one_vector_with_more_dimensions_hides_no_others(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 1.0]), (20, [9.0, 9.0, 9.0])], "vec_id long, embedding array<double>")
    out = nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in out] == [(0, 1, 2, 3.0), (0, 2, 1, 2.0)]
