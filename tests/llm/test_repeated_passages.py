import hashlib
import random
from collections import Counter

import pytest

from shiftwise.llm.repeated_passages import repeated_passages


def expected(texts, length):
    """By counting every window of every text."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()


def run(spark, texts, **options):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    out = repeated_passages(rows, **options).orderBy("doc_id").collect()
    return [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in out]


@pytest.mark.parametrize("seed", range(3))
def test_same_as_counting_every_window(spark, seed):
    # made-up texts that share passages of all lengths, runs of one letter and near copies
    rng = random.Random(seed)
    letters = "abé \n"
    word = lambda n: "".join(rng.choice(letters) for _ in range(n))
    pool = [word(n) for n in (15, 19, 20, 21, 40, 100)] + ["a" * 60, "ab" * 30]
    texts = ["".join(rng.choice(pool) if rng.random() < 0.5 else word(rng.randrange(30)) for _ in range(rng.randrange(6)))
             for _ in range(60)]
    texts += [texts[0], texts[3][:50] + "X" + texts[3][50:], None, "", "a" * 500, word(3000)]
    assert run(spark, texts, length=20, gram=10) == list(expected(texts, 20))


def test_default_length_and_rows_with_one_id(spark):
    long = "".join(random.Random(1).choice("abcdefgh ") for _ in range(700))
    texts = [long[:199], long[:200], long[100:300] + "tail", long]
    assert run(spark, texts) == list(expected(texts, 200))
    twice = spark.createDataFrame([(None, long), (None, long), (1, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeated_passages(twice).collect()) == [0, 700, 700]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
