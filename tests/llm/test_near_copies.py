import random

import numpy as np
import xxhash

from shiftwise.llm.near_copies import PatternTree, simhash_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, ids):
    """By comparing every pair."""
    group = list(range(len(values)))
    root = lambda i: i if group[i] == i else root(group[i])
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                group[root(i)] = root(j)
    least = {}
    for i, x in enumerate(ids):
        least[root(i)] = min(x, least.get(root(i), x))
    return [least[root(i)] for i in range(len(values))]


def test_groups_same_as_comparing_every_pair(spark):
    rng = random.Random(5)
    words = ["Ab", "cÉ", "de f", "g", "hi,", "JK", "l"]
    texts = [None, "", " \n", "one", "one two", "ONE\ttwo"]
    for _ in range(40):  # made-up families of texts with one word changed
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(1, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            other = list(base)
            other[rng.randrange(len(other))] = "x"
            texts.append("  ".join(other))
    ids = rng.sample(range(1000), len(texts))
    rows = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, bits int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(rows).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert got == {i: (f"{v:016x}", g) for i, v, g in zip(ids, values, plain_groups(values, ids))}
    assert len({g for _, g in got.values()}) < len(set(values))


def test_tree_finds_every_link_in_dense_and_sparse_buckets():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64)) for _ in range(40)]
                                      + [rng.integers(0, 1 << 63, 500, dtype=np.uint64)]))
    buckets = rng.integers(0, 3, len(values))
    tree = PatternTree(buckets, values)
    group = tree.link(3)
    bucket_of = dict(zip(values.tolist(), buckets.tolist()))
    plain = {}
    for b in range(3):
        own = [v for v in tree.values.tolist() if bucket_of[v] == b]
        plain |= dict(zip(own, plain_groups(own, range(len(own)))))
    pairs = {(bucket_of[v], plain[v], int(g)) for v, g in zip(tree.values.tolist(), group)}
    assert len(pairs) == len({p[:2] for p in pairs}) == len({p[2] for p in pairs})


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (None, "z")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash_groups(rows).collect()]
    assert sorted(got, key=str) == sorted([(None, 2), (2, 2), (2, 2), (None, None)], key=str)
    assert simhash_groups(rows.limit(0)).count() == 0
