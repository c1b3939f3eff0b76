import random

from pyspark.sql import functions as F

from shiftwise.llm.source_mix import capped_targets, route, weighted_mix


def test_excess_is_shared_again():
    targets = capped_targets({"a": 10, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 1000)
    assert targets == {"a": 20, "b": 200, "c": 780}
    assert capped_targets({"a": 1}, {"a": 1}, 50) == {"a": 2}
    assert capped_targets({"a": 0, "b": 4}, {"a": 5, "b": 2}, 6) == {"a": 0, "b": 6}


def cheapest(supplies, quotas):
    """The smallest cost of filling the quotas, by trying every way to route single words."""
    items = [(s, reading) for s, n in supplies.items() for reading in (1, 2) for _ in range(n)]
    states = {tuple(quotas.values()): 0}
    names = list(quotas)
    for group, cost in items:
        for need, spent in list(states.items()):
            for k, q in enumerate(names):
                if q in group and need[k]:
                    left = (*need[:k], need[k] - 1, *need[k + 1:])
                    states[left] = min(states.get(left, 10 ** 9), spent + cost)
    return min((sum(left), spent) for left, spent in states.items())


def test_route_is_cheapest():
    rng = random.Random(4)
    for _ in range(60):
        groups = [frozenset(rng.sample("abc", rng.randrange(1, 4))) for _ in range(4)]
        supplies = {g: rng.randrange(4) for g in groups}
        quotas = {q: rng.randrange(6) for q in "abc"}
        used = route(supplies, quotas)
        cost = sum(min(n, supplies[g]) + 2 * max(0, n - supplies[g]) for g, n in used.items())
        assert all(n <= 2 * supplies[g] for g, n in used.items())
        assert (sum(quotas.values()) - sum(used.values()), cost) == cheapest(supplies, quotas)


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["s1", "s1", "s1", "s2", "é", None]), rng.choice(["", None, "a b\tc", "w " * rng.randrange(400)]))
            for i in range(500)] + [(1, "s2", "one two")] * 3 + [(None, "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("clash"))
    out = weighted_mix(docs, [5, 2, 1], 1.5).collect()
    assert len(out) == len(rows)
    assert all(0 <= r.taken <= 2 * r.size for r in out)
    for source in {r[1] for r in rows}:
        own = [r for r in out if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    again = weighted_mix(docs.repartition(5), [5, 2, 1], 1.5).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    assert weighted_mix(docs.limit(0), [5, 2, 1], 1.5).count() == 0


def test_overlapping_sources(spark):
    docs = spark.createDataFrame([(i, ["a", "b"] if i % 2 else ["b"], "one two three") for i in range(100)],
                                 "doc_id long, source array<string>, text string")
    out = weighted_mix(docs, [1, 1], 1.0)
    assert out.agg(F.sum("taken")).first()[0] == 300
    assert out.where("taken > 3").count() == 0
