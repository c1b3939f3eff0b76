"""Mixing overlapping sources to target numbers of words.

Documents are counted by the set of sources they belong to.  A minimum-cost
flow sends each set's words to the quotas of its sources: a first reading of a
document costs less than a second, a second less than a third, so documents repeat only
where a quota needs it.  What a set supplies is then taken from its documents
in a seeded order, down to the word.

Only one row per set of sources reaches the driver.  The order is followed
through 2^16 buckets of the seeded hash, so no source is sorted as a whole: one
bucket's documents are the most that a task puts in order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.frames import saved, text_key

WORD = r"[^\x20\x09-\x0D]+"
MAX_READINGS = 2
SEED = 7


def capped_targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], total: float, cap: float = MAX_READINGS
                   ) -> dict[Hashable, float]:
    """Share ``total`` by weight; what exceeds ``cap`` times a source's size is shared among the others again."""
    targets: dict[Hashable, float] = {}
    open_sources, left = set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > cap * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(cap * sizes[s] for s in full)
        open_sources -= full
    return targets


def route(supplies: dict[frozenset, int], quotas: dict[Hashable, int], max_readings: int = MAX_READINGS
          ) -> dict[frozenset, int]:
    """Words each set of sources supplies so that the quotas are filled at the smallest cost.

    The k-th reading of a set's words costs k.  Cheaper readings are opened
    first; augmenting paths over sets and sources then fill the quotas, moving
    earlier routes where sources overlap.  That is the successive-shortest-path
    method for costs that only lie on the supply side.
    """
    sent = {(s, q): 0 for s in supplies for q in s if q in quotas}
    used = dict.fromkeys(supplies, 0)
    need = dict(quotas)
    for reading in range(1, max_readings + 1):
        for start in supplies:
            while used[start] < reading * supplies[start]:
                # breadth-first: set -> source with open need, or source -> another set routed there -> its other sources
                came, queue, goal = {start: None}, deque([start]), None
                while queue and goal is None:
                    here = queue.popleft()
                    if isinstance(here, frozenset):
                        following = [q for q in sorted(here, key=str) if (here, q) in sent]
                    else:
                        following = [s for s in supplies if sent.get((s, here[0]), 0) > 0]
                    for there in following:
                        node = there if isinstance(there, frozenset) else (there,)
                        if node not in came:
                            came[node] = here
                            queue.append(node)
                            if not isinstance(node, frozenset) and need[node[0]] > 0:
                                goal = node
                                break
                if goal is None:
                    break
                path = [goal]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:]))
                room = [sent[b, a[0]] for a, b in steps if isinstance(b, frozenset)]
                flow = min([need[goal[0]], reading * supplies[start] - used[start], *room])
                for a, b in steps:
                    if isinstance(b, frozenset):
                        sent[b, a[0]] -= flow
                    else:
                        sent[a, b[0]] += flow
                used[start] += flow
                need[goal[0]] -= flow
    return used


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_mix(documents: DataFrame, weights: list[float], total_share: float, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source", *, max_readings: int = MAX_READINGS, seed: int = SEED
                 ) -> DataFrame:
    """Mix all sources by weights that repeat over their names in code-point order (null last).

    ``total_share`` times the words of all documents are shared out by
    ``capped_targets``.  ``source_column`` is a string, or an array of strings
    where sources overlap; a null source, array entry or array counts as one
    more source.  One row per input row: the id, the source column, size (words), source_size and target
    (of its source; summed over an array's sources) and taken, the words the mix takes with repeats counted, from 0
    to ``max_readings`` times the size.  The last document of a set is taken in part, so quotas are met exactly
    where the sources hold enough.  The result depends on the rows and ``seed`` alone.
    """
    many = documents.schema[source_column].dataType.simpleString().startswith("array")
    id_type = documents.schema[id_column].dataType.simpleString()
    sources = F.col(source_column) if many else F.array(F.col(source_column))
    sources = F.when(F.size(F.coalesce(sources, F.array())) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    order = F.xxhash64(F.lit(seed), F.col(id_column), text_key(F.col(text_column)))
    sized = saved(documents.select(
        F.col(id_column).cast(id_type).alias("id"), F.col(source_column).alias("source"),
        F.array_sort(F.array_distinct(sources)).alias("sources"), word_count(F.col(text_column)).alias("size"), order.alias("turn"))
        .withColumn("bucket", F.shiftright("turn", 48)), "sizes")
    buckets = sized.groupBy("sources", "bucket").agg(F.sum("size").alias("words"))
    supplies = {frozenset(r["sources"]): r["words"] for r in buckets.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    names = sorted({s for group in supplies for s in group}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for group, words in supplies.items() if s in group) for s in names}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = capped_targets(sizes, weight, total_share * sum(supplies.values()), max_readings)
    used = route(supplies, {s: round(t) for s, t in targets.items()}, max_readings)
    plan = documents.sparkSession.createDataFrame(
        [(sorted(group, key=lambda s: (s is None, s or "")), sum(sizes[s] for s in group), float(sum(targets[s] for s in group)),
          used[group] // words if words else 0, used[group] % words if words else 0) for group, words in supplies.items()],
        "sources array<string>, source_size long, target double, readings long, rest long")
    so_far = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (buckets.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).join(plan, "sources")
            .where("before < rest and before + words >= rest").select("sources", F.col("bucket").alias("last"), "before"))
    tagged = sized.join(F.broadcast(plan.join(last, "sources", "left")), "sources")
    in_turn = Window.partitionBy("sources").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(F.lit(0))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(in_turn), F.lit(0))))
    on_edge = F.coalesce(F.col("bucket") == F.col("last"), F.lit(False))
    extra = tagged.where(~on_edge).withColumn("extra", whole).union(tagged.where(on_edge).withColumn("extra", cut))
    return extra.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target",
                        (F.col("readings") * F.col("size") + F.col("extra")).alias("taken"))
