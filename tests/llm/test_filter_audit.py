"""Filter interactions against applying the filters one after another, in every order."""

import itertools
import re

from pyspark.sql import functions as F

from shiftwise.llm import filter_audit, queries


def _fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": text in earlier}


def _expected(rows, labels):
    """rows: (doc_id, source, text), ids in ascending order."""
    seen, docs = {}, []
    for i, source, text in rows:
        fails = _fails(text or "", [t for t, first in seen.items() if first < i])
        seen.setdefault(text or "", i)
        docs.append((source or "", {k for k, v in fails.items() if v}, *labels.get(i, (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        mine, shares = [d[1:] for d in docs if d[0] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shares[f] += len(gone)
                failing = [d for d in mine if f in d[0]]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(d[0] == {f} for d in mine),
                                          sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shares[order[step - 1]])
    return out


def test_every_order_and_step(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(250))
    rows = [(1, "x", long), (2, "x", long), (3, None, long), (4, "", None), (5, "y", ""), (6, "y", "SHOUT & " * 150), (7, "y", "same " * 300),
            (8, "x", long + " 5% OFF"), (9, "z", " é　Ä"), (9, "z", " é　Ä"), (10, "x", "BIG " * 220)]
    labels = {1: (1, 0), 2: (1, 1), 6: (0, 1), 8: (1, 0), 99: (1, 1)}
    spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mask", F.lit(7)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.audited_filters(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == _expected(rows, labels)
    assert len(got) == 4 * 600


def test_empty_table_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (5, "a")], "doc_id long, text string")
    assert sorted(map(str, filter_audit.repeats_earlier_text(docs).select("repeated").collect())) == ["Row(repeated=False)"] * 3
    none = filter_audit.text_counts(docs.limit(0).withColumns({"source": F.lit("s"), "repeated": F.lit(True)}))
    assert filter_audit.filter_interactions(none, "source", filter_audit.text_failures(), {}).isEmpty()
