import hashlib
import random
import re

from pyspark.sql import functions as F

from shiftwise.llm.personal_data import accepted, candidates, likeliest, personal_data

# Addresses and numbers in this file are made up for the tests.
PATTERNS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(number):
    odd, even = number[::-1][::2], number[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain(text):
    """By the patterns themselves, failing matches dropped afterwards."""
    for kind, pattern in PATTERNS:
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(number) <= 19 and luhn(number), "phone": 9 <= len(number) <= 15}[kind]:
                yield f"{kind}:{m.start()}:{m.end()}"


def test_same_as_the_patterns(spark):
    rng = random.Random(6)
    pieces = ["a.b@c.de", "@", ".", "x_y", "-", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255", "300.1.1.1",
              "1.2.3.4.5.6.7.8", "é😀", " ", "\n", "+", "0", "79927398713", "+49 30", "a@b", "0001.02.3.4", "4222222222222", "(", "99999999999.1.1.1"]
    texts = [None, "", "a@b-c.d_e@f.g"] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(600)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(1, "", 1)], "doc_id long, text string, key int")
    out = sorted(personal_data(rows).collect(), key=lambda r: r.doc_id)
    assert len(out) == len(texts) + 1
    for row in out:
        spans = list(plain(texts[row.doc_id] or ""))
        assert [s for s in row.spans.split(",") if s and "likely" not in s] == spans, texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k, _ in PATTERNS]


def test_long_runs_and_empty_table(spark):
    texts = ["a" * 200_000, "1" * 200_000, "a@" + "b." * 50_000 + "c", "1.2." * 20_000, "+1" + "-" * 100_000, "1 " * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in personal_data(rows).collect()}
    assert out[2].n_email == 1 and out[3].n_ip == 10_000 and sum(out[i].n_card + out[i].n_phone for i in (0, 1, 4, 5)) == 0
    assert personal_data(rows.limit(0)).count() == 0


def test_trees_accept_loose_numbers(spark):
    rng = random.Random(8)
    some = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    texts = [f"phone +1 {some(3)} {some(3)} {some(4)}" for _ in range(150)] + [f"serial {some(13)}" for _ in range(150)]
    texts += ["phone 555 010 9999"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.spans for r in personal_data(rows).where("doc_id = 300").collect()] == ["likely:6:18"]


def test_numbers_in_a_row_unseparated_paired_and_whole(spark):
    rng = random.Random(9)
    some = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    texts = [f"phone +{some(2)} {some(1)} {some(2)} {some(2)} {some(2)} {some(2)}" for _ in range(100)]
    texts += [f"phone +{some(11)}" for _ in range(100)] + [f"card {n}" for n in (some(16) for _ in range(2000)) if luhn(n)][:150]
    texts += [f"account {n[:4]} {n[4:8]} {n[8:12]} {n[12:]}" for n in (some(16) for _ in range(2000)) if luhn(n)][:100]
    texts += [f"serial {some(16)}" for _ in range(150)]
    asked = {"card 7536784127813050 4845168114407329": "likely:5:21,likely:22:38", "phone 5551234567": "likely:6:16",
             "phone 06 12 34 56 78": "likely:6:20", "phone +1 (826) 555-4081 190.137.223.204": "ip:24:39,likely:6:23",
             "card 2024 4111 1111 1111 1111": "likely:10:29"}
    rows = spark.createDataFrame(list(enumerate([*texts, *asked])), "doc_id long, text string")
    out = personal_data(rows).where(f"doc_id >= {len(texts)}").orderBy("doc_id").collect()
    assert dict(zip(asked, (r.spans for r in out))) == asked


def test_whole_account_numbers_are_proposed(spark):
    text = "account 1234 5678 9012 3456 7890 12, DE89 3704 0044 0532 0130 00"
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(candidates(F.col("text"))).alias("x")).where("x.kind = 'likely'")
    assert {"1234 5678 9012 3456 7890 12", "DE89 3704 0044 0532 0130 00"} <= {r.x.value for r in rows.collect()}


def test_likeliest_of_overlapping_spans(spark):
    rows = [(1, 1, 0, 5, 0.6), (1, 1, 4, 9, 0.8), (1, 1, 8, 12, 0.9), (1, 1, 8, 14, 0.9), (1, 1, 14, 20, 0.7), (None, 1, 0, 5, 0.6)]
    out = likeliest(spark.createDataFrame(rows, "id long, key long, start int, end int, chance double")).collect()
    assert {r.id: [tuple(x) for x in r.more] for r in out} == {1: [(0, 5), (8, 14), (14, 20)], None: [(0, 5)]}


def test_trees_learn_from_every_strict_candidate(spark):
    shapes = {"phone": ("+1 555 010 9999", "phone ", True), "card": ("1234567890123", "serial ", False), "likely": ("555 010 9999", "phone ", False)}
    kind = F.when(F.col("id") < 30_000, "phone").when(F.col("id") < 30_010, "card").otherwise("likely")
    fields = [F.coalesce(*[F.when(F.col("kind") == k, F.lit(v[i])) for k, v in shapes.items()]).alias(n)
              for i, n in enumerate(("value", "before", "valid"))]
    spans = (spark.range(30_011).withColumn("kind", kind)
             .select("id", F.col("id").alias("key"), "kind", F.col("id").cast("int").alias("start"), F.col("id").cast("int").alias("end"), *fields))
    assert [r.value for r in accepted(spans).collect()] == ["555 010 9999"]
