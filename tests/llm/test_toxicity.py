import math
import random

import numpy as np
from pyspark.sql import functions as F

from shiftwise.llm.toxicity import FtrlSettings, fit_toxicity, ftrl, score_toxicity


def made_up(n, seed):
    """Texts made up for the test: every third one holds a word that the labels mark."""
    rng = random.Random(seed)
    for i in range(n):
        text = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(3, 80))]
        toxic = int(i % 3 == 0)
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["Blarg", "zonk!", "FNORD"])
        yield i, " ".join(text), toxic


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(list(made_up(900, 1)), "doc_id long, text string, toxic int")
    model = fit_toxicity(rows.drop("toxic"), rows.where("doc_id < 600").select("doc_id", "toxic"))
    assert len(model.weights) < 3000
    scored = score_toxicity(rows.where("doc_id >= 600"), model)
    wrong = scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count()
    assert wrong <= 6
    again = fit_toxicity(rows.drop("toxic").repartition(7), rows.where("doc_id < 600").select("doc_id", "toxic"))
    assert (again.weights == model.weights).all()


def test_updates_are_those_of_a_plain_loop():
    rng = random.Random(4)
    examples = [(int(i % 4 == 0), sorted(rng.sample(range(30), 6)) + [40] * (i % 4 == 0)) for i in range(60)]
    s = FtrlSettings(alpha=0.7, beta=0.5, l1=0.05, l2=0.1, epochs=2)
    model = ftrl([(label, np.array(at)) for label, at in examples], s)
    z, n, l1 = [0.0] * 50, [0.0] * 50, s.l1 * math.sqrt(60)

    def weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((s.beta + math.sqrt(n[i])) / s.alpha + s.l2)

    for label, at in examples * s.epochs:
        w = {i: weight(i) for i in at}
        g = 1 / (1 + math.exp(-model.offset - sum(w.values()))) - label
        for i in at:
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / s.alpha * w[i]
            n[i] += g * g
    expected = {i: weight(i) for i in range(50) if weight(i)}
    assert list(model.coordinates) == list(expected) and np.allclose(model.weights, list(expected.values()))
    assert 40 in expected and len(expected) < 31


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    rows = spark.createDataFrame([(1, "bad", 5.0), (1, "bad", 5.0), (None, None, None), (3, "", 1.0)],
                                 "doc_id long, text string, score double")
    for known in (labels, labels.limit(0)):
        out = score_toxicity(rows, fit_toxicity(rows, known)).collect()
        assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
    assert out[2].score < 0.5
    assert score_toxicity(rows.limit(0), fit_toxicity(rows.limit(0), labels)).count() == 0
