import os

import pytest

import corpus_pipeline
from shiftwise.llm import queries

# Texts and credentials in this file are made up for the test.
SECRET = 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'
LEAK = "when three green rivers meet the old stone bridge sings quietly at dawn"


@pytest.fixture()
def folder(spark, tmp_path):
    words = lambda i, n: " ".join(f"w{(i * 37 + k * k) % 997}" for k in range(n))
    docs = [(i, words(i, 40 + i % 30), "en", f"s{i % 3}") for i in range(300)]
    docs += [(1000 + i, f"{words(i + 400, 30)} blarg zonk {words(i + 500, 9)}", "en", "s1") for i in range(60)]
    docs += [(2000, docs[5][1], "en", "s2"), (2001, f"{words(900, 30)}. {LEAK.upper()}, {words(901, 5)}", "en", None),
             (2002, f"{words(950, 30)} {SECRET}", None, "s1"), (2003, None, None, None), (2004, "", "en", "s0")]
    spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d[0], int(1000 <= d[0] < 2000)) for d in docs[:340]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        seen[name] = {r.doc_id: r for r in docs.collect()}
    ordinary = set(range(300)) | {2002}
    assert ordinary <= seen["toxicity"].keys() and not any(1000 <= i < 2000 for i in seen["toxicity"])
    assert ordinary <= seen["near_copies"].keys() and not {2000, 2004} & seen["near_copies"].keys()
    assert seen["near_copies"].keys() - seen["decontamination"].keys() == {2001}
    masked = seen["secrets"][2002]
    assert seen["secrets"].keys() == seen["decontamination"].keys()
    assert masked.text.endswith(" [secret]\"") and masked.n_chars == len(masked.text)
    mix = corpus_pipeline.run(spark, folder).collect()
    words = sum(len((r.text or "").split()) for r in seen["secrets"].values())
    assert abs(sum(r.taken for r in mix) - 1.5 * words) < 5


QUERIES = {"cut_repeated_passages": "documents", "mix_documents": "documents", "near_copy_groups": "documents",
           "toxicity_scores": "documents", "document_secrets": "documents", "document_personal_data": "documents", "judged_pages": "pages"}


def test_searches_over_odd_tables(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert {r["rank"] for r in queries.nearest_embeddings(spark, source).collect()} == set(range(1, 21))
    assert queries.benchmark_leaks(spark, source).where("coverage < 0.6 or coverage > 1").count() == 0
