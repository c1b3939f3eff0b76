"""The operators over a folder of corpus tables, with production settings: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import (decontamination, filter_audit, main_text, near_copies, nearest, personal_data, repeated_passages, secrets,
                           source_mix, toxicity, vector_codes)

MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
# Host, path and verdict of the URL rules.
URL_RULES = [("org", "", "allow"), ("example.org", "es/", "block"), ("example.org", "en/1", "block"), ("com", "fr/", "allow"),
             ("com", "de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What to cut from each document so that no passage of 200 bytes stands twice in the corpus."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents")).drop("spans")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, sources weighted 5, 2, 1 in turn."""
    mix = source_mix.weighted_mix(_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mix.select(*[c for c in mix.columns if c != "source"], "source")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return near_copies.simhash_groups(_table(spark, folder, "documents"))


def held_out() -> Column:
    """A fifth of the documents, by their ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of the labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~held_out()))
    return (toxicity.score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    spans = secrets.secret_spans(_table(spark, folder, "documents"))
    return spans.select(*[c for c in spans.columns if c != "n_guess"], "n_guess")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in each document."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, whole or in reordered pieces."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how many good and toxic documents they cost."""
    marks = (_table(spark, folder, "labels").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = filter_audit.repeats_earlier_text(filter_audit.text_counts(docs)).drop("text").join(marks, "doc_id", "left")
    return filter_audit.filter_interactions(counted, "source", filter_audit.text_failures(),
                                            {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each vector and of all vectors of its label."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each page, without what the site puts around it."""
    return main_text.main_text(_table(spark, folder, "pages"))
