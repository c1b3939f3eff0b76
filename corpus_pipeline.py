"""From raw documents to a training mix: toxic texts, near copies and leaked benchmark items go, secrets are masked.

Each stage is a function of (spark, docs, folder): it works on all documents that the stage
before it kept and returns them with the same columns; the last one returns the mix.
``run`` writes every stage's result below ``spark.checkpoint.dir`` and reads it back,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import decontamination, near_copies, secrets, source_mix, toxicity
from shiftwise.llm.frames import saved
from shiftwise.llm.queries import MIX_SHARE, MIX_WEIGHTS, held_out

TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier scores below 0.5; it learns from the labels that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_copies.simhash_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item; a phrase of under five words alone is no leak."""
    leaks = decontamination.contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.where(F.col("item_words") >= decontamination.MIN_MATCH).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts and count their characters anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes and how many of their words, repeats counted."""
    return source_mix.weighted_mix(docs, MIX_WEIGHTS, MIX_SHARE).where("taken > 0")


STAGES = [("toxicity", drop_toxic), ("near_copies", drop_near_copies), ("decontamination", drop_leaked), ("secrets", mask_secrets),
          ("mix", mix_sources)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
