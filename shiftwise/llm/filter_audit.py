"""How quality filters interact: what each removes in every order of applying them.

Every document is reduced to a mask, one bit per filter that it fails, and the masks are counted per
part of the corpus.  A recursive query then extends filter prefixes by one unused filter at a time for
each possible mask, carrying the bits applied so far.  It works on the masks alone, so its size depends
on the number of filters, never on the corpus.
"""

from __future__ import annotations

from functools import reduce
from math import factorial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MEASURES = ("kept", "removed", "redundant", "unique_fails")

PREFIXES = """
WITH RECURSIVE prefixes AS (
  SELECT '' AS prefix, 0 AS step, 0 AS applied, mask, 0 AS bit, 0 AS before FROM {masks}
  UNION ALL
  SELECT /*+ BROADCAST(f) */ concat(prefix, f.letter), step + 1, applied | f.bit, mask, f.bit, applied
  FROM prefixes JOIN {filters} f ON applied & f.bit = 0)
SELECT prefix, step, mask,
       mask & applied = 0 AS kept,
       mask & bit <> 0 AND mask & before = 0 AS removed,
       mask & bit <> 0 AND mask & before <> 0 AS redundant,
       mask = bit AS unique_fails
FROM prefixes WHERE step > 0"""


def filter_prefixes(spark: SparkSession, letters: str) -> DataFrame:
    """What a document of each mask meets at the last step of every ordered choice of filters."""
    # Every level of the recursion adds up the partitions of those before it, so the few rows stay in one.
    one = spark.range(1 << len(letters), numPartitions=1)
    masks = one.select(F.col("id").cast("int").alias("mask"))
    filters = one.where(F.col("id") < len(letters)).select(
        F.substring(F.lit(letters), F.col("id").cast("int") + 1, 1).alias("letter"), F.expr("shiftleft(1, cast(id AS int))").alias("bit"))
    return spark.sql(PREFIXES, masks=masks, filters=filters)


def filter_interactions(docs: DataFrame, part: str, failures: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """Metrics of every step of every order of the filters, per value of ``part``.

    ``failures`` maps one letter per filter to the condition on which a document fails it (null: it
    passes); up to six filters are practical.  ``losses`` names conditions whose removed documents are counted as well.
    One row per part, order and step: documents kept after the step, removed by it, failing its filter but
    removed earlier, failing its filter only, the losses, and ``shapley``, what the filter removes summed over all
    orders.  An empty table gives no rows; null parts form a part of their own.
    """
    letters = "".join(failures)
    mask = reduce(add, [F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(failures.values())])
    cells = docs.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("docs"), *[F.count_if(c).alias(name) for name, c in losses.items()])
    steps = filter_prefixes(docs.sparkSession, letters)  # a few thousand rows
    met = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step").agg(
        *[F.sum(F.when(F.col(m), F.col("docs")).otherwise(0)).alias(m) for m in MEASURES],
        *[F.sum(F.when(F.col("removed"), F.col(name)).otherwise(0)).alias(name) for name in losses])
    # A prefix begins as many orders as the filters left over can be arranged in.
    begun = F.element_at(F.array(*[F.lit(factorial(len(letters) - k)) for k in range(1, len(letters) + 1)]), F.col("step"))
    met = met.withColumn("shapley", F.sum(F.col("removed") * begun).over(Window.partitionBy("part", F.right("prefix", F.lit(1)))))
    orders = (steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
              .select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
              .select("filter_order", F.expr("substr(filter_order, 1, step)").alias("prefix")))
    return met.join(F.broadcast(orders), "prefix").select("part", "filter_order", "step", *MEASURES, *losses, "shapley")


def repeats_earlier_text(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``repeated``: whether a row with a smaller id has exactly the same text (null counts as empty).

    Rows are matched to the first of their text by text and id together, so copies of one text spread
    over many tasks.  Rows without an id are never repeated.
    """
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    rows = docs.withColumn("__digest", digest)
    first = rows.groupBy("__digest").agg(F.min(id_column).alias(id_column)).withColumn("__first", F.lit(True))
    return (rows.join(first, ["__digest", id_column], "left")
            .withColumn("repeated", F.col("__first").isNull() & F.col(id_column).isNotNull()).drop("__first", "__digest"))


def text_failures() -> dict[str, Column]:
    """Too short, too repetitive, too many capitals, symbols of markup or code, repeats: conditions on ``text_counts``."""
    return {"A": F.col("words") < 200, "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
            "C": 100 * F.col("capitals") > 2 * F.col("chars"), "D": F.col("symbols"), "E": F.col("repeated")}


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the counts that ``text_failures`` judges, over whole texts (null counts as empty)."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return (docs.withColumn("__words", words)
            .withColumns({"words": F.size("__words"), "distinct_words": F.size(F.array_distinct("__words")),
                          "capitals": F.regexp_count(whole, F.lit("[A-Z]")), "chars": F.length(whole),
                          "symbols": whole.rlike("[#$%&*|]")}).drop("__words"))
