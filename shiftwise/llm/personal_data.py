"""Personal data in texts: exact shapes, and further candidates that boosted trees accept.

Four shapes are always reported when they are well formed: email addresses,
IP addresses, payment cards and international phone numbers.  Besides, wide
patterns propose looser spans that may overlap (national phone numbers,
account numbers, spelled-out addresses), as do the parts of strict matches that ran
on into the next number.  Gradient-boosted trees learn from
the strict shapes, well formed or not, how the format and the words around a span tell
personal data from other text, and a threshold calibrated on held-out
candidates selects among the proposals; of overlapping ones the likeliest stays.

Everything runs on DataFrame functions: the text is read once, and the
candidates, a small part of it, are kept for fitting and scoring.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.frames import saved, text_key

KINDS = ("email", "ip", "card", "phone")
PROPOSED = "likely"
# Possessive repeats and the look-behinds keep the search linear on long runs; they change no match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Each is searched on its own, so that spans of different patterns may overlap.
PROPOSALS = (
    # three groups of digits, as in most national phone numbers
    r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{3,4}(?![0-9])",
    # all groups in a row, in pairs or longer, nine digits at least
    r"(?<![0-9+(.-])(?=(?:\(?[0-9]\)?[\x20./-]?){9})\(?[0-9]{2,8}\)?(?:[\x20./-][0-9]{2,8})++(?![0-9])",
    # a phone number without separators
    r"(?<![A-Za-z0-9+.,_-])[0-9]{9,12}(?![A-Za-z0-9_]|[.,][0-9])",
    # an international account number: country, check digits, groups of four
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]{1,253}(?![A-Za-z0-9.-])",
)
# Texts without a match of these, all cheap to look for, have none of the shape.
HINTS = {"email": "@", "phone": "+"}
CONTEXT = 32
CONTEXT_WORDS = r"(?i)(phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|address|reach)"
FEATURES = ["digits", "letters", "size", "separators", "groups", "variety", "checked", "named"]
PRECISION = 0.95
FOUND = "array<struct<kind: string, start: int, end: int, value: string, before: string, valid: boolean>>"


def located(text: str, pattern: str) -> str:
    """SQL for the matches of ``pattern`` in column ``text`` with their places in code points (end exclusive).

    Splitting at the pattern gives what lies between the matches, and the lengths add up to the places.
    """
    quoted = "r'" + pattern + "'"
    return f"""aggregate(
        zip_with(regexp_extract_all({text}, {quoted}, 0), split({text}, {quoted}, -1), (m, p) -> named_struct('m', m, 'p', p)),
        named_struct('at', 0, 'out', cast(array() AS array<struct<start: int, end: int, value: string>>)),
        (a, x) -> if(x.m IS NULL, a, named_struct('at', a.at + length(x.p) + length(x.m), 'out', concat(a.out, array(named_struct(
            'start', a.at + length(x.p), 'end', a.at + length(x.p) + length(x.m), 'value', x.m))))),
        a -> a.out)"""


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    """What each strict shape asks for beyond its pattern."""
    count = F.length(digits(value))
    if kind == "ip":
        part = lambda p: ((F.length(F.ltrim(p, F.lit("0"))) <= 3)
                          & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))
        return F.forall(F.split(value, r"\."), part)
    if kind == "card":
        return count.between(13, 19) & luhn(digits(value))
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def candidates(text: Column, name: str = "text") -> Column:
    """All spans that the patterns propose in column ``name``, with the text before each."""
    def described(kind: str):
        return lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
            F.substring(text, F.greatest(x["start"] + 1 - CONTEXT, F.lit(1)), F.least(x["start"], F.lit(CONTEXT))).alias("before"),
            F.coalesce(well_formed(kind, x["value"]) if kind != PROPOSED else F.lit(False), F.lit(False)).alias("valid"))

    parts = []
    for kind, pattern in [*PATTERNS.items(), *((PROPOSED, pattern) for pattern in PROPOSALS)]:
        found = F.expr(located(name, pattern))
        if kind in HINTS:
            found = F.when(F.contains(text, F.lit(HINTS[kind])), found)
        parts.append(F.transform(F.coalesce(found, F.array()), described(kind)))
    return F.concat(*parts).cast(FOUND)


def parts() -> Column:
    """Cards and phone numbers inside the matches in column ``found`` that are not well formed, as proposals.

    Such a match often holds two numbers in a row.  A part begins and ends with whole groups of
    digits; a phone number begins with its plus sign, and a card has three digits or more in a
    group, which keeps columns of small numbers out.
    """
    # every group of digits comes with the separators after it; a part is put together from at most 19 of them
    whole = F.expr(f"""flatten(transform(filter(found, x -> NOT x.valid AND x.kind IN ('card', 'phone')), x ->
        flatten(transform(array(if(x.kind = 'phone', {located("left(x.value, 64)", "[0-9]++[^0-9]*+")},
            {located("x.value", "[0-9]{3,}+[^0-9]*+")})), g ->
            flatten(transform(if(x.kind = 'phone', slice(g, 1, 1), g), (a, i) ->
                transform(filter(sequence(1, least(19, size(g) - i)), n -> g[i + n - 1].end - a.start BETWEEN 9 AND 40
                    AND (n = 1 OR forall(sequence(1, n - 1), k -> g[i + k].start = g[i + k - 1].end))), n -> named_struct(
                    'kind', x.kind, 'start', x.start + if(x.kind = 'phone', 0, a.start),
                    'value', concat(if(x.kind = 'phone', '+', ''),
                        regexp_replace(array_join(transform(sequence(i, i + n - 1), k -> g[k].value), ''), '[^0-9]+$', '')),
                    'before', right(concat(x.before, if(x.kind = 'phone', '',
                        substring(x.value, greatest(1, a.start + 1 - {CONTEXT}), least(a.start, {CONTEXT})))), {CONTEXT})))))))))""")
    good = F.filter(whole, lambda x: F.when(x["kind"] == "card", well_formed("card", x["value"])).otherwise(well_formed("phone", x["value"])))
    return F.transform(good, lambda x: F.struct(F.lit(PROPOSED).alias("kind"), x["start"].alias("start"),
                                                (x["start"] + F.length(x["value"])).alias("end"), x["value"].alias("value"), x["before"].alias("before"), F.lit(False).alias("valid"))).cast(FOUND)


def _features(spans: DataFrame) -> DataFrame:
    """Format and context of a span, as numbers; none of them tells its kind."""
    value, number = F.col("value"), digits(F.col("value"))
    columns = {"digits": F.length(number), "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")), "size": F.length(value),
               "separators": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")),
               "groups": F.size(F.split(value, "[^A-Za-z0-9]+")), "variety": F.size(F.array_distinct(F.split(number, ""))),
               "checked": F.length(number).between(13, 19) & luhn(number), "named": F.col("before").rlike(CONTEXT_WORDS)}
    return spans.withColumns({name: column.cast("double") for name, column in columns.items()})


def accepted(spans: DataFrame, *, precision: float = PRECISION) -> DataFrame:
    """The proposed spans that the trees take for personal data, each with its ``chance``.

    The trees are fitted on half of all strict candidates, chosen by a hash of
    their content; on the other half the lowest threshold that reaches
    ``precision`` is found.  Candidates with equal features count as one row with
    their number as its weight.  Without both valid and invalid examples, or
    without such a threshold, nothing is accepted.
    """
    proposed = spans.where(F.col("kind") == PROPOSED)
    turn = F.xxhash64("value", "before", "start")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = vectors.transform(saved(
        _features(spans.where(F.col("kind") != PROPOSED))
        .groupBy(*FEATURES, F.col("valid").cast("double").alias("label"), (F.pmod(turn, F.lit(2)) == 0).alias("fit"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(*FEATURES, "label", "fit"), "candidates"))
    labels = {r["label"] for r in known.where("fit").select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        return proposed.withColumn("chance", F.lit(0.0)).limit(0)
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(known.where("fit"))
    chance = vector_to_array("probability")[1]
    steps = (model.transform(known.where("not fit")).select(F.floor(chance * 20).alias("step"), "label", "weight")
             .groupBy("step").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("step")).collect())
    threshold, right, n = None, 0.0, 0
    for row, below in zip(steps, [*(r["step"] for r in steps[1:]), -1]):
        right, n = right + row["right"], n + row["n"]
        if row["step"] >= 10 and right >= precision * n:
            threshold = max(0.5, (below + 1) / 20)  # down to the next candidates that were seen
    if threshold is None:
        return proposed.withColumn("chance", F.lit(0.0)).limit(0)
    return model.transform(vectors.transform(_features(proposed))).where(chance >= threshold).select(*spans.columns, chance.alias("chance"))


def likeliest(spans: DataFrame) -> DataFrame:
    """For each (id, key) the spans ``more``, in order: of overlapping ones the likeliest, then the longest, then the first."""
    in_text = Window.partitionBy("id", "key").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)).cast("int")
    taken = """aggregate(array_sort(collect_set(struct(-chance AS chance, start - end AS size, start, end))),
        cast(array() AS array<struct<start: int, end: int>>),
        (kept, x) -> if(exists(kept, k -> k.start < x.end AND x.start < k.end), kept, concat(kept, array(struct(x.start AS start, x.end AS end)))))"""
    return (spans.withColumn("apart", apart).withColumn("cluster", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "key", "cluster").agg(F.expr(taken).alias("taken"))
            .groupBy("id", "key").agg(F.array_sort(F.flatten(F.collect_list("taken"))).alias("more")))


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                  precision: float = PRECISION) -> DataFrame:
    """Personal data of each document, one row per input row.

    Columns: the id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the strict
    spans, for comparing runs) and spans (``kind:start:end``, comma-joined by
    kind as listed, then start; code points, end exclusive; accepted proposals come last
    as ``likely``, without those that touch a strict span).  A null text is empty.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = saved(texts.select("id", text_key(F.col("text")).alias("key"), candidates(F.col("text")).alias("found")), "personal-data")
    strict = F.filter("found", lambda x: x["valid"] & (x["kind"] != PROPOSED))
    apart = lambda x: ~F.exists(strict, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    spans = F.filter(F.concat("found", parts()), lambda x: (x["kind"] != PROPOSED) | apart(x))
    loose = (found.select("id", "key", F.explode(spans).alias("x"))
             .select("id", "key", "x.*"))
    more = (likeliest(accepted(loose, precision=precision))
            .withColumnsRenamed({"id": "more_id", "key": "more_key"}))
    listed = lambda spans, kind: F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind) if kind else x["kind"], x["start"], x["end"]))
    count = lambda kind: F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.col("strict"), None)
    joined = found.withColumn("strict", strict).join(
        more, F.col("id").eqNullSafe(F.col("more_id")) & (F.col("key") == F.col("more_key")), "left")
    return joined.select(
        F.col("id").alias(id_column), *map(count, KINDS), F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", F.concat(base, F.coalesce(listed(F.col("more"), PROPOSED), F.array().cast("array<string>")))).alias("spans"))
