"""Employee-months for readers who must not learn whose they are."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ["age_band", "department", "job_level", "employment_type"]
RELEASED = ["year_month", *PROFILE, "performance_rating", "training_hours", "absenteeism_days", "employee_satisfaction",
            "engagement_index", "productivity_index"]


def anonymised_release(fact: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """Rows of the clean fact with ``person`` in place of the id, without employees whose profile fewer than ``k`` share.

    ``person`` is a digest of the id and a secret, by default a random one that is never stored, so that two releases
    can't be linked.  Rows are dealt and sorted by it: in the order of the fact they would give away the order of the ids.
    """
    shared = (fact.select("employee_id", *PROFILE).distinct().groupBy(*[F.col(c).alias(f"__{c}") for c in PROFILE])
              .agg(F.count("employee_id").alias("__people")).where(F.col("__people") >= k))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in PROFILE]
    person = F.sha2(F.concat(F.lit(secret or secrets.token_hex(32)), F.lit("|"), F.col("employee_id")), 256)
    return (fact.join(shared, same, "left_semi").select(person.alias("person"), *RELEASED)
            .repartition("person").sortWithinPartitions("person", "year_month"))
