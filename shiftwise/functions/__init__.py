"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from shiftwise.functions.bins import (
    AGE_BANDS,
    PERFORMANCE_BANDS,
    TENURE_BANDS,
    TRAINING_BUCKETS,
    label_bins,
)
from shiftwise.functions.dates import parse_day_first_date, parse_year_month
from shiftwise.functions.flags import truthy_flag
from shiftwise.functions.nulls import NULL_TOKENS, null_if_token
from shiftwise.functions.numeric import (
    exact_mean,
    exact_total,
    half_even,
    percentage,
)

__all__ = [
    "AGE_BANDS",
    "PERFORMANCE_BANDS",
    "TENURE_BANDS",
    "TRAINING_BUCKETS",
    "NULL_TOKENS",
    "exact_mean",
    "exact_total",
    "half_even",
    "label_bins",
    "null_if_token",
    "parse_day_first_date",
    "parse_year_month",
    "percentage",
    "truthy_flag",
]
