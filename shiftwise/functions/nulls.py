"""Null tokens found in the HR exports.

Spreadsheet exports write missing values as text.  Every text column is
cleaned with the same list so that ``NA`` or ``None`` never survive as a
value (and never become a group of their own).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values read as "missing": the empty string and the spellings used
# by spreadsheet and CSV tools.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def is_null_token(col: Column) -> Column:
    """True when the text is null or one of ``NULL_TOKENS`` (exact match)."""
    return col.isNull() | col.isin(*NULL_TOKENS)


def null_if_token(col: Column) -> Column:
    """The text unchanged, or null when it is a null token."""
    return F.when(~col.isin(*NULL_TOKENS), col)
