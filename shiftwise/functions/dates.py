"""Lenient date parsing for day-first dates and ``yyyy-M`` months.

Bad values become null instead of failing the job: the raw extracts hold
impossible dates (``31/02/2023``), ISO dates where day-first text is
expected, and free text.  A regular expression fixes the accepted shape
first, then ``try_to_date`` rejects impossible calendar dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
YEAR_MONTH_PATTERN = r"^[0-9]{4}-[0-9]{1,2}$"


def parse_day_first_date(col: Column) -> Column:
    """``d/M/yyyy`` text (one or two digit day and month) as a DATE, else null."""
    return F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def parse_year_month(col: Column) -> Column:
    """``yyyy-M`` text (month 1 to 12, one or two digits) as the first day of that month, else null."""
    return F.when(col.rlike(YEAR_MONTH_PATTERN), F.try_to_date(col, "yyyy-M"))


def month_index(col: Column) -> Column:
    """Months since year 0 for a first-of-month DATE: consecutive months differ by one."""
    return F.year(col) * 12 + F.month(col) - 1
