"""Order-independent aggregates and half-even rounding.

Averages are rounded right after they are computed, so a floating-point sum
whose value depends on the order rows arrive in could flip the last rounded
digit between runs or partitionings.  Sums are therefore taken as
DECIMAL(28,6), which is exact and associative, and only then turned into a
DOUBLE.  Inputs are measures with at most six decimals and magnitudes below
10^22.

Rounding is half to even on the DOUBLE scaled by a power of ten
(``rint(x * 10^d) / 10^d``), the rule NumPy and pandas apply.  Spark's
``round`` rounds half up, so it turns 0.125 into 0.13 where this gives 0.12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(28,6)"


def exact_sum(col: Column) -> Column:
    """DOUBLE sum of the non-null values, summed exactly; null when there are none."""
    return F.sum(col.cast(EXACT)).cast("double")


def exact_total(col: Column) -> Column:
    """DOUBLE sum of the non-null values, 0 when there are none."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def exact_mean(col: Column, digits: int | None = None) -> Column:
    """DOUBLE mean of the non-null values (null when none), optionally rounded half to even."""
    mean = F.try_divide(exact_total(col), F.count(col).cast("double"))
    return half_even(mean, digits) if digits is not None else mean


def half_even(col: Column, digits: int) -> Column:
    """Round a DOUBLE half to even at ``digits`` decimals: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percentage(numerator: Column, denominator: Column, digits: int | None = 2) -> Column:
    """numerator / denominator * 100, null when the denominator is 0 or null."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return half_even(value, digits) if digits is not None else value
