"""Labelled bins.  Values outside every bin get a null label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, closed on the left: [0,25) [25,35) [35,45) [45,55) [55,100).
AGE_BANDS = ((0, 25, "<25"), (25, 35, "25-34"), (35, 45, "35-44"), (45, 55, "45-54"), (55, 100, "55+"))

# Monthly training-hours buckets, closed on the right: (0,5] (5,10] (10,20] (20,40] (40,200].
TRAINING_BUCKETS = ((0, 5, "0-5h"), (5, 10, "6-10h"), (10, 20, "11-20h"), (20, 40, "21-40h"), (40, 200, "40h+"))

# Performance bands, closed on the left; the last band also holds 5.
PERFORMANCE_BANDS = ((1, 2, "low"), (2, 3, "below"), (3, 4, "meets"), (4, 4.5, "exceeds"), (4.5, 5, "outstanding"))

# Tenure bands in days, closed on the left; None means unbounded.
TENURE_BANDS = (
    (None, 0, "negative"), (0, 365, "<1y"), (365, 730, "1-2y"), (730, 1826, "2-5y"),
    (1826, 3652, "5-10y"), (3652, None, "10y+"),
)


def label_bins(col: Column, bins, closed: str = "left", include_last_edge: bool = False) -> Column:
    """CASE expression giving each value the label of its bin, or null.

    ``closed='left'`` makes bins ``[lo, hi)``, ``closed='right'`` makes them
    ``(lo, hi]``.  ``include_last_edge`` closes the last bin on both sides.
    """
    expr = None
    for i, (lo, hi, label) in enumerate(bins):
        last = i == len(bins) - 1
        conds = []
        if lo is not None:
            conds.append(col > lo if closed == "right" else col >= lo)
        if hi is not None:
            inclusive = closed == "right" or (last and include_last_edge)
            conds.append(col <= hi if inclusive else col < hi)
        cond = conds[0]
        for c in conds[1:]:
            cond = cond & c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
