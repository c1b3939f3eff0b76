"""Text flags read by truthiness.

The source systems export flags as ``True``/``False``, ``1``/``0``,
``yes``/``No`` and nulls.  The reporting layer has always read them the way
a Python ``bool()`` reads a mixed column: only a false value (the word
``false`` in any case, or a number equal to 0) is false.  Everything else,
missing values and words such as ``No`` included, counts as true.  Spark's
own boolean cast would read ``No`` as false, so it is not used here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truthy_flag(col: Column) -> Column:
    """BOOLEAN: false exactly for 'false' (any case) or a number equal to 0; true otherwise, null included."""
    is_false = (F.lower(col) == F.lit("false")) | (col.try_cast("double") == F.lit(0.0))
    return ~F.coalesce(is_false, F.lit(False))
