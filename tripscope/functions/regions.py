"""The region grouping key of the streaming job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648


def normalize_region(region: Column) -> Column:
    """Map a raw region id to the key trips are grouped by.

    Null becomes -1. Any other id becomes its absolute value clamped to 1..100,
    so bad ids are still counted in a real region: 0 and -1 give 1, -7 gives 7,
    101 and -999 give 100. The smallest 32-bit integer has no positive
    counterpart; its absolute value wraps to itself and clamps to 1.
    """
    return (
        F.when(region.isNull(), F.lit(-1))
        .when(region == F.lit(INT_MIN), F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.least(F.lit(100), F.abs(region))))
        .cast("int")
    )
