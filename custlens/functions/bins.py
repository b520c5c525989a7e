"""Bin numbers from cut points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cuts_below(value: Column, cuts) -> Column:
    """Number of cuts strictly below `value`: bins closed on the right.

    A value equal to a cut falls in the lower bin. Null values (and NaN, which
    callers treat as missing) give a null bin.
    """
    present = value.isNotNull() & ~F.isnan(value.cast("double"))
    total = F.lit(0)
    for cut in cuts:
        total = total + F.when(value > F.lit(float(cut)), 1).otherwise(0)
    return F.when(present, total.cast("int"))


def equal_width_cuts(lo: float, hi: float, bins: int) -> list[float]:
    """Inner cut points lo + i*(hi - lo)/bins for i = 1..bins-1."""
    return [lo + i * (hi - lo) / bins for i in range(1, bins)]
