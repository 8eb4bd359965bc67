"""Binning expressions: 0/1 thresholds and ordinal interval bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Interval = tuple[float | None, float | None, int]

# Ordinal bins for previous-leg delays in minutes: [low, high) -> class. Values
# in the gap [44, 45) match no interval and, like nulls, get the fallback -1.
PREVIOUS_DELAY_BINS: tuple[Interval, ...] = (
    (None, 0, 0),
    (0, 15, 1),
    (15, 30, 2),
    (30, 44, 3),
    (45, None, 4),
)


def threshold_flag(c: Column | str, threshold: float = 15) -> Column:
    """1 when the value is strictly above ``threshold``, else 0 (null gives 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def interval_bin(c: Column | str, intervals: Sequence[Interval] = PREVIOUS_DELAY_BINS, fallback: int = -1) -> Column:
    """The class of the first ``[low, high)`` interval holding the value (open ends
    as ``None``); ``fallback`` for nulls and values in no interval."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for low, high, cls in intervals:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (col >= F.lit(low))
        if high is not None:
            cond = cond & (col < F.lit(high))
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return expr.otherwise(F.lit(fallback))
