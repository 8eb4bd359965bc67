"""Broadcast hints for sides whose size a parameter bounds, and tasks of bounded size.

Any other side is left to the planner, which broadcasts it when its measured size
allows, also at run time.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint, given that it has at most ``rows`` rows by construction."""
    return F.broadcast(df) if rows <= MOST_ROWS else df


def dealt_out(rows: DataFrame, task_rows: int) -> DataFrame:
    """``rows`` in parts of about ``task_rows``.

    A Parquet file is read by one task per row group, which may hold a million rows;
    costly work on them would leave most cores idle."""
    parts = ceil(rows.count() / task_rows)
    return rows.repartition(parts) if parts > 1 else rows
