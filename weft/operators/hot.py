"""Joins on keys of which a few may hold a large share of all rows.

A plain join sends all rows of a key to one task. Here the few keys that matter are
found first: at most ``SHARES`` keys can each hold more than one ``SHARES``-th of all
rows, so their list is small by construction and can be broadcast. Their rows are then
dealt over many tasks before the shuffle, and the other side's matching rows are copied
to each of those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import checkpointed

SHARES = 10_000
#: A key with fewer rows is no burden, however small the table.
LEAST_ROWS = 100_000


def hot_keys(rows: DataFrame, key: str, least_rows: int = LEAST_ROWS) -> DataFrame | None:
    """The keys with too many rows for one task, each with the number of ``parts`` to cut it into.

    None if the table is too small to have any. Reads ``rows`` twice, so they
    should be cheap to read.
    """
    total = rows.count()
    if total <= least_rows:
        return None
    most = max(least_rows, total // SHARES)
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > most)
    return checkpointed(counts.select(key, F.ceil(F.col("n") / most).cast("int").alias("parts")))


def spread_join(rows: DataFrame, table: DataFrame, key: str, hot: DataFrame | None, how: str = "inner") -> DataFrame:
    """``rows.join(table, key, how)`` with the rows of ``hot`` keys dealt over several tasks."""
    if hot is None:
        return rows.join(table, key, how)
    parts = F.broadcast(hot.withColumnRenamed("parts", "__parts"))

    def cut(df: DataFrame, part: Column) -> DataFrame:
        return df.join(parts, key, "left").withColumn("__part", part).drop("__parts")

    whole = F.coalesce("__parts", F.lit(1))
    left = cut(rows, F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), whole).cast("int"))
    right = cut(table, F.explode(F.sequence(F.lit(0), whole - 1)))
    return left.join(right, [key, "__part"], how).drop("__part")
