"""Global ranks and top-k without funnelling a table through one task.

``Window.orderBy`` with no partition key moves every row into a single task. A
rank over a whole table is computed here the way a distributed ``zipWithIndex``
works: range-partition and sort on the order, number rows inside each
partition, then add the row count of all earlier partitions, which is a tiny
table of one row per partition that is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpointed

_PART = "__rank_part"
_MID = "__rank_mid"


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) so the result is
    deterministic. The range shuffle sorts the data once; the per-partition
    offsets are one row per partition. The tagged rows are checkpointed, so
    this runs a job when called.
    """
    order = list(order)
    # The ids and the per-partition counts must come from one and the same
    # execution: the tagged rows are written once to the shared checkpoint
    # folder, which also survives the loss of an executor.
    tagged = checkpointed(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_MID), 33))
    )
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rank_n"), F.min(_MID).alias("__rank_base"))
    # one row per partition: a window over it is cheap
    offsets = sizes.select(
        _PART,
        "__rank_base",
        (F.sum("__rank_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__rank_off"),
    ).fillna(0, subset=["__rank_off"])
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__rank_off") + F.col(_MID) - F.col("__rank_base") + 1).cast("int"))
        .drop(_PART, _MID, "__rank_base", "__rank_off")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``, optionally numbered 1..k in ``name``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    order = list(order)
    head = df.orderBy(*order).limit(k)
    if name is None:
        return head
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
