"""Exact Jaccard join of word n-gram sets with prefixes that adapt to their cost.

Put the shingles of all sets in one order. Two sets that share at least ``need``
shingles share at least m of the first ``size - need + m`` of each. So a longer prefix
asks for more shared shingles, and tells more.

A first pass takes long prefixes in an arbitrary order, which needs no counts of whole
sets, and drops all documents that share too few of theirs with any other. Most have
no similar document and end here. The rest put their whole sets in order of rarity
and meet where the shortest prefixes (m = 1) share a shingle.

Documents brought together are compared in groups. There each one's prefix grows with
the number of candidates that its shingles promise, and a pair must share as many more
of them (the smaller m of the two) before it is compared on the full sets. Documents
with equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.near_duplicates import connected_components
from weft.llm.words import mixed, parts, shingle_sets
from weft.operators.sizing import bounded_broadcast
from weft.session import fresh_dir, read_table, ship_package

#: A prefix grows by at most one shingle in so many of its set.
GROWTH = 16
#: Shingles of a group from which on it is split over several tasks.
TASK_SHINGLES = 2_000_000
#: Members of a group of several tasks that all of its tasks see.
PIVOTS = 64


def needed(size, percent: int):
    """The fewest shingles that a set of this size shares with a linked one."""
    return -(-percent * size // 100)


def _digests(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mixed(values), starts).view(np.int64)


def _described(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, set size, a 128-bit digest of the set (null if empty) and its longest prefix."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            values, owner = shingle_sets(batch.column("text"), shingle)
            sizes = np.bincount(owner, minlength=len(batch)).astype(np.int64)
            full = np.flatnonzero(sizes)
            starts = np.cumsum(sizes) - sizes
            digests = np.zeros((2, len(batch)), np.int64)
            if len(full):
                digests[0, full] = _digests(values, starts[full])
                digests[1, full] = _digests(~values, starts[full])
            longest = np.where(sizes > 0, sizes - needed(sizes, percent) + 1 + sizes // GROWTH, 0)
            first = np.arange(len(values)) - starts[owner] < longest[owner]
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(digests[0], mask=empty),
                    pa.array(digests[1], mask=empty),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(longest)).astype(np.int32)), pa.array(values[first].view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "d0", "d1", "prefix"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, d0 long, d1 long, prefix array<long>")


def _with_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``members`` (with doc_id) and their texts; only these texts travel if the list is of a size to broadcast."""
    return docs.where("text is not null").join(bounded_broadcast(members, members.count()), "doc_id")


def _whole_sets(members: DataFrame, shingle: int) -> DataFrame:
    """id, size and all shingles of each member; of rows with the same doc_id those that hold the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            values, owner = shingle_sets(batch.column("text"), shingle)
            sizes = np.bincount(owner, minlength=len(batch)).astype(np.int64)
            full = np.flatnonzero(sizes)
            own = np.zeros(len(batch), np.int64)
            if len(full):
                own[full] = _digests(values, (np.cumsum(sizes) - sizes)[full])
            right = (own == batch.column("id").to_numpy()) & (sizes > 0)
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes[right])).astype(np.int32)), pa.array(values[right[owner]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(right)), pa.array(sizes[right]), tokens], names=["id", "size", "tokens"])

    return members.select("id", "text").mapInArrow(describe, "id long, size long, tokens array<long>")


def _meetings(sets: DataFrame, docs: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) that join all sets which may be similar, through shingles they share."""
    spark = sets.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # whoever shares too little of the longest prefix has no partner; no partner's own is shorter than so much
    held = sets.select("id", F.explode("prefix").alias("token"))
    shared = held.join(stored(held.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token"), "shared"), "token")
    size = F.col("size")
    need = F.ceil(size * percent / 100)
    found = shared.groupBy("id").agg(F.count("*").alias("matches")).join(sets.select("id", "doc_id", "size"), "id")
    left = stored(found.where(F.col("matches") >= 1 + F.floor(need / GROWTH)).select("id", "doc_id"), "left")

    # the others meet in the usual prefixes of their whole sets, rarest shingles first
    whole = stored(_whole_sets(_with_texts(left, docs), shingle), "whole").select("id", "size", F.explode("tokens").alias("token"))
    rare = stored(whole.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"), "rare")
    ordered = whole.join(rare, "token").groupBy("id", "size").agg(F.sort_array(F.collect_set(F.struct("sets", "token"))).alias("shared"))
    places = (size - need + 1 - (size - F.size("shared"))).cast("int")
    kept = ordered.withColumn("places", places).where("places > 0").select("id", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("s"))
    kept = stored(kept.select("id", "s.token"), "kept")
    # written first, so that the join can split a shingle that most sets hold
    leads = stored(kept.groupBy("token").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last").select("token", "lead"), "leads")
    return kept.join(leads, "token").where("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b"))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions from each start to its stop, one range after the other."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def linked_sets(values: np.ndarray, owner: np.ndarray, n: int, percent: int) -> np.ndarray:
    """For each of ``n`` sets the first set that links lead to, itself if there are none.

    ``values`` are the elements and ``owner`` the set of each. A set that is
    reached needs no more comparing with others that are, so a large group of
    copies takes about one comparison each.
    """
    sizes = np.bincount(owner, minlength=n)
    _, token, sets = np.unique(values, return_inverse=True, return_counts=True)
    rarest = np.argsort(sets, kind="stable")
    number = np.empty(len(sets), np.int64)
    number[rarest] = np.arange(len(sets))
    token, sets = number[token], sets[rarest]
    order = np.lexsort((token, owner))
    token, owner = token[order], owner[order]
    begins = np.append(0, np.cumsum(sizes))

    base = sizes - needed(sizes, percent) + 1
    full = np.flatnonzero(sizes)
    cost = np.ones(n, np.int64)
    cost[full] = sets[token[begins[full] + base[full] - 1]]
    # a common last shingle promises many candidates: ask for more shared ones
    level = 1 + np.minimum(sizes // GROWTH, np.log2(cost).astype(np.int64))
    ends = begins[:-1] + np.where(sizes > 0, base + level - 1, 0)

    first = np.full(n, -1)
    first[sizes == 0] = np.flatnonzero(sizes == 0)
    held = np.zeros(len(sets), bool)

    def index() -> tuple[np.ndarray, np.ndarray, int]:
        left = np.flatnonzero(first < 0)
        at = _ranges(begins[left], ends[left])
        at = at[sets[token[at]] > 1]
        at = at[np.argsort(token[at], kind="stable")]
        return owner[at], np.searchsorted(token[at], np.arange(len(sets) + 1)), len(left)

    holders, places, indexed = index()
    remaining = indexed
    for i in range(n):
        if first[i] >= 0:
            continue
        first[i], remaining = i, remaining - 1
        reached = [i]
        while reached and remaining:
            if remaining < indexed // 2:
                holders, places, indexed = index()
            x = reached.pop()
            prefix = token[begins[x] : ends[x]]
            met = holders[_ranges(places[prefix], places[prefix + 1])]
            met = met[first[met] < 0]
            if not len(met):
                continue
            met, matches = np.unique(met, return_counts=True)
            met = met[matches >= np.minimum(level[x], level[met])]
            if not len(met):
                continue
            mine = token[begins[x] : begins[x + 1]]
            held[mine] = True
            common = np.add.reduceat(held[token[_ranges(begins[met], begins[met + 1])]], np.cumsum(sizes[met]) - sizes[met], dtype=np.int64)
            held[mine] = False
            near = met[100 * common >= percent * (sizes[x] + sizes[met] - common)]
            first[near] = i
            remaining -= len(near)
            reached.extend(near.tolist())
    return first


def _links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets that share a task."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, owner = shingle_sets(pa.array(rows["text"], pa.string()), shingle)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
        own = np.zeros(len(rows), np.int64)
        if len(starts):
            own[owner[starts]] = _digests(values, starts)
        # a repeated doc_id brings other texts along, and a repeated row the same one
        ids = rows["id"].to_numpy()
        right = np.flatnonzero(ids == own)
        right = right[np.unique(ids[right], return_index=True)[1]]
        place = np.full(len(rows), -1)
        place[right] = np.arange(len(right))
        held = place[owner] >= 0
        first = linked_sets(values[held], place[owner[held]], len(right), percent)
        joined = np.flatnonzero(first != np.arange(len(right)))
        return pd.DataFrame({"a": ids[right[joined]], "b": ids[right[first[joined]]]})

    return members.groupBy("task", "block", "guest").applyInPandas(compare, "a long, b long")


def _number(count) -> F.Column:
    """0 to count - 1."""
    return F.sequence(F.lit(0).cast("long"), count - 1)


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """The group of similar documents that each document belongs to, without misses.

    Takes ``doc_id`` (long) and ``text`` of ``docs`` and ignores other columns.
    Documents are linked when their sets of distinct word shingles share at
    least ``percent`` % of their union, and groups are closed over links.
    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id of the group.

    A null or empty text has no shingles and stands alone. Rows without a
    doc_id join a group only through an equal set, and otherwise have a null
    component_id. Rows that repeat a doc_id each get a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "similar")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _described(docs, shingle, percent).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    # a set is known by half of its digest
    sets = described.where("d0 is not null").groupBy(F.col("d0").alias("id"), "d1")
    sets.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    grouped = connected_components(_meetings(sets, docs, shingle, percent, folder), f"{folder}/met")

    sized = grouped.join(sets.select("id", "doc_id", "size"), "id")
    sized.write.parquet(f"{folder}/sized")
    sized = spark.read.parquet(f"{folder}/sized")
    totals = sized.groupBy("component").agg(F.sum("size").alias("total"), F.count("*").alias("count"))
    # small groups are dealt out at random, so tasks are made small enough for a few too many
    tasks = 4 * (sized.agg(F.sum("size")).first()[0] or 0) // task_shingles + 1
    placed = sized.join(totals, "component").withColumn("blocks", F.ceil(F.col("total") / task_shingles)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    whole = placed.where("blocks = 1").select("id", "doc_id", F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task"), F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("guest"))
    # a group too large for a task is split; the pivots tie its parts together
    split = placed.where("blocks > 1")
    pivot = F.pmod(F.xxhash64("id", F.lit("pivot")), F.greatest(F.lit(1), F.floor(F.col("count") / PIVOTS))) == 0
    seen = split.withColumn("block", F.explode(F.when(pivot, _number(F.col("blocks"))).otherwise(F.array("block"))))
    members = whole.union(seen.select("id", "doc_id", F.col("component").alias("task"), "block", F.lit(0).cast("long")))
    _links(_with_texts(members, docs), shingle, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = connected_components(links, f"{folder}/linked")

    if not split.isEmpty():
        # whoever is not yet in a split group's largest part meets all of the group
        parted = split.join(groups.withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
        part_sizes = parted.groupBy("component", "part").agg(F.sum("size").alias("part_size"))
        largest = part_sizes.groupBy("component").agg(F.max_by("part", F.struct("part_size", "part")).alias("largest"), (F.sum("part_size") - F.max("part_size")).alias("outside"))
        parted = parted.join(largest.where("outside > 0"), "component").withColumn("guests", F.ceil(F.col("outside") / task_shingles))
        everyone = parted.withColumn("guest", F.explode(_number(F.col("guests"))))
        outside = parted.where("part <> largest").withColumn("guest", F.pmod(F.xxhash64("id", F.lit("guest")), "guests")).withColumn("block", F.explode(_number(F.col("blocks"))))
        columns = ["id", "doc_id", F.col("component").alias("task"), "block", "guest"]
        members = everyone.select(columns).union(outside.select(columns)).distinct()
        more = _links(_with_texts(members, docs), shingle, percent)
        groups = connected_components(links.union(more), f"{folder}/relinked")

    found = sets.select("id", "d1", "doc_id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.join(smallest, "component").select(F.col("id").alias("d0"), "d1", "component_id")
    alone = F.coalesce("component_id", F.when(F.col("d0").isNull(), F.col("doc_id")))
    return described.drop("prefix").join(named, ["d0", "d1"], "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def document_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar documents on four-word shingles at a similarity of 0.85."""
    return similar_groups(read_table(spark, data_dir, "documents"), shingle=4, percent=85)
