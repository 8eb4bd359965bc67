"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's signature holds 40 minima of 16 bits over its word shingles. Two
documents whose shingle sets have the Jaccard similarity J differ in 40 (1 - J)
places on average. Signatures are cut into eight chunks of five values. If two
of them differ in at most 15 places, some chunk differs in at most one, so
looking up each chunk with every one of its values left out finds all such
pairs. At J = 0.85, 15 places are enough for more than 99.9 % of pairs.

Documents that meet in a lookup are linked as candidates only if their whole
signatures differ in at most 15 places. Linked candidates form clusters, and
within a cluster the full sets decide which documents belong together. Documents
with equal sets are one node from the start, so a text copied a million times
costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.words import mixed, parts, shingle_sets
from weft.session import fresh_dir, read_table, ship_package

CHUNKS, CHUNK = 8, 5
_FACTORS = mixed(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)
#: Places in which the signatures of two candidates may differ.
DIFFERENT = 15
#: Documents, and shingles in all, of a cluster that make one block; two blocks are compared at a time.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
#: Signatures under one lookup key that make one block, and rows of small keys that share a task.
KEY_BLOCK, KEY_ROWS = 4096, 1 << 16
#: Columns of the document-by-shingle matrix that are filled at once.
_COLUMNS = 4096


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of 16-bit minima for each set; ``starts`` holds where each set begins."""
    minima = [np.minimum.reduceat(values * f, starts) for f in _FACTORS]
    return mixed(np.stack(minima, axis=1)) >> np.uint64(48)


def lookup_keys(signature: np.ndarray) -> np.ndarray:
    """For each signature the 40 keys of its chunks, each with one value left out."""
    keys = []
    for c in range(CHUNKS):
        chunk = signature[:, c * CHUNK : (c + 1) * CHUNK]
        for gone in range(CHUNK):
            key = np.zeros(len(chunk), np.uint64)
            for i in range(CHUNK):
                if i != gone:
                    key = (key << np.uint64(16)) | chunk[:, i]
            keys.append(mixed(key ^ mixed(np.array([c * CHUNK + gone + 1], np.uint64))))
    return np.stack(keys, axis=1).view(np.int64)


def _described(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, set size, a 128-bit digest of the set (null if empty), lookup keys and a byte of each minimum."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            values, owner = shingle_sets(batch.column("text"), shingle)
            sizes = np.bincount(owner, minlength=len(batch)).astype(np.int64)
            full = np.flatnonzero(sizes)
            starts = np.searchsorted(owner, full)
            digests, keys = np.zeros((2, len(batch)), np.int64), np.zeros((0, CHUNKS * CHUNK), np.int64)
            short = np.zeros(0, np.uint8)
            if len(full):
                digests[0, full] = np.add.reduceat(mixed(values), starts).view(np.int64)
                digests[1, full] = np.add.reduceat(mixed(~values), starts).view(np.int64)
                signature = signatures(values, starts)
                keys, short = lookup_keys(signature), signature.astype(np.uint8)
            ends = np.append(0, np.cumsum((sizes > 0) * (CHUNKS * CHUNK))).astype(np.int32)
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(digests[0], mask=empty),
                    pa.array(digests[1], mask=empty),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(short.tobytes())]),
                ],
                names=["doc_id", "n_shingles", "d0", "d1", "keys", "signature"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, d0 long, d1 long, keys array<long>, signature binary")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns a, b), without driver-side work.

    Each round points all neighbours of an id at the smallest of them, first the
    larger ones, then the smaller ones, until every id points at the smallest id
    it can reach. Rounds are written below ``folder``.
    """
    spark = links.sparkSession

    def pointed(pairs: DataFrame, larger: bool) -> DataFrame:
        swapped = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
        sides = pairs.union(swapped) if larger else pairs
        low = sides.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        met = sides.join(low, "a")
        if larger:
            return met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return met.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low")).distinct()

    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, n = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{n}")
        pairs = spark.read.parquet(f"{folder}/{n}")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if state == seen:
            break
        seen, n = state, n + 1
        pairs = pointed(pointed(pairs, larger=True), larger=False)
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())


def _dealt(rows: DataFrame, group: str, tasks: int) -> DataFrame:
    """Adds the task and pair of blocks (``low``, ``high``) in which a row meets others of its group.

    A group of several ``blocks`` has a task for every two of them; groups of one
    block share ``tasks`` tasks. Rows are dealt to blocks by ``id``.
    """
    single, none = F.col("blocks") == 1, F.lit(0).cast("long")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.when(single, F.array(none)).otherwise(F.sequence(none, F.col("blocks") - 1)))
    )
    return (
        rows.where(single | (F.col("own") != F.col("other")))
        .withColumn("task", F.when(single, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(-1 - F.col(group)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("own", "other", "blocks")
    )


def _reached(signature: np.ndarray) -> np.ndarray:
    """For each signature the first one it reaches through pairs that differ in few places."""
    first, left = np.arange(len(signature)), np.arange(len(signature))
    while len(left):
        root, edge, left = left[0], [left[0]], left[1:]
        while edge and len(left):
            near = (signature[left] != signature[edge.pop()]).sum(axis=1) <= DIFFERENT
            first[left[near]] = root
            edge.extend(left[near])
            left = left[~near]
    return first


def _candidate_links(nodes: DataFrame, rows: int) -> DataFrame:
    """Links (a, b) that join all ``nodes`` whose signatures share a key and differ in few places.

    Not every such pair is listed, but every one is connected. ``nodes`` has about
    ``rows`` rows of id, signature and key.
    """

    def link(met: pd.DataFrame) -> pd.DataFrame:
        met = met.sort_values(["key", "id"])
        ids, keys = met["id"].to_numpy(), met["key"].to_numpy()
        signature = np.frombuffer(b"".join(met["signature"]), np.uint8).reshape(len(met), -1)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(starts, sizes)
        near = (signature != signature[first]).sum(axis=1) <= DIFFERENT
        # most keys are settled by their first signature
        open_keys = np.flatnonzero((np.add.reduceat(near, starts, dtype=np.int64) < sizes) & (sizes > 2))
        first = np.where(near, first, np.arange(len(ids)))
        for start, size in zip(starts[open_keys], sizes[open_keys]):
            first[start : start + size] = start + _reached(signature[start : start + size])
        return pd.DataFrame({"a": ids, "b": ids[first]}).query("a != b").drop_duplicates()

    shared = nodes.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = nodes.join(shared.select("key", F.ceil(F.col("size") / KEY_BLOCK).alias("blocks")), "key")
    return _dealt(met, "key", rows // KEY_ROWS + 1).groupBy("task", "low", "high").applyInPandas(link, "a long, b long")


def _linked(values: np.ndarray, owner: np.ndarray, n: int, percent: int) -> np.ndarray:
    """For each of ``n`` sets the first set it is joined to through links."""
    sizes = np.bincount(owner, minlength=n)
    _, column, shared = np.unique(values, return_inverse=True, return_counts=True)
    both = shared[column] > 1
    owner, column = owner[both], np.unique(column[both], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for left in range(0, column[-1] + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [left, left + _COLUMNS])
        has = np.zeros((n, _COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - left] = 1
        common += has @ has.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            reached = np.zeros(n, bool)
            reached[i] = True
            edge = reached
            while edge.any():
                edge = near[edge].any(axis=0) & ~reached
                reached |= edge
            first[reached] = i
    return first


def _sets(texts: pd.Series, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of many texts, made from a few megabytes of text at a time."""
    values, owners, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for part in parts(pa.table({"text": pa.array(texts, pa.string())}).to_batches(), "text"):
        found, owner = shingle_sets(part.column("text"), shingle)
        values.append(found)
        owners.append(owner + before)
        before += len(part)
    return np.concatenate(values), np.concatenate(owners)


def _confirmed(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on full sets, among documents that share a task and cluster."""

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows, found = rows.sort_values(["component", "id"]), []
        values, owner = _sets(rows["text"], shingle)
        if not len(values):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        digests = np.add.reduceat(mixed(values), np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))).view(np.int64)
        own = np.zeros(len(rows), np.int64)
        own[np.unique(owner)] = digests
        # a repeated doc_id can bring another text along
        kept = (rows["id"].to_numpy() == own) & ~rows.duplicated(["component", "id"]).to_numpy()
        if not kept.all():
            rows = rows[kept]
            values, owner = _sets(rows["text"], shingle)
        ids, component = rows["id"].to_numpy(), rows["component"].to_numpy()
        starts = np.append(np.flatnonzero(np.append(True, component[1:] != component[:-1])), len(ids))
        for start, stop in zip(starts[:-1], starts[1:]):
            a, b = np.searchsorted(owner, [start, stop])
            first = _linked(values[a:b], owner[a:b] - start, stop - start, percent)
            other = np.flatnonzero(first != np.arange(stop - start))
            found.append(np.stack([ids[start + other], ids[start + first[other]]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return members.groupBy("task", "low", "high").applyInPandas(confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` (long) and ``text`` of ``docs`` and ignores other columns.
    Documents are linked when their sets of distinct word shingles share at
    least ``percent`` % of their union, and groups are closed over links.
    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (whether the row is that document).

    A null or empty text has no shingles and stands alone. Rows without a
    doc_id join a group only through an equal set, and otherwise have a null
    component_id and are kept. Rows that repeat a doc_id each get a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _described(docs, shingle).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")

    # a node of the graph is a distinct set, known by half of its digest
    sets = described.where("d0 is not null").groupBy("d0", "d1").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes = described.join(sets, ["d0", "d1", "doc_id"]).select(F.col("d0").alias("id"), "signature", F.explode("keys").alias("key"))
    clusters = connected_components(_candidate_links(nodes, sets.count() * CHUNKS * CHUNK), f"{folder}/met")

    clusters = clusters.join(sets.select(F.col("d0").alias("id"), "doc_id", "size"), "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    sizes = clusters.groupBy("component").agg(blocks.alias("blocks"))
    total = clusters.agg(F.count("*"), F.sum("size")).first()
    placed = _dealt(clusters.join(sizes, "component"), "component", max(total[0] // BLOCK, (total[1] or 0) // BLOCK_SHINGLES) + 1)
    members = placed.drop("size").join(docs.where("text is not null"), "doc_id").drop("doc_id")
    groups = connected_components(_confirmed(members, shingle, percent), f"{folder}/linked")

    found = sets.drop("size").join(groups.withColumnRenamed("id", "d0"), "d0", "left").withColumn("component", F.coalesce("component", "d0"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.join(smallest, "component").select("d0", "d1", "component_id")
    alone = F.coalesce("component_id", F.when(F.col("d0").isNull(), F.col("doc_id")))
    return (
        described.drop("keys", "signature")
        .join(named, ["d0", "d1"], "left")
        .withColumn("component_id", alone)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, percent=85)
