"""Exact top-k search by inner product, accumulated one dimension at a time.

Vectors are treated like documents whose terms are their dimensions. A dimension's
postings list the candidates that have a weight in it. For each dimension the
weights of the queries are scattered over its postings into dense score arrays,
from which the k best are selected and merged over all blocks of candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import read_table, ship_package

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def accumulated_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries and candidates, term at a time over integer weights."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(queries.shape[1]):
        asking, postings = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        weights = candidates[postings, term]
        if len(postings) == len(candidates):
            for q in asking:
                scores[q] += queries[q, term] * weights
        else:
            for q in asking:
                scores[q, postings] += queries[q, term] * weights
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id, in that order."""
    places = np.arange(len(scores))
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= floor)
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables have ``vec_id`` and ``weights``, an array of integers. Blocks of
    queries meet blocks of candidates, and each meeting returns k rows per query
    at most. A candidate with the query's own vec_id is left out; all k or, if
    there are fewer, all others are returned as query_id, rank (from 1), vec_id
    and score. Vectors of another length than the query's have no score with it.
    Rows that repeat a vec_id are candidates of their own, while repeated
    queries count once.
    """
    queries = queries.select("vec_id", "weights").dropDuplicates(["vec_id"])
    candidates = candidates.select("vec_id", "weights")
    across = queries.count() // QUERY_BLOCK + 1
    down = candidates.count() // CANDIDATE_BLOCK + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks)))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        found = [(0, 0, 0)][:0]
        for length, group in asked.groupby(asked["weights"].map(len)):
            same = offered[offered["weights"].map(len) == length]
            if len(same):
                ids = same["vec_id"].to_numpy()
                scores = accumulated_scores(np.stack(group["weights"]).astype(np.int64), np.stack(same["weights"]).astype(np.int64))
                for query, row in zip(group["vec_id"], scores):
                    others = np.flatnonzero(ids != query)
                    found += [(query, ids[others[i]], row[others[i]]) for i in best(row[others], ids[others], k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    met = (
        dealt(queries, "across", across, "down", down)
        .groupBy("across", "down")
        .cogroup(dealt(candidates, "down", down, "across", across).groupBy("across", "down"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_weights(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    ship_package(spark)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whole_weights(F.col("embedding"), 256).alias("weights"))
    vectors = vectors.where("vec_id is not null and weights is not null")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
