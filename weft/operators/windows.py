"""Co-occurrence within a fixed distance in running text, and the 0/1 matrix of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.pairs import shared_pairs
from weft.operators.ranking import top_k
from weft.operators.sizing import bounded_broadcast


def window_edges(texts: DataFrame, tokens_col: str, stopwords: DataFrame, reach: int = 2) -> DataFrame:
    """Distinct ``(term, neighbor)`` of non-stopword tokens at most ``reach``
    positions apart within one text. Positions are fixed before stopwords go, so
    removing them never brings distant words together."""
    t = F.col(tokens_col)
    n = F.size(t)
    pairs_by_offset = []
    for d in range(1, reach + 1):
        left = F.slice(t, 1, F.greatest(n - d, F.lit(0)))
        right = F.slice(t, d + 1, F.greatest(n - d, F.lit(0)))
        # each occurrence at p pairs with p + d, in both directions
        pairs_by_offset.append(F.zip_with(left, right, lambda a, b: F.struct(a.alias("term"), b.alias("neighbor"))))
        pairs_by_offset.append(F.zip_with(right, left, lambda a, b: F.struct(a.alias("term"), b.alias("neighbor"))))
    pairs = texts.select(F.explode(F.concat(*pairs_by_offset)).alias("p")).select("p.term", "p.neighbor")
    stop = stopwords.select("word")
    kept = (
        pairs.where(F.col("term") != F.col("neighbor"))
        .join(stop.withColumnRenamed("word", "term"), "term", "left_anti")
        .join(stop.withColumnRenamed("word", "neighbor"), "neighbor", "left_anti")
    )
    return kept.distinct()


def window_stripes(texts: DataFrame, tokens_col: str, stopwords: DataFrame, reach: int = 2) -> DataFrame:
    """``(term, neighbors)`` for every non-stopword token value, neighbours sorted
    (empty when none)."""
    stop = stopwords.select("word")
    terms = (
        texts.select(F.explode(tokens_col).alias("term")).join(stop.withColumnRenamed("word", "term"), "term", "left_anti").distinct()
    )
    edges = window_edges(texts, tokens_col, stopwords, reach)
    lists = edges.groupBy("term").agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))
    return terms.join(lists, "term", "left").select(
        "term", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def top_terms(texts: DataFrame, tokens_col: str, stopwords: DataFrame, n: int) -> DataFrame:
    """``(term, occurrences, rank)`` for the ``n`` most frequent non-stopword tokens."""
    stop = stopwords.select("word")
    counts = (
        texts.select(F.explode(tokens_col).alias("term"))
        .join(stop.withColumnRenamed("word", "term"), "term", "left_anti")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return top_k(counts, [F.desc("occurrences"), F.asc("term")], n, "rank")


def cooccurrence_matrix(texts: DataFrame, tokens_col: str, stopwords: DataFrame, n: int = 100, reach: int = 2) -> DataFrame:
    """``(term, neighbor, value)`` over ``V x V`` for the ``n`` most frequent terms:
    1 when the two occur within ``reach`` positions, else 0.

    ``V`` has at most ``n`` rows, so the grid is at most ``n*n`` rows; it is
    built by exploding each term's rank range rather than a Cartesian join.
    """
    vocab = top_terms(texts, tokens_col, stopwords, n).select("term", "rank")
    vb = bounded_broadcast(vocab, rows=n)
    grid = vb.select("term", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("__r")).join(
        vb.select(F.col("term").alias("neighbor"), F.col("rank").alias("__r")), "__r"
    )
    edges = (
        window_edges(texts, tokens_col, stopwords, reach)
        .join(vb.select("term"), "term", "left_semi")
        .join(vb.select(F.col("term").alias("neighbor")), "neighbor", "left_semi")
        .withColumn("value", F.lit(1))
    )
    return grid.join(edges, ["term", "neighbor"], "left").select(
        "term", "neighbor", F.coalesce("value", F.lit(0)).cast("int").alias("value")
    )


def all_pairs_cosine(matrix: DataFrame, n: int) -> DataFrame:
    """Cosine of every pair of rows of a 0/1 matrix ``(term, neighbor, value)``
    whose terms number at most ``n``; 0 for pairs sharing nothing."""
    ones = matrix.where(F.col("value") == 1).select(F.col("term").alias("item"), F.col("neighbor").alias("feature"))
    sizes = matrix.groupBy("term").agg(F.sum("value").alias("size"))
    terms = bounded_broadcast(sizes.select("term", F.row_number().over(Window.orderBy("term")).alias("__i")), rows=n)
    grid = terms.select(F.col("term").alias("term_a"), F.explode(F.filter(F.sequence(F.col("__i"), F.lit(n)), lambda x: x > F.col("__i"))).alias("__i")).join(
        terms.select(F.col("term").alias("term_b"), "__i"), "__i"
    )
    shared = shared_pairs(ones, "item", "feature", names=("term_a", "term_b"))
    sa = sizes.select(F.col("term").alias("term_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("term").alias("term_b"), F.col("size").alias("size_b"))
    j = grid.join(shared, ["term_a", "term_b"], "left").join(sa, "term_a").join(sb, "term_b")
    cos = F.when(
        (F.col("shared").isNotNull()) & (F.col("size_a") > 0) & (F.col("size_b") > 0),
        F.col("shared").cast("double") / F.sqrt(F.col("size_a").cast("double") * F.col("size_b").cast("double")),
    ).otherwise(F.lit(0.0))
    return j.select("term_a", "term_b", cos.alias("cosine"))
