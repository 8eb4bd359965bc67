"""Bag-of-words features in long form: one row per (document, term).

The long table is the source of truth: a vocabulary has no size cap, and
sparse vectors for MLlib are built from it only where a model needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import tokens
from weft.operators.hot import hot_keys, spread_join
from weft.operators.ranking import global_rank


def token_rows(docs: DataFrame, text_col: str, mode: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, position, token)`` with positions counted from 0 in text order."""
    return docs.select(id_col, F.posexplode(tokens(text_col, mode)).alias("position", "token"))


def term_counts(docs: DataFrame, toks: Column, id_col: str = "doc_id", term: str = "term") -> DataFrame:
    """``(id, term, count)`` for an array-of-tokens expression."""
    return docs.select(id_col, F.explode(toks).alias(term)).groupBy(id_col, term).agg(F.count(F.lit(1)).alias("count"))


def fit_vocabulary(train_counts: DataFrame, term: str = "term") -> DataFrame:
    """``(term, term_index)``: distinct training terms numbered from 0 in code-point order."""
    terms = train_counts.select(term).distinct()
    return global_rank(terms, [F.asc(term)], "__r").select(term, (F.col("__r") - 1).cast("int").alias("term_index"))


def apply_vocabulary(counts: DataFrame, vocab: DataFrame, term: str = "term") -> DataFrame:
    """Keep only vocabulary terms and attach their index."""
    return counts.join(vocab, term)


def doc_frequencies(counts: DataFrame, id_col: str = "doc_id", term: str = "term") -> DataFrame:
    """``(term, doc_freq)``: the number of documents holding each term."""
    return counts.groupBy(term).agg(F.count(F.lit(1)).alias("doc_freq"))


def merged_terms(train_counts: DataFrame, value: str = "count", id_col: str = "doc_id") -> DataFrame:
    """``(term, column, size)``: the column of a linear model that each training term belongs to.

    Most word pairs of a corpus stand in one document only. Those of one document with the
    same value are alike to a model with an L2 penalty, which gives them equal weights, so
    they share a column, named after the first of them; ``size`` is their number.
    """
    found = train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("d"), F.min(value).alias("v"))
    alone = found.where("n = 1")
    shared = alone.groupBy("d", "v").agg(F.min("term").alias("column"), F.count(F.lit(1)).alias("size"))
    own = found.where("n > 1").select("term", F.col("term").alias("column"), F.lit(1).cast("long").alias("size"))
    return own.unionByName(alone.join(shared, ["d", "v"]).select("term", "column", "size"))


def merged_values(counts: DataFrame, columns: DataFrame, value: str = "count", id_col: str = "doc_id") -> DataFrame:
    """``(id, term, value)`` with ``term`` a column of :func:`merged_terms`.

    Values are divided by the root of the column's size: a column's weight is then that
    root times the weight of each of its terms, and loss and penalty are unchanged.
    """
    j = counts.join(columns, "term")
    return j.groupBy(id_col, F.col("column").alias("term")).agg(F.sum(F.col(value) / F.sqrt("size")).alias(value))


def tfidf(counts: DataFrame, train_counts: DataFrame, n_train: int, id_col: str = "doc_id", term: str = "term") -> DataFrame:
    """``(id, term, weight)``: count x (ln((1 + N) / (1 + df)) + 1), each document scaled to unit length.

    ``df`` comes from the training documents; terms unseen in training are dropped.
    """
    idf = doc_frequencies(train_counts, id_col, term).select(
        term, (F.log((F.lit(1.0) + F.lit(n_train)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)).alias("idf")
    )
    raw = spread_join(counts, idf, term, hot_keys(counts, term)).select(id_col, term, (F.col("count") * F.col("idf")).alias("raw"))
    norms = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norms, id_col).select(id_col, term, (F.col("raw") / F.col("norm")).alias("weight"))


def fixed_list_counts(docs: DataFrame, toks: Column, words: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, word, count)`` for every document and every ``word`` of a table, zeros included."""
    words = words.select("word").distinct()
    found = docs.select(id_col, F.explode(toks).alias("word")).join(words, "word").groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("count"))
    listed = words.agg(F.collect_list("word").alias("words")).scalar()
    every = docs.select(id_col, F.explode(listed).alias("word"))
    return every.join(found, [id_col, "word"], "left").select(id_col, "word", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
