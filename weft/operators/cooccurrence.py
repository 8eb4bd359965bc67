"""Word statistics and co-occurrence stripes over weighted n-grams.

Input is the valid output of :func:`weft.sources.lines.scan_ngram_lines`:
``(ngram, count, ...)``. Words are the lowercased n-gram split on runs of
whitespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.similarity import set_metrics
from weft.functions.text import WHITESPACE_RUN, drop_empty
from weft.operators.pairs import DEFAULT_CHUNK_ROWS, shared_pairs
from weft.operators.ranking import global_rank, top_k
from weft.operators.sizing import bounded_broadcast
from weft.session import checkpointed


def ngram_words(ngram_col: str = "ngram"):
    """Lowercased words of an n-gram, in order, repeats kept."""
    return drop_empty(F.split(F.lower(F.col(ngram_col)), WHITESPACE_RUN, -1))


def word_totals(ngrams: DataFrame) -> DataFrame:
    """``(word, total)``: the line count summed over every occurrence of the word."""
    return (
        ngrams.select(F.explode(ngram_words()).alias("word"), F.col("count"))
        .groupBy("word")
        .agg(F.sum("count").cast("long").alias("total"))
    )


def word_frequencies(ngrams: DataFrame) -> DataFrame:
    """``(word, total, rank)``; rank 1 is the largest total, ties by word."""
    return global_rank(word_totals(ngrams), [F.desc("total"), F.asc("word")], "rank")


def neighbor_edges(ngrams: DataFrame) -> DataFrame:
    """Distinct ordered ``(word, neighbor)`` pairs of different words sharing a line.

    Each line yields at most ``k(k-1)`` pairs for its ``k`` distinct words; the
    distinct is aggregated map-side first, so a word on a third of all lines
    still reaches the shuffle only once per partition and neighbour.
    """
    lines = ngrams.select(F.array_distinct(ngram_words()).alias("ws"))
    return (
        lines.select(F.explode("ws").alias("word"), "ws")
        .select("word", F.explode("ws").alias("neighbor"))
        .where(F.col("word") != F.col("neighbor"))
        .distinct()
    )


def neighbor_totals(ngrams: DataFrame) -> DataFrame:
    """``(word, neighbors)``: distinct co-occurring words per word.

    Words whose lines hold only themselves get 0. The count is a two-level
    aggregation (distinct pairs, then a partial count per word) so a hot word
    never funnels its raw pairs into one task.
    """
    counts = neighbor_edges(ngrams).groupBy("word").agg(F.count(F.lit(1)).alias("neighbors"))
    words = ngrams.select(F.explode(ngram_words()).alias("word")).distinct()
    return words.join(counts, "word", "left").select("word", F.coalesce("neighbors", F.lit(0)).cast("long").alias("neighbors"))


def neighbor_counts(ngrams: DataFrame) -> DataFrame:
    """``(word, neighbors, rank)``: :func:`neighbor_totals` ranked from the most connected word."""
    return global_rank(neighbor_totals(ngrams), [F.desc("neighbors"), F.asc("word")], "rank")


def vocabulary_basis(ngrams: DataFrame, stopwords: DataFrame, n_total: int, n_basis: int) -> DataFrame:
    """``(word, count, rank, is_basis)`` for the ``n_total`` most frequent non-stopwords.

    The basis is the words ranked after ``n_total - n_basis``; when fewer than
    ``n_total`` words remain it may be empty. Only ``n_total`` rows are ever
    gathered, by a top-k.
    """
    totals = word_totals(ngrams).join(stopwords.select("word"), "word", "left_anti")
    vocab = top_k(totals, [F.desc("total"), F.asc("word")], n_total, "rank")
    return vocab.select(
        "word",
        F.col("total").alias("count"),
        F.col("rank").cast("int").alias("rank"),
        (F.col("rank") > F.lit(n_total - n_basis)).alias("is_basis"),
    )


def basis_stripes(ngrams: DataFrame, vocabulary: DataFrame, vocabulary_rows: int | None = None) -> DataFrame:
    """``(term, neighbors)``: for each vocabulary term, the sorted set of basis words
    (other than itself) that share a line with it; empty stripes are dropped.

    The vocabulary is a top-k of bounded size, so both membership tests are
    broadcast hash joins: every line's word pairs are filtered where they are
    read, and only distinct ``(term, basis word)`` pairs are shuffled.
    ``vocabulary_rows`` is the vocabulary's size bound (its ``n_total``); the
    vocabulary is counted when it is not given.
    """
    vocabulary_rows = vocabulary.count() if vocabulary_rows is None else vocabulary_rows
    terms = bounded_broadcast(vocabulary.select(F.col("word").alias("term")), rows=vocabulary_rows)
    basis = bounded_broadcast(vocabulary.where("is_basis").select(F.col("word").alias("neighbor")), rows=vocabulary_rows)
    lines = ngrams.select(F.array_distinct(ngram_words()).alias("ws"))
    edges = (
        lines.select(F.explode("ws").alias("term"), "ws")
        .join(terms, "term")
        .select("term", F.explode("ws").alias("neighbor"))
        .where(F.col("term") != F.col("neighbor"))
        .join(basis, "neighbor")
        .distinct()
    )
    return edges.groupBy("term").agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors"))


def stripe_pairs(stripes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(term_a, term_b, size_a, size_b, shared, cosine, jaccard, overlap, dice)`` for
    every pair of stripes sharing at least one word (``term_a < term_b``)."""
    postings = stripes.select(F.col("term").alias("item"), F.explode("neighbors").alias("feature"))
    sizes = stripes.select(F.col("term"), F.size("neighbors").cast("int").alias("size"))
    pairs = shared_pairs(postings, "item", "feature", chunk_rows, ("term_a", "term_b"))
    sa = sizes.select(F.col("term").alias("term_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("term").alias("term_b"), F.col("size").alias("size_b"))
    joined = pairs.join(sa, "term_a").join(sb, "term_b")
    return joined.select("term_a", "term_b", "size_a", "size_b", "shared", *set_metrics("shared", "size_a", "size_b"))


def term_similarity(stripes: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Stripe pairs with ``rank_cosine`` (cosine descending, ties by term_a, term_b)."""
    scored = stripe_pairs(stripes, chunk_rows)
    ranked = global_rank(scored, [F.desc("cosine"), F.asc("term_a"), F.asc("term_b")], "rank_cosine")
    return ranked.select(
        "term_a", "term_b", "shared", "cosine", "jaccard", "overlap", "dice", F.col("rank_cosine").cast("long")
    )


def neighbor_vectors(ngrams: DataFrame, vocabulary: DataFrame, vocabulary_rows: int) -> DataFrame:
    """``(term, neighbor, weight)``: summed counts of the lines that hold both a term and a basis word."""
    terms = bounded_broadcast(vocabulary.select(F.col("word").alias("term")), vocabulary_rows)
    basis = bounded_broadcast(vocabulary.where("is_basis").select(F.col("word").alias("neighbor")), vocabulary_rows)
    lines = ngrams.select(F.array_distinct(ngram_words()).alias("ws"), "count")
    met = lines.select(F.explode("ws").alias("term"), "ws", "count").join(terms, "term").select("term", F.explode("ws").alias("neighbor"), "count")
    weight = F.sum(F.col("count").cast("decimal(38,0)")).cast("double").alias("weight")
    return met.where("term <> neighbor").join(basis, "neighbor").groupBy("term", "neighbor").agg(weight).where("weight > 0")


def vector_cosine(vectors: DataFrame) -> DataFrame:
    """``(term_a, term_b, cosine)`` for every pair of terms with a common basis word."""
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    unit = vectors.join(vectors.groupBy("term").agg(norm.alias("norm")), "term").select("term", "neighbor", (F.col("weight") / F.col("norm")).alias("u"))
    unit = checkpointed(unit)
    a = unit.select(F.col("term").alias("term_a"), "neighbor", F.col("u").alias("ua"))
    b = unit.select(F.col("term").alias("term_b"), "neighbor", F.col("u").alias("ub"))
    pairs = a.join(b, "neighbor").where("term_a < term_b").groupBy("term_a", "term_b")
    return pairs.agg(F.least(F.lit(1.0), F.sum(F.col("ua") * F.col("ub"))).alias("cosine"))
