"""Cheaper, bounded-error versions of the word statistics and stripe similarity.

* Word totals from a threshold sample of lines: a line of count ``c`` is kept
  with probability ``min(1, c / tau)`` and weighted ``max(c, tau)``. Lines at
  or above ``tau`` are always kept, so no heavy word can be missed by chance,
  and the standard error of a word's estimate is at most ``sqrt(tau * total)``.
  ``tau`` is set from the corpus sum so every word above a chosen share of it
  is within the chosen relative error with ``z`` standard errors to spare; the
  sample size is then bounded by the corpus sum over ``tau``, whatever the
  corpus size.
* Neighbour counts with HyperLogLog sketches (exact coupon lists while small),
  merged map-side, so the distinct pairs are never shuffled.
* Similar stripe pairs by MinHash banding: only stripes agreeing on a whole
  band of minimum hashes meet, then each candidate is scored exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.similarity import jaccard
from weft.operators.cooccurrence import ngram_words


def sample_threshold(total: float, min_share: float, rel_error: float, z: float) -> float:
    """``tau`` such that ``z * sqrt(tau * T) <= rel_error * T`` for every ``T >= min_share * total``."""
    return total * min_share * (rel_error / z) ** 2


def sampled_word_totals(
    ngrams: DataFrame, min_share: float = 1e-4, rel_error: float = 0.05, z: float = 6.0, seed: int = 17
) -> DataFrame:
    """``(word, estimate)`` from a threshold sample of the lines (see module notes)."""
    total = ngrams.agg(F.sum("count")).first()[0] or 0
    tau = sample_threshold(float(total), min_share, rel_error, z)
    c = F.col("count").cast("double")
    kept = ngrams.where((c >= F.lit(tau)) | (F.rand(seed) * F.lit(tau) < c))
    weight = F.greatest(c, F.lit(tau))
    return (
        kept.select(F.explode(ngram_words()).alias("word"), weight.alias("w"))
        .groupBy("word")
        .agg(F.sum("w").alias("estimate"))
    )


def approx_neighbor_counts(ngrams: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(word, estimate)``: HyperLogLog estimate of each word's distinct neighbours;
    words with no neighbour get exactly 0.

    The sketch keeps exact coupons while a word has few neighbours and switches
    to ``2**lg_k`` registers (about ``1.04 / 2**(lg_k/2)`` relative error) for
    large ones. Sketches are built map-side and merged, so the pairs themselves
    are never shuffled.
    """
    lines = ngrams.select(F.array_distinct(ngram_words()).alias("ws"))
    pairs = lines.select(F.explode("ws").alias("word"), "ws").select(
        "word", F.explode(F.filter("ws", lambda x: x != F.col("word"))).alias("neighbor")
    )
    sketches = pairs.groupBy("word").agg(F.hll_sketch_estimate(F.hll_sketch_agg("neighbor", lg_k)).alias("n"))
    words = lines.select(F.explode("ws").alias("word")).distinct()
    return words.join(sketches, "word", "left").select("word", F.coalesce("n", F.lit(0)).cast("double").alias("estimate"))


def band_parameters(threshold: float, miss: float = 1e-6, rows: int = 4) -> int:
    """Bands of ``rows`` hashes needed so a pair at ``threshold`` Jaccard is missed
    with probability at most ``miss``."""
    p = threshold**rows
    return max(1, math.ceil(math.log(miss) / math.log(1 - p)))


def minhash_similar_pairs(
    stripes: DataFrame, threshold: float = 0.5, report_floor: float = 0.4, rows: int = 3, miss: float = 1e-6, seed: int = 11
) -> DataFrame:
    """``(term_a, term_b, jaccard_estimate)`` for stripe pairs found by MinHash banding.

    Signatures are computed inside each stripe's row (no shuffle); stripes meet
    only when a whole band of ``rows`` minimum hashes agrees. Pairs at or above
    ``threshold`` become candidates with probability at least ``1 - miss``;
    candidates are rescored exactly and kept from ``report_floor`` up, so the
    reported score carries no estimation error.
    """
    bands = band_parameters(threshold, miss, rows)
    nh = bands * rows
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(nh - 1)),
        lambda k: F.array_min(F.transform("neighbors", lambda w: F.xxhash64(F.lit(seed), k, w))),
    )
    signed = stripes.where(F.size("neighbors") > 0).select("term", sig.alias("sig"))
    # one expression per band (not a lambda over bands), so the signature column
    # is computed once per row instead of once per band
    band_keys = F.array(*[F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)) for b in range(bands)])
    buckets = signed.select("term", F.posexplode(band_keys).alias("band", "bucket"))
    left = buckets.select(F.col("term").alias("term_a"), "band", "bucket")
    right = buckets.select(F.col("term").alias("term_b"), "band", "bucket")
    cands = left.join(right, ["band", "bucket"]).where(F.col("term_a") < F.col("term_b")).select("term_a", "term_b").distinct()
    sa = stripes.select(F.col("term").alias("term_a"), F.col("neighbors").alias("na"))
    sb = stripes.select(F.col("term").alias("term_b"), F.col("neighbors").alias("nb"))
    scored = cands.join(sa, "term_a").join(sb, "term_b").select(
        "term_a",
        "term_b",
        jaccard(F.size(F.array_intersect("na", "nb")), F.size("na"), F.size("nb")).alias("jaccard_estimate"),
    )
    return scored.where(F.col("jaccard_estimate") >= F.lit(report_floor))
