import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from weft.llm.language_model import (
    DISCOUNT,
    LanguageModel,
    Shard,
    _Scorer,
    _shard,
    _shard_slices,
    document_scores,
    score_held_out,
    seat,
    token_keys,
)


def test_base_counts_and_held_out_text(spark, medium):
    tokens = {}
    for r in spark.read.parquet(f"{medium}/documents.parquet").collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        tokens[r.doc_id] = [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = counts.total(), len(counts)
    rows = document_scores(spark, medium).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one(spark, tmp_path):
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(words[i * j % 12] for j in range(1, 9)) for i in range(30)]
    model = LanguageModel.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path), 3)
    # "w1" goes on with any known word or an unknown one, or ends
    tries = ["w1 " + w for w in [*words, "unknown"]]
    found = [r.score for r in model.score(spark.createDataFrame(list(enumerate(tries)), "doc_id long, text string")).orderBy("doc_id").collect()]
    first = _log_probability(model, "w1", 0)
    ends = [_log_probability(model, w, 1) for w in [*words, "unknown"]]
    after = [10 ** (score - first - end) for score, end in zip(found, ends)]
    assert math.isclose(sum(after) + 10 ** _log_probability(model, "w1", 1), 1, rel_tol=1e-9)


def _log_probability(model, text, place):
    """log10 of the probability of one token of a text, from the model's shards."""
    key = token_keys(pa.array([text]))[0][place : place + 1]
    shards = {r.shard: r for r in model.shards.toPandas().itertuples()}
    ((number, _),) = _shard_slices(key, model.n_shards)
    shard = _shard(shards[number]) if number in shards else Shard(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return _Scorer(shard, model.totals, model.tokens).log_probabilities(key)[0]


def _all_seatings(n, appeal):
    """Probability of 1, 2, ... tables for n customers, summed over every way to seat them one by one."""
    ways = {(1,): 1.0}
    for _ in range(n - 1):
        after = Counter()
        for sizes, weight in ways.items():
            after[tuple(sorted((*sizes, 1)))] += weight * appeal
            for i, size in enumerate(sizes):
                after[tuple(sorted((*sizes[:i], size + 1, *sizes[i + 1 :])))] += weight * (size - DISCOUNT)
        ways = after
    total = sum(ways.values())
    return [sum(w for sizes, w in ways.items() if len(sizes) == t) / total for t in range(1, n + 1)]


def test_seating_follows_the_restaurant_process():
    groups, random = 200_000, np.random.default_rng(1)
    for n, appeal in ((2, 1.5), (3, 0.2), (9, 4.0)):
        drawn = np.bincount(seat(np.full(groups, n), np.full(groups, appeal), random), minlength=n + 1)[1:] / groups
        assert np.abs(drawn - _all_seatings(n, appeal)).max() < 0.01
    assert seat(np.array([1, 1]), np.array([0.1, 9.0]), random).tolist() == [1, 1]
    assert seat(np.zeros(0, np.int64), np.zeros(0), random).tolist() == []


def test_mean_number_of_tables():
    """Against exact means, computed from generalised Stirling numbers; the last three groups are above the exact limit."""
    random = np.random.default_rng(2)
    cases = [(10, 1, 2.548), (100, 10, 13.903), (1000, 1, 2.256), (1000, 10, 13.562), (2048, 10, 13.535), (2048, 640, 794.81), (2048, 2560, 1815.13)]
    for n, appeal, mean in cases:
        assert math.isclose(seat(np.full(20_000, n), np.full(20_000, float(appeal)), random).mean(), mean, rel_tol=0.01)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a b", 0), (3, "a", 0), (None, "c", 0), (4, "x" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = {r.doc_id: r for r in score_held_out(docs, F.col("doc_id") == 4).collect()}
    assert {i: (r.n_tokens, r.n_known) for i, r in found.items()} == {1: (1, 1), 2: (1, 1), 3: (5, 5), 4: (2, 1)}
    assert found[1].train_tokens == 9
    assert score_held_out(docs.limit(0), F.lit(False)).count() == 0
