import itertools
import math


def _brute_top(sets, k, measure):
    scored = []
    for (a, wa), (b, wb) in itertools.combinations(sorted(sets.items()), 2):
        i = len(wa & wb)
        if not i or not wa or not wb:
            continue
        s = i / (len(wa) + len(wb) - i) if measure == "jaccard" else i / math.sqrt(len(wa) * len(wb))
        scored.append((-s, a, b))
    return [(a, b, round(-s, 12)) for s, a, b in sorted(scored)[:k]]


def test_window_stripes_sentence(spark):
    from pyspark.sql import Row

    from weft.functions.text import word_tokens
    from weft.operators import windows

    text = "It was the best of times, it was the worst of times, it was the age of wisdom, it was the age of foolishness"
    df = spark.createDataFrame([Row(text=text)]).select(word_tokens("text").alias("toks"))
    stop = spark.createDataFrame([Row(word=w) for w in ["it", "the", "was", "of"]])
    got = {r.term: r.neighbors for r in windows.window_stripes(df, "toks", stop).collect()}
    assert got["age"] == ["foolishness", "wisdom"]
    assert got["times"] == ["best", "worst"]
    assert got["best"] == ["times"]
