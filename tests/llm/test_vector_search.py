import numpy as np
from pyspark.sql import functions as F

from weft.llm import vector_search
from weft.llm.vector_search import accumulated_scores, nearest_vectors, top_k, whole_weights


def brute_force(queries, candidates, k):
    found = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in candidates if i != q and len(a) == len(b))
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(found)


def test_accumulation_is_the_inner_product():
    random = np.random.default_rng(1)
    a, b = random.integers(-3, 4, (7, 20)), random.integers(-3, 4, (30, 20))
    assert (accumulated_scores(a, b) == a @ b.T).all()


def test_blocks_ties_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 9)
    random = np.random.default_rng(2)
    rows = [(i, random.integers(-1, 2, 3).tolist()) for i in range(40)] + [(50, [1, 2]), (51, [1, 0]), (7, [1, 1, 1]), (8, [0, 0, 0])]
    vectors = spark.createDataFrame([(i, w, 0) for i, w in rows], "vec_id long, weights array<int>, score int")
    queries = [r for r in dict(reversed(rows)).items() if r[0] % 5 == 0]
    asked = spark.createDataFrame(queries, "vec_id long, weights array<int>")
    assert sorted(map(tuple, top_k(asked, vectors, 4).collect())) == brute_force(queries, rows, 4)
    assert top_k(asked, vectors.limit(0), 4).count() == 0


def test_query(spark, small):
    rows = [(r.vec_id, [int(np.floor(256 * float(x))) for x in r.embedding]) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected = brute_force([r for r in rows if r[0] % 50 == 0], rows, 5)
    assert sorted(map(tuple, nearest_vectors(spark, small).collect())) == expected


def test_unusable_vectors(spark):
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([-0.001, 0.5],)], "v array<float>")
    assert [r[0] for r in odd.select(whole_weights(F.col("v"), 256)).collect()] == [None, None, None, None, [-1, 128]]
