import hashlib

from pyspark.sql import functions as F

from weft.llm.fingerprints import compare_with_edits, containment, document_fingerprints, fingerprint, sketches


def expected_edits(docs):
    docs = sorted(docs, reverse=True)
    out = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        k = len(text) // 3
        out[i] = (len(text), hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest())
    return out


def test_edits_follow_falling_ids(spark, small):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    rows = document_fingerprints(spark, small).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == expected_edits(docs) and len(rows) == len(docs)
    long = [r for r in rows if r.n_chars > 2000]
    assert sum(r.near_edited for r in long) > 0.6 * len(long)
    assert sum(r.near_next for r in long) < 0.1 * len(long)


def test_runs_and_odd_rows(spark):
    docs = [(i, "é" * (i % 7) + str(i)) for i in range(40)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, run string").repartition(5)
    for tasks in (1, 4, 50):
        found = {r.doc_id: (r.n_chars, r.edited_sha256) for r in compare_with_edits(table, tasks).collect()}
        assert found == expected_edits(docs)
    same = spark.createDataFrame([(i, "one text") for i in range(30)], "doc_id long, text string")
    assert {r.near_next for r in compare_with_edits(same, 9).collect()} == {1.0}
    halves = spark.createDataFrame([(i, "one text" if i < 15 else "another") for i in range(30)], "doc_id long, text string")
    # only where the halves meet, and from the last row to the first
    assert sorted(r.doc_id for r in compare_with_edits(halves, 9).collect() if r.near_next == 0) == [0, 15]
    odd = spark.createDataFrame([(1, None), (1, "abc"), (None, "abc"), (2, "")], "doc_id long, text string")
    assert compare_with_edits(odd, 3).count() == 4
    assert [r.near_next for r in compare_with_edits(odd.limit(1), 3).collect()] == [1.0]
    assert compare_with_edits(odd.limit(0), 3).count() == 0


def test_sketches_estimate_containment():
    import random

    draw = random.Random(4)
    whole = " ".join(str(draw.random()) for _ in range(5000))
    half, other = whole[: len(whole) // 10], " ".join(str(draw.random()) for _ in range(5000))
    a, b, c, joined = sketches([whole, half, other, whole + other])
    assert containment(a, b) > 0.98 and containment(a, c) < 0.02
    assert len((a | c) ^ joined) <= 2  # but for shingles across the seam
    assert sketches(["", None, "ab", "ab"])[:2] == [frozenset()] * 2
    assert containment(*sketches(["ab", "ab"])) == 1 and containment(*sketches(["ab", ""])) == 0


def test_short_texts_inside_a_long_one(spark):
    long = " ".join(str(i * i) for i in range(3000))
    for size in (150, 300):
        docs = [(2 * i + j, long if j else long[i * 97 : i * 97 + size]) for i in range(40) for j in range(2)]
        found = compare_with_edits(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()
        assert {r.near_next for r in found} == {1.0}
    other = [(i, "nothing of the kind" if i % 2 else long) for i in range(10)]
    assert {r.near_next for r in compare_with_edits(spark.createDataFrame(other, "doc_id long, text string"), 2).collect()} == {0.0}


def test_likeness_follows_from_the_written_fingerprints(spark, small):
    def read(fingerprint):
        return {fingerprint[i : i + 8] for i in range(0, len(fingerprint), 8)}

    rows = sorted(document_fingerprints(spark, small).collect(), key=lambda r: -r.doc_id)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        for other, near in ((row.edited_fingerprint, row.near_edited), (after.fingerprint, row.near_next)):
            a, b = read(row.fingerprint), read(other)
            assert near == (len(a & b) / min(len(a), len(b)) if a and b else float(a == b))


def test_equal_texts_have_equal_fingerprints(spark):
    texts = ["some text that repeats itself " * 40, "short", "", None]
    docs = spark.createDataFrame([(t,) for t in texts * 2 + ["filler " * 900]], "text string").repartition(4)
    found = docs.select("text", fingerprint(F.col("text")).alias("f")).groupBy("text").agg(F.countDistinct("f").alias("n")).collect()
    assert [r.n for r in found] == [1] * 5
