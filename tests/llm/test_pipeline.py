import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_take_effect(spark, small):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    # invented address
    rows = [(1, long), (2, long + " "), (3, "write to a.b@c.de today"), (4, None), (5, "12 34")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, small)
        assert after.columns == docs.columns
        docs = after
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3], [1, 3], [1, 3]]
    assert {r.doc_id: r.text for r in docs.collect()}[3] == "write to <EMAIL> today"
    assert {r.doc_id for r in STAGES[-1][1](spark, docs, small).collect()} == {1, 3}


def test_whole_run(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
