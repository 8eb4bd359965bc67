import re
from collections import Counter

import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from weft.plans import topics

QUOTE = re.compile(r"(writes in|writes:|wrote:|says:|said:|^In article|^Quoted from|^\||^>)")


def clean_by_hand(text):
    """Straight Python statement of the three cleaning steps."""
    _, blank, after = text.partition("\n\n")
    body = after if blank else ""
    lines = body.strip().split("\n")
    cut = 0
    for i in range(len(lines) - 1, -1, -1):
        if lines[i].strip().strip("-") == "":
            cut = i
            break
    nosig = "\n".join(lines[:cut]) if cut > 0 else body
    return "\n".join(line for line in nosig.split("\n") if not QUOTE.search(line))


def posts(spark, d):
    from weft.session import read_table

    return {r.doc_id: r.text for r in read_table(spark, d, "posts").select("doc_id", "text").collect()}


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_clean_text_equals_hand_cleaning(spark, request, scale):
    d = request.getfixturevalue(scale)
    raw = posts(spark, d)
    got = {r.doc_id: r.clean_text for r in topics.labelled_corpus(spark, d).collect()}
    assert got == {k: clean_by_hand(v) for k, v in raw.items()}


def test_labelled_corpus_matches_sql(spark, medium):
    assert_same_rows(rows_of(topics.labelled_corpus(spark, medium)), duck(topics.LABELLED_CORPUS_SQL, medium))


def test_clean_text_cases(spark):
    from weft.sources.posts import clean_text

    # made-up posts for the test
    cases = [
        "Subject: x\n\nhello\n> quoted\nbody line\nbob writes: hi\n\n-- \nsig line",
        "no blank line at all",
        "H: 1\n\n\n   \n",
        "H: 1\n\nfirst\n----\nsecond\nthird",
        "H: 1\n\n--\nonly dashes first",
    ]
    df = spark.createDataFrame([(c,) for c in cases], "text string")
    got = [r[0] for r in df.select(clean_text("text")).collect()]
    assert got == [clean_by_hand(c) for c in cases]


def test_tokenize_modes(spark, medium):
    clean = {r.doc_id: r.clean_text for r in topics.labelled_corpus(spark, medium).collect()}
    got = {}
    for r in topics.tokenize(spark, medium).collect():
        got.setdefault((r.doc_id, r.mode), []).append((r.position, r.token))
    word = re.compile(r"[^\W]+")
    for doc, text in clean.items():
        low = text.lower()
        expect = {
            "space": [t for t in text.split(" ") if t],
            "whitespace": low.split(),
            "word": word.findall(low),
            "vectorizer": [t for t in word.findall(low) if len(t) >= 2],
        }
        for mode, toks in expect.items():
            assert [t for _, t in sorted(got.get((doc, mode), []))] == toks, (doc, mode)


def test_normalize_text(spark, medium):
    from pyspark.sql import Row

    from weft.functions.text import normalize_words

    # a superscript two is a number but not a decimal digit; the Arabic-Indic three is a decimal digit
    df = spark.createDataFrame([Row(t="Hello_World 2024!"), Row(t=""), Row(t="!!! ,,"), Row(t="x\u00b2 \u0663")])
    assert [r[0] for r in df.select(normalize_words("t")).collect()] == [" hell worl nnnn", "", "", " x\u00b2 n"]
    clean = {r.doc_id: r.clean_text for r in topics.labelled_corpus(spark, medium).collect()}

    def by_hand(s):
        s = s.lower()
        s = re.sub(r"\d", "n", s)
        s = re.sub(r"\W", " ", s)
        s = s.replace("_", " ")
        return "".join(" " + w[:4] for w in s.split())

    got = {r.doc_id: r.normalized for r in topics.normalize_text(spark, medium).collect()}
    assert got == {k: by_hand(v) for k, v in clean.items()}


def test_char_ngrams(spark, medium):
    clean = {r.doc_id: r.clean_text for r in topics.labelled_corpus(spark, medium).collect()}
    got = Counter()
    for r in topics.char_ngrams(spark, medium).collect():
        got[(r.doc_id, r.gram)] = r["count"]
    exp = Counter()
    for doc, text in clean.items():
        s = re.sub(r"\s\s+", " ", text.lower())
        for n in (2, 3):
            for i in range(len(s) - n + 1):
                exp[(doc, s[i : i + n])] += 1
    assert got == exp


CASES = [
    ("first_posts", topics.FIRST_POSTS_SQL),
    ("count_vectorize", topics.COUNT_VECTORIZE_SQL),
    ("min_df_vocabulary", topics.MIN_DF_VOCABULARY_SQL),
    ("matrix_stats", topics.MATRIX_STATS_SQL),
    ("tfidf", topics.TFIDF_SQL),
    ("oov_rate", topics.OOV_RATE_SQL),
    ("word_bigrams", topics.WORD_BIGRAMS_SQL),
    ("stopword_filter", topics.STOPWORD_FILTER_SQL),
    ("fixed_vocabulary_counts", topics.FIXED_VOCABULARY_COUNTS_SQL),
    ("naive_bayes", topics.NAIVE_BAYES_SQL),
    ("confusion_counts", topics.CONFUSION_COUNTS_SQL),
    ("weighted_f1", topics.WEIGHTED_F1_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_topic_query_matches_sql(spark, medium, name, sql):
    assert_same_rows(rows_of(getattr(topics, name)(spark, medium)), duck(sql, medium))


def test_knn_matches_sql(spark, medium):
    assert_same_rows(rows_of(topics.knn_classify(spark, medium)), duck(topics.KNN_CLASSIFY_SQL, medium))


def test_model_agreement_matches_sql(spark, medium):
    assert_same_rows(rows_of(topics.model_agreement(spark, medium)), duck(topics.MODEL_AGREEMENT_SQL, medium))


def _newton_fit(X, y, C, iters=50):
    """Plain Newton's method on 0.5|w|^2 + C sum log(1 + exp(-y w.x))."""
    import numpy as np

    w = np.zeros(X.shape[1])
    for _ in range(iters):
        m = y * (X @ w)
        s = 1.0 / (1.0 + np.exp(m))
        g = w - C * X.T @ (y * s)
        H = np.eye(len(w)) + C * (X.T * (s * (1 - s))) @ X
        w -= np.linalg.solve(H, g)
    return w
