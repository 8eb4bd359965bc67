"""Topic classification of labelled posts: cleaning, tokens, count and TF-IDF
features, naive Bayes, nearest neighbours and their evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions import text as tx
from weft.operators import classify, evaluate
from weft.operators import textfeatures as tf
from weft.operators.hot import hot_keys, spread_join
from weft.session import checkpointed, read_table, stored
from weft.sources.posts import labelled_corpus as clean_posts
from weft.sources.posts import stopword_list

ALPHAS = (0.0001, 0.001, 0.01, 0.1, 1.0, 2.0, 10.0)
KS = (1, 2, 3, 4, 5, 6, 7)
FIRST_POSTS = 5


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts, cleaned."""
    return clean_posts(read_table(spark, data_dir, "posts"))


def dealt_corpus(posts: DataFrame) -> DataFrame:
    """Cleaned posts, dealt over all cores by id before the costly cleaning.

    The terms of a post are then counted where it is, so its text is shuffled
    once instead of a row for each of its terms."""
    return clean_posts(posts.select("doc_id", "newsgroup", "label", "split", "text").repartition("doc_id"))


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with header, signature and quoted lines stripped."""
    return corpus(spark, data_dir)


def first_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned training posts by id."""
    c = corpus(spark, data_dir).where(F.col("split") == "train")
    return c.orderBy("doc_id").limit(FIRST_POSTS).select("doc_id", "newsgroup", "label", "clean_text")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every cleaned post under the four tokenisation modes."""
    c = corpus(spark, data_dir)
    parts = [
        tf.token_rows(c, "clean_text", mode).select("doc_id", F.lit(mode).alias("mode"), F.col("position").cast("int"), "token")
        for mode in tx.TOKEN_MODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased, digit-masked, four-character-word form of each cleaned post."""
    return corpus(spark, data_dir).select("doc_id", tx.normalize_words("clean_text").alias("normalized"))


def word_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent vectorizer-token pairs per post, with counts."""
    c = corpus(spark, data_dir)
    return tf.term_counts(c, tx.adjacent_pairs(tx.vectorizer_tokens("clean_text")), term="bigram")


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 2- and 3-grams per post after lowercasing and collapsing whitespace runs."""
    c = corpus(spark, data_dir)
    return tf.term_counts(c, tx.char_grams(tx.collapse_whitespace_runs("clean_text")), term="gram")


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens that are not stopwords, keeping their original positions."""
    stop = stopword_list(read_table(spark, data_dir, "stop_words"), "long")
    rows = tf.token_rows(corpus(spark, data_dir), "clean_text", "word")
    return rows.join(stop.withColumnRenamed("word", "token"), "token", "left_anti").select(
        "doc_id", F.col("position").cast("int"), "token"
    )


def counts_of(c: DataFrame) -> DataFrame:
    """``(doc_id, term, count)`` of vectorizer tokens."""
    return tf.term_counts(c, tx.vectorizer_tokens("clean_text"))


def oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct dev words never seen in training."""
    c = corpus(spark, data_dir)
    words = c.select("split", F.explode(tx.vectorizer_tokens("clean_text")).alias("w")).distinct()
    dev = words.where(F.col("split") == "dev").select("w")
    train = words.where(F.col("split") == "train").select("w")
    flagged = dev.join(train.withColumn("seen", F.lit(True)), "w", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("dev_words"), F.count_if(F.col("seen").isNull()).alias("missing")
    ).select("dev_words", "missing", F.try_divide(F.col("missing").cast("double"), F.col("dev_words")).alias("rate"))


class Features:
    """Cleaned posts with their training vocabulary and counts, built once per query."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, posts: DataFrame | None = None):
        self.posts = posts if posts is not None else dealt_corpus(read_table(spark, data_dir, "posts"))
        # Cleaning and tokenising are the costly part; every model below reads
        # these counts several times, so they are materialised once.
        self.all_counts = raw = stored(counts_of(self.posts), "counts")
        split = checkpointed(self.posts.select("doc_id", "split", "label"))
        train_ids = split.where(F.col("split") == "train").select("doc_id")
        self.train_counts_raw = raw.join(train_ids, "doc_id", "left_semi")
        self.terms = self.train_counts_raw.select("term").distinct()
        self.hot = hot_keys(raw, "term")
        self.counts = spread_join(raw, self.terms, "term", self.hot, "left_semi")  # (doc_id, term, count), training terms only
        self.docs = split
        self._vocab = None

    @property
    def vocab(self) -> DataFrame:
        """``(term, term_index)``, numbered in code-point order (computed on first use)."""
        if self._vocab is None:
            self._vocab = tf.fit_vocabulary(self.train_counts_raw)
        return self._vocab

    def indexed_counts(self) -> DataFrame:
        return spread_join(self.counts, self.vocab, "term", self.hot)

    def docs_of(self, name: str) -> DataFrame:
        return self.docs.where(F.col("split") == name).select("doc_id", "label")

    def counts_of(self, name: str) -> DataFrame:
        return self.counts.join(self.docs_of(name).select("doc_id"), "doc_id", "left_semi").select("doc_id", "term", "count")


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of training-vocabulary terms in every post."""
    f = Features(spark, data_dir)
    return f.indexed_counts().select("doc_id", "term", "term_index", F.col("count").cast("long"))


def fixed_vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the short stopword list's words in every post, zeros included."""
    words = stopword_list(read_table(spark, data_dir, "stop_words"), "short")
    return tf.fixed_list_counts(corpus(spark, data_dir), tx.vectorizer_tokens("clean_text"), words)


def min_df_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 10) -> DataFrame:
    """Training terms found in at least ``min_df`` training posts."""
    f = Features(spark, data_dir)
    return tf.doc_frequencies(f.counts_of("train")).where(F.col("doc_freq") >= min_df).select("term", F.col("doc_freq").cast("long"))


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, non-zeros, density and first/last term of the training count matrix."""
    f = Features(spark, data_dir)
    # one aggregation over the three tagged inputs: posts, terms and non-zero cells
    posts = f.docs_of("train").select(F.lit(1).alias("r"), F.lit(None).cast("string").alias("t"), F.lit(0).alias("z"))
    terms = f.terms.select(F.lit(0).alias("r"), F.col("term").alias("t"), F.lit(0).alias("z"))
    cells = f.counts_of("train").select(F.lit(0).alias("r"), F.lit(None).cast("string").alias("t"), F.lit(1).alias("z"))
    j = posts.unionByName(terms).unionByName(cells).agg(
        F.sum("r").alias("rows"), F.count("t").alias("vocabulary"), F.sum("z").alias("nonzeros"),
        F.min("t").alias("first_term"), F.max("t").alias("last_term"),
    )
    return j.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("vocabulary").cast("long"),
        F.coalesce("nonzeros", F.lit(0)).cast("long").alias("nonzeros"),
        F.try_divide(F.col("nonzeros").cast("double"), F.col("rows")).alias("mean_nonzeros"),
        F.try_divide(F.col("nonzeros").cast("double"), F.col("rows") * F.col("vocabulary")).alias("density"),
        "first_term",
        "last_term",
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights fitted on training posts, unit length per post."""
    f = Features(spark, data_dir)
    n_train = f.docs_of("train").count()
    return tf.tfidf(f.counts.select("doc_id", "term", "count"), f.counts_of("train"), n_train)


def nb_predictions(f: Features, alphas=ALPHAS, split: str = "dev") -> DataFrame:
    """Naive Bayes predictions of one split for the given smoothing values."""
    vocab_size = f.terms.count()
    return classify.naive_bayes_predict(f.counts_of("train"), f.docs_of("train"), f.counts_of(split), f.docs_of(split), alphas, vocab_size)


def knn_predictions(f: Features, ks=KS, split: str = "dev") -> DataFrame:
    """Nearest-neighbour predictions of one split for the given k values."""
    return classify.knn_predict(f.counts_of("train"), f.docs_of("train"), f.counts_of(split), f.docs_of(split), ks)


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes predictions for dev posts at seven smoothing values."""
    return nb_predictions(Features(spark, data_dir))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-nearest-neighbour predictions for dev posts, k = 1..7."""
    return knn_predictions(Features(spark, data_dir))


def _nb_alpha_one(f: Features) -> DataFrame:
    return nb_predictions(f, (1.0,)).select("doc_id", "label", "prediction")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev posts per true and predicted label, naive Bayes with alpha 1."""
    return evaluate.confusion_counts(_nb_alpha_one(Features(spark, data_dir)))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and support-weighted precision, recall and F1 of naive Bayes (alpha 1)."""
    return evaluate.classification_report(_nb_alpha_one(Features(spark, data_dir)))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev posts per true label and pair of naive Bayes and 5-NN predictions."""
    f = Features(spark, data_dir)
    nb = _nb_alpha_one(f).select("doc_id", "label", F.col("prediction").alias("nb_pred"))
    knn = knn_predictions(f, (5,)).select("doc_id", F.col("prediction").alias("knn_pred"))
    return nb.join(knn, "doc_id").groupBy("label", "nb_pred", "knn_pred").agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------------- reference SQL

CLEAN_POSTS_SQL = r"""
WITH h AS (
  SELECT doc_id, newsgroup, label, split,
         CASE WHEN strpos(text, chr(10) || chr(10)) > 0 THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body
  FROM posts
),
s AS (SELECT *, string_split(regexp_replace(body, '^\s+|\s+$', '', 'g'), chr(10)) AS ls FROM h),
f AS (
  SELECT *, list_max(list_transform(range(len(ls)),
      lambda i: CASE WHEN regexp_full_match(regexp_replace(ls[i + 1], '^\s+|\s+$', '', 'g'), '-*') THEN i ELSE -1 END)) AS cut
  FROM s
),
g AS (SELECT *, CASE WHEN cut > 0 THEN array_to_string(ls[1:cut], chr(10)) ELSE body END AS nosig FROM f),
clean AS (
  SELECT doc_id, newsgroup, label, split,
         array_to_string(list_filter(string_split(nosig, chr(10)),
           lambda l: NOT regexp_matches(l, '(^>|^\||^In article|^Quoted from|writes in|writes:|wrote:|says:|said:)')), chr(10)) AS clean_text
  FROM g
)
"""

LABELLED_CORPUS_SQL = CLEAN_POSTS_SQL + "SELECT doc_id, newsgroup, label, split, clean_text FROM clean"

FIRST_POSTS_SQL = CLEAN_POSTS_SQL + (
    "SELECT doc_id, newsgroup, label, clean_text FROM clean WHERE split = 'train' ORDER BY doc_id LIMIT 5"
)

_VEC = r"regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}')"

_COUNTS_SQL = CLEAN_POSTS_SQL + f""",
toks AS (SELECT doc_id, split, label, unnest({_VEC}) AS term FROM clean),
raw AS (SELECT doc_id, term, count(*) AS count FROM toks GROUP BY ALL),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index
  FROM (SELECT DISTINCT term FROM toks WHERE split = 'train')
),
counts AS (SELECT r.doc_id, r.term, v.term_index, r.count FROM raw r JOIN vocab v USING (term))
"""

COUNT_VECTORIZE_SQL = _COUNTS_SQL + "SELECT doc_id, term, term_index, CAST(count AS BIGINT) AS count FROM counts"

MIN_DF_VOCABULARY_SQL = _COUNTS_SQL + """
SELECT term, count(*) AS doc_freq FROM counts JOIN clean USING (doc_id)
WHERE split = 'train' GROUP BY term HAVING count(*) >= 10
"""

MATRIX_STATS_SQL = _COUNTS_SQL + """,
r AS (SELECT count(*) AS rows FROM clean WHERE split = 'train'),
v AS (SELECT count(*) AS vocabulary, min(term) AS first_term, max(term) AS last_term FROM vocab),
z AS (SELECT count(*) AS nonzeros FROM counts JOIN clean USING (doc_id) WHERE split = 'train')
SELECT rows, vocabulary, nonzeros, CASE WHEN rows > 0 THEN nonzeros / rows END AS mean_nonzeros,
       CASE WHEN rows * vocabulary > 0 THEN nonzeros / (rows * vocabulary) END AS density, first_term, last_term
FROM r, v, z
"""

TFIDF_SQL = _COUNTS_SQL + """,
n AS (SELECT count(*) AS n FROM clean WHERE split = 'train'),
df AS (SELECT term, count(*) AS df FROM counts JOIN clean USING (doc_id) WHERE split = 'train' GROUP BY term),
rw AS (SELECT c.doc_id, c.term, c.count * (ln((1 + n.n) / (1 + df.df)) + 1) AS raw FROM counts c JOIN df USING (term), n),
nr AS (SELECT doc_id, sqrt(sum(raw * raw)) AS norm FROM rw GROUP BY doc_id)
SELECT doc_id, term, raw / norm AS weight FROM rw JOIN nr USING (doc_id)
"""

OOV_RATE_SQL = CLEAN_POSTS_SQL + f""",
w AS (SELECT DISTINCT split, unnest({_VEC}) AS w FROM clean),
d AS (SELECT w FROM w WHERE split = 'dev'),
t AS (SELECT w FROM w WHERE split = 'train')
SELECT count(*) AS dev_words, count(*) FILTER (WHERE w NOT IN (SELECT w FROM t)) AS missing,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE w NOT IN (SELECT w FROM t)) / count(*) END AS rate
FROM d
"""

WORD_BIGRAMS_SQL = CLEAN_POSTS_SQL + f""",
t AS (SELECT doc_id, {_VEC} AS v FROM clean),
b AS (SELECT doc_id, unnest(list_transform(range(1, len(v)), lambda i: v[i] || ' ' || v[i + 1])) AS bigram FROM t WHERE len(v) >= 2)
SELECT doc_id, bigram, count(*) AS count FROM b GROUP BY ALL
"""

STOPWORD_FILTER_SQL = CLEAN_POSTS_SQL + r""",
t AS (SELECT doc_id, regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]+') AS v FROM clean),
p AS (SELECT doc_id, unnest(v) AS token, CAST(unnest(range(len(v))) AS INTEGER) AS position FROM t)
SELECT doc_id, position, token FROM p
WHERE token NOT IN (SELECT word FROM stop_words WHERE list_name = 'long')
"""

FIXED_VOCABULARY_COUNTS_SQL = CLEAN_POSTS_SQL + f""",
t AS (SELECT doc_id, {_VEC} AS v FROM clean),
w AS (SELECT DISTINCT word FROM stop_words WHERE list_name = 'short')
SELECT doc_id, word, CAST(len(list_filter(v, lambda x: x = word)) AS BIGINT) AS count FROM t, w
"""

NAIVE_BAYES_SQL = _COUNTS_SQL + """,
docs AS (SELECT doc_id, split, label FROM clean),
v AS (SELECT count(*) AS v FROM vocab),
nc AS (SELECT label AS c, count(*) AS n_c FROM docs WHERE split = 'train' GROUP BY label),
nt AS (SELECT sum(n_c) AS n FROM nc),
nci AS (SELECT d.label AS c, term, sum(count) AS n_ci FROM counts JOIN docs d USING (doc_id) WHERE d.split = 'train' GROUP BY ALL),
ntot AS (SELECT c, sum(n_ci) AS n_tot FROM nci GROUP BY c),
alphas AS (SELECT unnest([0.0001, 0.001, 0.01, 0.1, 1.0, 2.0, 10.0]) AS alpha),
dev AS (SELECT doc_id, label FROM docs WHERE split = 'dev'),
grid AS (SELECT dev.doc_id, dev.label, alpha, c FROM dev, alphas, nc),
lp AS (
  SELECT g.doc_id, g.alpha, g.c, sum(x.count * ln((coalesce(n.n_ci, 0) + g.alpha) / (coalesce(t.n_tot, 0) + g.alpha * v.v))) AS s
  FROM grid g JOIN counts x ON x.doc_id = g.doc_id LEFT JOIN nci n ON n.c = g.c AND n.term = x.term
  LEFT JOIN ntot t ON t.c = g.c, v
  GROUP BY ALL
),
scored AS (
  SELECT g.doc_id, g.label, g.alpha, g.c, ln(nc.n_c / nt.n) + coalesce(lp.s, 0) AS score
  FROM grid g JOIN nc ON nc.c = g.c LEFT JOIN lp ON lp.doc_id = g.doc_id AND lp.alpha = g.alpha AND lp.c = g.c, nt
)
SELECT doc_id, CAST(alpha AS DOUBLE) AS alpha, label, CAST(arg_max(c, (score, -c)) AS INTEGER) AS prediction
FROM scored GROUP BY doc_id, alpha, label
"""

_NB1 = NAIVE_BAYES_SQL.replace("[0.0001, 0.001, 0.01, 0.1, 1.0, 2.0, 10.0]", "[1.0]")
_NB1_CTE = _NB1.replace(
    "SELECT doc_id, CAST(alpha AS DOUBLE) AS alpha, label, CAST(arg_max(c, (score, -c)) AS INTEGER) AS prediction\nFROM scored GROUP BY doc_id, alpha, label",
    ", nb AS (SELECT doc_id, label, CAST(arg_max(c, (score, -c)) AS INTEGER) AS prediction FROM scored GROUP BY doc_id, label)",
)

CONFUSION_COUNTS_SQL = _NB1_CTE + "SELECT label, prediction, count(*) AS count FROM nb GROUP BY ALL"

WEIGHTED_F1_SQL = _NB1_CTE + """,
cls AS (SELECT label AS c FROM nb UNION SELECT prediction FROM nb),
pc AS (
  SELECT c, count(*) FILTER (WHERE nb.label = c) AS support,
         count(*) FILTER (WHERE nb.label = c AND nb.prediction = c) AS tp,
         count(*) FILTER (WHERE nb.prediction = c) AS predicted
  FROM cls, nb GROUP BY c
),
sc AS (
  SELECT c, support, tp,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r
  FROM pc
),
fs AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM sc)
SELECT CAST(c AS INTEGER) AS label, CAST(p AS DOUBLE) AS precision, CAST(r AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1,
       support, CAST(NULL AS DOUBLE) AS accuracy FROM fs
UNION ALL
SELECT -1, sum(p * support) / sum(support), sum(r * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support), sum(tp) / sum(support) FROM fs
"""

KNN_CLASSIFY_SQL = _COUNTS_SQL + """,
docs AS (SELECT doc_id, split, label FROM clean),
n2 AS (SELECT d.doc_id, d.split, d.label, coalesce(sum(c.count * c.count), 0) AS n2
       FROM docs d LEFT JOIN counts c USING (doc_id) GROUP BY ALL),
dots AS (
  SELECT q.doc_id AS q, t.doc_id AS t, sum(q.count * t.count) AS dot
  FROM counts q JOIN counts t ON q.term = t.term
  WHERE q.doc_id IN (SELECT doc_id FROM docs WHERE split = 'dev') AND t.doc_id IN (SELECT doc_id FROM docs WHERE split = 'train')
  GROUP BY ALL
),
dist AS (
  SELECT a.doc_id, a.label, b.doc_id AS train_id, b.label AS train_label, a.n2 + b.n2 - 2 * coalesce(dots.dot, 0) AS d2
  FROM n2 a JOIN n2 b ON a.split = 'dev' AND b.split = 'train'
  LEFT JOIN dots ON dots.q = a.doc_id AND dots.t = b.doc_id
),
nn AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY d2, train_id) AS r FROM dist QUALIFY r <= 7),
ks AS (SELECT unnest(range(1, 8)) AS k),
votes AS (SELECT doc_id, label, k, train_label AS c, count(*) AS v FROM nn, ks WHERE r <= k GROUP BY ALL)
SELECT doc_id, CAST(k AS INTEGER) AS k, label, CAST(arg_max(c, (v, -c)) AS INTEGER) AS prediction FROM votes GROUP BY ALL
"""

MODEL_AGREEMENT_SQL = (
    KNN_CLASSIFY_SQL.replace(
        "SELECT doc_id, CAST(k AS INTEGER) AS k, label, CAST(arg_max(c, (v, -c)) AS INTEGER) AS prediction FROM votes GROUP BY ALL",
        ", knn AS (SELECT doc_id, CAST(arg_max(c, (v, -c)) AS INTEGER) AS knn_pred FROM votes WHERE k = 5 GROUP BY ALL)",
    )
    + _NB1_CTE[len(_COUNTS_SQL):].replace(",\ndocs AS (SELECT doc_id, split, label FROM clean),", ",", 1)
    + "SELECT nb.label, nb.prediction AS nb_pred, knn.knn_pred, count(*) AS count FROM nb JOIN knn USING (doc_id) GROUP BY ALL"
)


# ------------------------------------------------------------ logistic models

CS = (0.0001, 0.001, 0.01, 0.1, 1.0, 2.0, 10.0)
L1_CS = (0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
BIGRAM_C = 0.5
TFIDF_C = 100.0
COUNTS_C = 0.5


class Design:
    """Long-form features of posts, their training vocabulary, and sparse rows per split.

    With ``merged``, terms that no training post tells apart share a column (see
    :func:`weft.operators.textfeatures.merged_terms`), and ``columns`` holds their names.
    """

    def __init__(self, posts: DataFrame, long_df: DataFrame, value: str = "count", merged: bool = False):
        from weft.operators.ovr_solver import sparse_rows

        self.posts = posts
        long_df = stored(long_df, "features")  # read by the vocabulary, both splits and the fit
        docs = checkpointed(posts.select("doc_id", "label", "split"))
        train_ids = docs.where(F.col("split") == "train").select("doc_id")
        if merged:
            self.columns = checkpointed(tf.merged_terms(long_df.join(train_ids, "doc_id", "left_semi"), value))
            long_df = stored(tf.merged_values(long_df, self.columns, value), "features")
        self.vocab = tf.fit_vocabulary(long_df.join(train_ids, "doc_id", "left_semi"))
        self.dim = self.vocab.count()
        indexed = long_df.join(self.vocab, "term")
        self.classes = sorted(r.label for r in docs.where(F.col("split") == "train").select("label").distinct().collect())
        self.rows = {
            name: sparse_rows(
                indexed.join(docs.where(F.col("split") == name).select("doc_id"), "doc_id", "left_semi"),
                docs.where(F.col("split") == name).select("doc_id", "label"),
                "term_index",
                value,
                self.dim,
            )
            for name in ("train", "dev")
        }

    def fit(self, Cs, **penalty):
        """Weights for every (C, class), stacked C-major: rows ``[i*K:(i+1)*K]`` are C number ``i``."""
        from weft.operators.ovr_solver import fit_batched_logistic

        models = [(c, C) for C in Cs for c in self.classes]
        return fit_batched_logistic(self.rows["train"], self.dim, models, **penalty)

    def predict(self, W, split: str = "dev", Cs=None) -> DataFrame:
        """Predictions with the weights of one C, or in one pass with those of all ``Cs``."""
        from weft.operators.ovr_solver import predict_probabilities

        return predict_probabilities(self.rows[split], W, self.classes, Cs=Cs)


def _long_counts(posts: DataFrame, toks) -> DataFrame:
    return tf.term_counts(posts, toks).select("doc_id", "term", "count")


def _counts_design(spark: SparkSession, data_dir: str) -> Design:
    posts = dealt_corpus(read_table(spark, data_dir, "posts"))
    return Design(posts, _long_counts(posts, tx.vectorizer_tokens("clean_text")))


def _tfidf_design(posts: DataFrame, counts: DataFrame) -> Design:
    """TF-IDF features from stored ``counts``, which are read several times."""
    train_ids = posts.where(F.col("split") == "train").select("doc_id")
    n_train = train_ids.count()
    weights = tf.tfidf(counts, counts.join(train_ids, "doc_id", "left_semi"), n_train)
    return Design(posts, weights, "weight")


def _per_c(design: Design, W, Cs):
    k = len(design.classes)
    return [(C, W[i * k : (i + 1) * k]) for i, C in enumerate(Cs)]


def _dev_f1(pred: DataFrame) -> float:
    return evaluate.weighted_scores(pred.select("label", "prediction")).first()["f1"]


def one_vs_rest_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic L2 logistic models (penalised bias) for seven values of C; normalised dev probabilities."""
    d = _counts_design(spark, data_dir)
    return d.predict(d.fit(CS), Cs=CS).select("doc_id", "C", "label", "prediction", "probability")


def weight_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of squared term weights per topic model and C (bias weight excluded)."""
    d = _counts_design(spark, data_dir)
    rows = []
    for C, Wc in _per_c(d, d.fit(CS), CS):
        rows += [(float(C), int(c), float((Wc[i, :-1] ** 2).sum())) for i, c in enumerate(d.classes)]
    return spark.createDataFrame(rows, "C double, class int, norm double")


def top_class_features(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five bigrams with the largest weight per topic, with their weights in every topic."""
    posts = dealt_corpus(read_table(spark, data_dir, "posts"))
    d = Design(posts, _long_counts(posts, tx.adjacent_pairs(tx.vectorizer_tokens("clean_text"))), merged=True)
    W = d.fit((BIGRAM_C,))[:, :-1]
    sizes = d.columns.where("size > 1").select(F.col("column").alias("term"), "size").distinct()
    shared = d.vocab.join(sizes, "term").select("term_index", "size").toPandas()
    W[:, shared["term_index"].to_numpy()] /= np.sqrt(shared["size"].to_numpy(dtype=float))
    # candidates: the best `top` columns per class by weight, plus all ties at the cut, then named
    most = min(top, W.shape[1])
    picks = [np.nonzero(w >= np.partition(w, -most)[-most])[0] if most else np.array([], dtype=int) for w in W]
    wanted = spark.createDataFrame([(int(j),) for j in np.unique(np.concatenate([[], *picks]))], "term_index int")
    named = d.columns.join(d.vocab.join(F.broadcast(wanted), "term_index").withColumnRenamed("term", "column"), "column")
    place = F.row_number().over(Window.partitionBy("term_index").orderBy("term"))
    names = named.select("term_index", "term", place.alias("place")).where(F.col("place") <= top).collect()
    rows = []
    for i, c in enumerate(d.classes):
        own = set(picks[i].tolist())
        order = sorted((-W[i, r.term_index], r.term, r.term_index) for r in names if r.term_index in own)[:top]
        rows += [(int(c), k + 1, term, [float(x) for x in W[:, j]]) for k, (_, term, j) in enumerate(order)]
    return spark.createDataFrame(rows, "class int, rank int, bigram string, weights array<double>")


def confident_errors(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Dev posts the TF-IDF logistic model (C = 100) gets most confidently wrong."""
    posts = dealt_corpus(read_table(spark, data_dir, "posts"))
    d = _tfidf_design(posts, stored(counts_of(posts), "counts"))
    pred = d.predict(d.fit((TFIDF_C,)))
    pos = {c: i + 1 for i, c in enumerate(d.classes)}
    idx = F.element_at(F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))]), F.col("label"))
    ratio = F.array_max("probability") / F.element_at("probability", idx)
    scored = pred.select("doc_id", "label", F.col("prediction").cast("int"), ratio.alias("ratio"))
    top_rows = scored.orderBy(F.desc("ratio"), "doc_id").limit(top)
    return corpus(spark, data_dir).select("doc_id", "clean_text").join(F.broadcast(top_rows), "doc_id").select(*top_rows.columns, "clean_text")


def preprocessing_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev F1 and vocabulary size with raw counts, normalised text, TF-IDF and TF-IDF without stopwords."""
    posts = dealt_corpus(read_table(spark, data_dir, "posts"))
    stop = stopword_list(read_table(spark, data_dir, "stop_words"), "short")
    plain = stored(counts_of(posts), "counts")
    variants = [
        ("counts", Design(posts, plain), COUNTS_C),
        ("normalized", Design(posts, _long_counts(posts, tx.vectorizer_tokens(tx.normalize_words("clean_text")))), COUNTS_C),
        ("tfidf", _tfidf_design(posts, plain), TFIDF_C),
        ("tfidf_stopwords", _tfidf_design(posts, plain.join(F.broadcast(stop), plain["term"] == stop["word"], "left_anti")), TFIDF_C),
    ]
    rows = []
    for name, d, C in variants:
        rows.append((name, int(d.dim), float(_dev_f1(d.predict(d.fit((C,)))))))
    return spark.createDataFrame(rows, "variant string, vocabulary long, f1 double")


def l1_vocabulary(spark: SparkSession, data_dir: str, refit_mix: float = 1.0) -> DataFrame:
    """For each C: an L1 logistic model per topic, the terms any of them keeps, and a
    refit on just those terms, with dev F1 before and after.

    ``refit_mix`` is the share of L1 in the refit's penalty; 0 makes it an L2 model.
    The L1 fits use MLlib's OWL-QN (bias not penalised, unlike the L2 models).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizerModel

    posts = corpus(spark, data_dir).withColumn("toks", tx.vectorizer_tokens("clean_text"))
    train = posts.where(F.col("split") == "train")
    terms = sorted(r.t for r in train.select(F.explode("toks").alias("t")).distinct().collect())
    classes = sorted(r.label for r in train.select("label").distinct().collect())
    n = train.count()

    def fit_eval(vocab, C, mix=1.0):
        cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="toks", outputCol="features")
        data = cv.transform(posts).select("doc_id", "label", "split", "features")
        tr = data.where(F.col("split") == "train").cache()
        weights, scored = [], data.where(F.col("split") == "dev").select("doc_id", "label", "features")
        for c in classes:
            lr = LogisticRegression(regParam=1.0 / (n * C), elasticNetParam=mix, standardization=False, maxIter=100, tol=1e-6)
            m = lr.setLabelCol("y").fit(tr.withColumn("y", (F.col("label") == c).cast("double")))
            weights.append(m.coefficients.toArray())
            m.setProbabilityCol(f"p{c}").setRawPredictionCol(f"r{c}").setPredictionCol(f"y{c}")
            scored = m.transform(scored)
        tr.unpersist()
        from pyspark.ml.functions import vector_to_array

        probs = F.array(*[vector_to_array(f"p{c}")[1] for c in classes])
        best = F.array_max(F.transform(probs, lambda p, i: F.struct(p.alias("p"), (-i).alias("neg"))))
        cls = F.array(*[F.lit(c) for c in classes])
        pred = scored.select("label", F.element_at(cls, (-best["neg"]) + 1).alias("prediction"))
        return np.vstack(weights), float(_dev_f1(pred))

    def one_c(C):
        W, f1 = fit_eval(terms, C)
        kept = [terms[j] for j in range(W.shape[1]) if (W[:, j] != 0).any()]
        rf1 = fit_eval(kept, C, refit_mix)[1] if kept else None
        return (float(C), len(terms), len(kept), f1, rf1)

    # the settings are independent: their (small) jobs run side by side
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(L1_CS)) as pool:
        rows = list(pool.map(one_c, L1_CS))
    return spark.createDataFrame(rows, "C double, vocabulary long, reduced_vocabulary long, f1 double, reduced_f1 double")


def run_topic_classification(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Clean posts, write the training vocabulary, score every kNN, naive Bayes and
    logistic setting on the dev split, and write and return the weighted F1 table."""
    cleaned = dealt_corpus(posts)
    f = Features(spark, posts=cleaned)
    f.vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    knn = evaluate.weighted_scores(knn_predictions(f), by=["k"]).select(
        F.lit("knn").alias("model"), F.col("k").cast("double").alias("parameter"), "f1"
    )
    nb = evaluate.weighted_scores(nb_predictions(f), by=["alpha"]).select(
        F.lit("naive_bayes").alias("model"), F.col("alpha").alias("parameter"), "f1"
    )
    d = Design(cleaned, f.all_counts)
    lr = evaluate.weighted_scores(d.predict(d.fit(CS), Cs=CS), by=["C"]).select(
        F.lit("logistic").alias("model"), F.col("C").alias("parameter"), "f1"
    )
    knn.unionByName(nb).unionByName(lr).write.mode("overwrite").parquet(f"{out_dir}/dev_scores")
    return spark.read.parquet(f"{out_dir}/dev_scores")


def topic_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev weighted F1 of kNN (k = 1..7), naive Bayes (seven alphas) and logistic (seven Cs)."""
    from weft.session import fresh_dir

    return run_topic_classification(spark, read_table(spark, data_dir, "posts"), fresh_dir(spark, "topic_classification"))
