"""Queries over the weighted 5-gram corpus: word statistics, vocabulary, stripes
and term similarity (which words are used most alike)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import cooccurrence as co
from weft.operators.ranking import top_k
from weft.session import checkpointed, fresh_dir, read_table
from weft.sources.lines import scan_ngram_lines
from weft.sources.posts import stopword_list

STOPWORDS = "long"
N_TOTAL = 1000
N_BASIS = 100

# DuckDB form of the valid n-gram lines, shared by the reference SQL below.
VALID_NGRAMS_SQL = r"""
WITH parts AS (SELECT source_file, string_split(line, chr(9)) AS f FROM ngram_lines),
valid AS (
  SELECT source_file, f[1] AS ngram, CAST(f[2] AS BIGINT) AS count,
         CAST(f[3] AS BIGINT) AS pages_count, CAST(f[4] AS BIGINT) AS books_count
  FROM parts
  WHERE len(f) = 4 AND NOT regexp_full_match(f[1], '\s*')
    AND regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[3], '[0-9]{1,18}')
    AND regexp_full_match(f[4], '[0-9]{1,18}')
),
words AS (
  SELECT w AS word, count FROM (SELECT unnest(regexp_split_to_array(lower(ngram), '\s+')) AS w, count FROM valid) WHERE w <> ''
)
"""

NGRAM_SCAN_SQL = VALID_NGRAMS_SQL + "SELECT source_file, ngram, count, pages_count, books_count FROM valid"

WORD_FREQUENCIES_SQL = VALID_NGRAMS_SQL + """,
totals AS (SELECT word, CAST(sum(count) AS BIGINT) AS total FROM words GROUP BY word)
SELECT word, total, CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank FROM totals
"""

VOCABULARY_BASIS_SQL = VALID_NGRAMS_SQL + f""",
totals AS (
  SELECT word, CAST(sum(count) AS BIGINT) AS total FROM words
  WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = '{STOPWORDS}') GROUP BY word
),
ranked AS (SELECT word, total, row_number() OVER (ORDER BY total DESC, word) AS rank FROM totals)
SELECT word, total AS count, CAST(rank AS INTEGER) AS rank, rank > {N_TOTAL - N_BASIS} AS is_basis
FROM ranked WHERE rank <= {N_TOTAL}
"""

NEIGHBOR_COUNTS_SQL = VALID_NGRAMS_SQL + """,
lines AS (
  SELECT list_distinct(list_filter(regexp_split_to_array(lower(ngram), '\\s+'), lambda x: x <> '')) AS ws FROM valid
),
edges AS (
  SELECT DISTINCT a, b FROM (SELECT a, unnest(ws) AS b FROM (SELECT unnest(ws) AS a, ws FROM lines)) WHERE a <> b
),
allwords AS (SELECT DISTINCT word FROM words),
counts AS (
  SELECT w.word, CAST(count(e.b) AS BIGINT) AS neighbors FROM allwords w LEFT JOIN edges e ON e.a = w.word GROUP BY w.word
)
SELECT word, neighbors, CAST(row_number() OVER (ORDER BY neighbors DESC, word) AS INTEGER) AS rank FROM counts
"""

_STRIPES_SQL_TAIL = """,
totals AS (
  SELECT word, CAST(sum(count) AS BIGINT) AS total FROM words
  WHERE word NOT IN (SELECT word FROM stop_words WHERE list_name = '{stop}') GROUP BY word
),
vocab AS (SELECT word, row_number() OVER (ORDER BY total DESC, word) AS rank FROM totals QUALIFY rank <= {n_total}),
lines AS (
  SELECT list_distinct(list_filter(regexp_split_to_array(lower(ngram), '\\s+'), lambda x: x <> '')) AS ws FROM valid
),
edges AS (
  SELECT DISTINCT a AS term, b AS neighbor FROM (SELECT a, unnest(ws) AS b FROM (SELECT unnest(ws) AS a, ws FROM lines))
  WHERE a <> b AND a IN (SELECT word FROM vocab) AND b IN (SELECT word FROM vocab WHERE rank > {cut})
),
stripes AS (SELECT term, list_sort(list(neighbor)) AS neighbors FROM edges GROUP BY term)
"""


def stripes_sql(n_total: int = N_TOTAL, n_basis: int = N_BASIS, stop: str = STOPWORDS) -> str:
    """DuckDB form of the stripes for a vocabulary size, basis size and stopword list."""
    return VALID_NGRAMS_SQL + _STRIPES_SQL_TAIL.format(stop=stop, n_total=n_total, cut=n_total - n_basis)


BASIS_STRIPES_SQL = stripes_sql() + "SELECT term, neighbors FROM stripes"

LAST_STRIPES_SQL = stripes_sql() + "SELECT term, neighbors FROM stripes ORDER BY term DESC LIMIT 10"

TERM_SIMILARITY_SQL = stripes_sql() + """,
postings AS (SELECT term, unnest(neighbors) AS f, len(neighbors) AS size FROM stripes),
pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, a.size AS size_a, b.size AS size_b, CAST(count(*) AS INTEGER) AS shared
  FROM postings a JOIN postings b ON a.f = b.f AND a.term < b.term GROUP BY ALL
),
scored AS (
  SELECT term_a, term_b, size_a, size_b, shared,
         shared / sqrt(size_a * size_b) AS cosine,
         shared / (size_a + size_b - shared) AS jaccard,
         shared / least(size_a, size_b) AS overlap,
         2.0 * shared / (size_a + size_b) AS dice
  FROM pairs
)
"""

TERM_SIMILARITY_RANKED_SQL = TERM_SIMILARITY_SQL + """
SELECT term_a, term_b, shared, cosine, jaccard, overlap, dice,
       CAST(row_number() OVER (ORDER BY cosine DESC, term_a, term_b) AS BIGINT) AS rank_cosine
FROM scored
"""


def valid_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, valid weighted n-gram lines."""
    return scan_ngram_lines(read_table(spark, data_dir, "ngram_lines")).valid


def stopwords(spark: SparkSession, data_dir: str, list_name: str = STOPWORDS) -> DataFrame:
    """The words of one stopword list."""
    return stopword_list(read_table(spark, data_dir, "stop_words"), list_name)


def ngram_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid weighted n-gram records; other lines are written to a quarantine."""
    return scan_ngram_lines(read_table(spark, data_dir, "ngram_lines")).kept(fresh_dir(spark, "ngram_scan"))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-weighted word totals, ranked; the row count is the vocabulary size."""
    return co.word_frequencies(valid_ngrams(spark, data_dir))


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-occurring words per word, ranked."""
    return co.neighbor_counts(valid_ngrams(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str, n_total: int = N_TOTAL, n_basis: int = N_BASIS) -> DataFrame:
    """Vocabulary with rank and basis flag for the given sizes."""
    return co.vocabulary_basis(valid_ngrams(spark, data_dir), stopwords(spark, data_dir), n_total, n_basis)


def vocabulary_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 most frequent non-stopwords; the last 100 of them form the basis."""
    return vocabulary(spark, data_dir)


def stripes(spark: SparkSession, data_dir: str, n_total: int = N_TOTAL, n_basis: int = N_BASIS) -> DataFrame:
    """Basis stripes of the vocabulary for the given sizes."""
    ngrams = valid_ngrams(spark, data_dir)
    vocab = co.vocabulary_basis(ngrams, stopwords(spark, data_dir), n_total, n_basis)
    return co.basis_stripes(ngrams, vocab, vocabulary_rows=n_total)


def basis_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vocabulary term, the basis words sharing an n-gram with it."""
    return stripes(spark, data_dir)


def last_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stripes whose terms sort last."""
    return stripes(spark, data_dir).orderBy(F.desc("term")).limit(10)


def term_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four set-similarity scores for every pair of stripes sharing a basis word."""
    return co.term_similarity(stripes(spark, data_dir))


# ------------------------------------------------------------ reports and jobs

HISTOGRAM_BINS = 50
HISTOGRAM_CUTOFF = 6000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 2024
OVERLAP_SIZE = 1000


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of words with their exact neighbour counts.

    Each word is kept on a hash of the seed and the word, so the sample is the
    same on every run and under any partitioning.
    """
    counts = co.neighbor_totals(valid_ngrams(spark, data_dir))
    u = F.xxhash64(F.lit(SAMPLE_SEED), F.col("word")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return counts.where(u < F.lit(SAMPLE_FRACTION)).select("word", "neighbors")


def histogram(values: DataFrame, col: str, bins: int = HISTOGRAM_BINS, cutoff: float = HISTOGRAM_CUTOFF) -> DataFrame:
    """Equal-width bins over the values below ``cutoff`` plus one bin counting those above it."""
    spark = values.sparkSession
    v = F.col(col).cast("double")
    lo, hi = values.where(v < cutoff).agg(F.min(v), F.max(v)).first()
    above = values.where(v > cutoff).agg(F.count(F.lit(1)).alias("words"))
    tail = above.select(F.lit(bins).alias("bin"), F.lit(float(cutoff)).alias("lower"), F.lit(None).cast("double").alias("upper"), "words")
    if lo is None:
        return tail
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = values.where(v < cutoff).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("words"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    body = edges.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("words", F.lit(0)).alias("words"))
    return body.unionByName(tail)


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of neighbour counts: 50 bins under 6000 and the number above it."""
    return histogram(checkpointed(co.neighbor_totals(valid_ngrams(spark, data_dir))), "neighbors")


def ranking_overlap(spark: SparkSession, data_dir: str, size: int = OVERLAP_SIZE) -> DataFrame:
    """How far the most (least) connected words are also the most (least) frequent."""
    ngrams_ = valid_ngrams(spark, data_dir)
    connected = checkpointed(co.neighbor_totals(ngrams_)).withColumnRenamed("neighbors", "n")
    frequent = checkpointed(co.word_totals(ngrams_)).withColumnRenamed("total", "n")
    out = None
    # both lists are short, so neither ranking is ever complete
    for which, order in (("top", [F.desc("n"), F.asc("word")]), ("bottom", [F.asc("n"), F.desc("word")])):
        left, right = (top_k(words, order, size).select("word") for words in (connected, frequent))
        both = left.join(right.withColumn("found", F.lit(True)), "word", "left")
        part = both.agg(F.count("*").alias("left_size"), F.count("found").alias("matches")).select(F.lit(which).alias("which"), "*")
        out = part if out is None else out.unionByName(part)
    return out.select(
        "which",
        F.col("left_size").cast("long"),
        F.col("matches").cast("long"),
        F.try_divide(F.lit(100.0) * F.col("matches"), F.col("left_size")).alias("percent"),
    )


def vocabulary_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary to a fresh folder (twice, the second replacing the first) and read it back."""
    from weft.sources.storage import read_vocabulary, write_vocabulary

    path = fresh_dir(spark, "vocabulary")
    vocab = checkpointed(vocabulary(spark, data_dir))
    write_vocabulary(vocab, path)
    write_vocabulary(vocab, path)
    return read_vocabulary(spark, path)


def stripe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stripes as text lines over an earlier copy and read them back."""
    from weft.sources.storage import read_stripes_text, write_stripes_text

    path = fresh_dir(spark, "stripe_text")
    found = checkpointed(stripes(spark, data_dir))
    write_stripes_text(found, path)
    write_stripes_text(found, path)
    return read_stripes_text(spark, path)


def word_neighbor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of vocabulary terms by how often they share an n-gram with each basis word."""
    lines, vocab = valid_ngrams(spark, data_dir), checkpointed(vocabulary(spark, data_dir))
    return co.vector_cosine(co.neighbor_vectors(lines, vocab, N_TOTAL))


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals estimated from a threshold sample of lines (5% at 1/10000 share)."""
    from weft.operators.approx import sampled_word_totals

    return sampled_word_totals(valid_ngrams(spark, data_dir))


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour counts from HyperLogLog sketches."""
    from weft.operators.approx import approx_neighbor_counts as hll

    return hll(valid_ngrams(spark, data_dir))


def approx_term_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highly similar stripe pairs found by MinHash banding and scored exactly."""
    from weft.operators.approx import minhash_similar_pairs

    return minhash_similar_pairs(stripes(spark, data_dir))


SAMPLE_COUNTS_SQL = NEIGHBOR_COUNTS_SQL  # the population; the sample itself is checked for size and membership

COUNT_HISTOGRAM_SQL = NEIGHBOR_COUNTS_SQL.replace(
    "SELECT word, neighbors, CAST(row_number() OVER (ORDER BY neighbors DESC, word) AS INTEGER) AS rank FROM counts",
    f"""
, below AS (SELECT neighbors AS v FROM counts WHERE neighbors < {HISTOGRAM_CUTOFF}),
st AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
              CASE WHEN min(v) = max(v) THEN min(v) + 0.5 ELSE max(v) END AS hi FROM below),
b AS (SELECT least(floor((v - lo) / ((hi - lo) / {HISTOGRAM_BINS})), {HISTOGRAM_BINS - 1}) AS bin FROM below, st),
grid AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / {HISTOGRAM_BINS} AS lower, lo + (i + 1) * (hi - lo) / {HISTOGRAM_BINS} AS upper
         FROM range({HISTOGRAM_BINS}) t(i), st WHERE lo IS NOT NULL)
SELECT g.bin, g.lower, g.upper, count(b.bin) AS words FROM grid g LEFT JOIN b ON b.bin = g.bin GROUP BY ALL
UNION ALL
SELECT {HISTOGRAM_BINS}, {float(HISTOGRAM_CUTOFF)}, NULL, count(*) FROM counts WHERE neighbors > {HISTOGRAM_CUTOFF}
""",
)

SYNONYM_DETECTION_SQL = (
    stripes_sql(10_000, 1_000)
    + TERM_SIMILARITY_SQL[len(stripes_sql()) :]
    + "SELECT term_a, term_b, size_a, size_b, shared, cosine, jaccard, overlap, dice FROM scored"
)


TOP_BOTTOM_N = 10


def top_bottom_k(spark: SparkSession, data_dir: str, n: int = TOP_BOTTOM_N) -> DataFrame:
    """The ``n`` most and ``n`` least frequent words, with their totals and ranks.

    Both ends are top-k selections (one ascending, one descending), so only
    ``2n`` rows ever meet in one task.
    """
    totals = co.word_totals(valid_ngrams(spark, data_dir))
    top = totals.orderBy(F.desc("total"), F.asc("word")).limit(n).select(F.lit("top").alias("which"), "word", "total")
    bottom = totals.orderBy(F.asc("total"), F.desc("word")).limit(n).select(F.lit("bottom").alias("which"), "word", "total")
    return top.unionByName(bottom)


TOP_BOTTOM_K_SQL = VALID_NGRAMS_SQL + f""",
totals AS (SELECT word, CAST(sum(count) AS BIGINT) AS total FROM words GROUP BY word)
(SELECT 'top' AS which, word, total FROM totals ORDER BY total DESC, word LIMIT {TOP_BOTTOM_N})
UNION ALL
(SELECT 'bottom', word, total FROM totals ORDER BY total ASC, word DESC LIMIT {TOP_BOTTOM_N})
"""
