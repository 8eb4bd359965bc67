"""The synonym-detection job: from raw weighted 5-gram lines to scored term pairs.

Steps, each leaving a table in the output folder:

1. scan the lines, writing unparseable ones to ``quarantine``;
2. choose the vocabulary and basis, or reuse the copy that an earlier run on the
   same lines, stopwords and parameters saved in ``vocabulary``;
3. build the stripes and write them to ``stripes``, replacing earlier ones;
4. score every pair of stripes sharing a basis word into ``pairs``;
5. write the top and bottom pairs by cosine to ``report``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import cooccurrence as co
from weft.session import read_table, shared_dir
from weft.sources.lines import scan_ngram_lines
from weft.sources.posts import stopword_list
from weft.sources.storage import read_stripes, read_vocabulary, write_stripes, write_vocabulary

JOB_N_TOTAL = 10_000
JOB_N_BASIS = 1_000
REPORT_PAIRS = 20


def _content(df: DataFrame) -> str:
    """A fingerprint of all rows of a table, whatever their order."""
    rows = df.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(i), *df.columns).cast("decimal(38,0)")) for i in range(2)]).first()
    return ":".join(map(str, rows))


def _saved_vocabulary(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """The vocabulary an earlier run saved for the same input and parameters, if it ended."""
    try:
        saved = spark.read.text(f"{path}_key").first()
    except AnalysisException:
        return None
    return read_vocabulary(spark, path) if saved and saved[0] == key else None


def run_synonym_detection(
    spark: SparkSession,
    ngram_lines: DataFrame,
    stop_words: DataFrame,
    out_dir: str,
    n_total: int = JOB_N_TOTAL,
    n_basis: int = JOB_N_BASIS,
    stop_list: str = "long",
    report_pairs: int = REPORT_PAIRS,
) -> DataFrame:
    """Run the job into ``out_dir`` and return the scored pairs as written."""
    scan = scan_ngram_lines(ngram_lines)
    scan.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    vocab_path = f"{out_dir}/vocabulary"
    stop = stopword_list(stop_words, stop_list)
    key = f"{_content(ngram_lines)}|{_content(stop)}|{n_total}|{n_basis}"
    vocab = _saved_vocabulary(spark, vocab_path, key)
    if vocab is None:
        # the key goes first and comes back last, so a run that breaks off leaves none
        spark.createDataFrame([("",)], "value string").write.mode("overwrite").text(f"{vocab_path}_key")
        write_vocabulary(co.vocabulary_basis(scan.valid, stop, n_total, n_basis), vocab_path)
        spark.createDataFrame([(key,)], "value string").write.mode("overwrite").text(f"{vocab_path}_key")
        vocab = read_vocabulary(spark, vocab_path)

    write_stripes(co.basis_stripes(scan.valid, vocab, vocabulary_rows=n_total), f"{out_dir}/stripes")
    stripes = read_stripes(spark, f"{out_dir}/stripes")

    # a folder for each run, so that a later one leaves earlier results readable
    pairs_path = f"{out_dir}/pairs/{uuid.uuid4().hex[:12]}"
    co.stripe_pairs(stripes).write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)

    best = pairs.orderBy(F.desc("cosine"), "term_a", "term_b").limit(report_pairs).withColumn("which", F.lit("top"))
    worst = pairs.orderBy(F.asc("cosine"), F.desc("term_a"), F.desc("term_b")).limit(report_pairs).withColumn("which", F.lit("bottom"))
    best.unionByName(worst).write.mode("overwrite").parquet(f"{out_dir}/report")
    return pairs


def synonym_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored term pairs of the 10,000-word vocabulary with a 1,000-word basis.

    Output goes to a folder under the shared folder named for the input and the
    parameters, so a rerun on the same input reuses the saved vocabulary.
    """
    key = hashlib.sha1(f"{data_dir}|{JOB_N_TOTAL}|{JOB_N_BASIS}".encode()).hexdigest()[:16]
    out_dir = f"{shared_dir(spark).rstrip('/')}/synonym_detection/{key}"
    return run_synonym_detection(
        spark, read_table(spark, data_dir, "ngram_lines"), read_table(spark, data_dir, "stop_words"), out_dir
    )
