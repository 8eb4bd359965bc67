"""Streaming queries over a folder of tables: each runs its stream over every
file available now and returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.plans.flight_models import save_forest
from weft.session import fresh_dir, read_table
from weft.streaming import jobs


def streaming_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route monthly delay counts maintained by a restartable stream over flights."""
    work = fresh_dir(spark, "route_delays")
    jobs.run_route_delays(spark, *jobs.table_files(spark, f"{data_dir}/flights.parquet"), f"{work}/checkpoint", f"{work}/counts")
    return jobs.latest_values(spark, f"{work}/counts", ["ORIGIN", "DEST", "YEAR", "MONTH"])


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted word totals maintained by a restartable stream over n-gram lines."""
    work = fresh_dir(spark, "word_counts")
    jobs.run_word_counts(spark, *jobs.table_files(spark, f"{data_dir}/ngram_lines.parquet"), f"{work}/checkpoint", f"{work}/totals", f"{work}/quarantine")
    return jobs.latest_values(spark, f"{work}/totals", ["word"])


def streaming_post_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes (alpha 1) predictions for test posts, scored as posts stream in."""
    work = fresh_dir(spark, "post_scoring")
    posts = read_table(spark, data_dir, "posts")
    jobs.fit_post_model(posts, f"{work}/model")
    jobs.run_post_scoring(spark, *jobs.table_files(spark, f"{data_dir}/posts.parquet"), f"{work}/model", f"{work}/checkpoint", f"{work}/predictions")
    return jobs.read_predictions(spark, f"{work}/predictions")


def streaming_flight_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-delay predictions for flights as they arrive, by a forest fitted on earlier years."""
    work = fresh_dir(spark, "flight_scoring")
    save_forest(spark, data_dir, f"{work}/model")
    jobs.run_flight_scoring(spark, *jobs.table_files(spark, f"{data_dir}/flights.parquet"), f"{work}/model", f"{work}/checkpoint", f"{work}/predictions")
    return jobs.read_scored_flights(spark, f"{work}/predictions")


# ------------------------------------------------------------- reference SQL

STREAMING_ROUTE_DELAYS_SQL = """
SELECT ORIGIN, DEST, YEAR, MONTH, count(*) AS flights,
       count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       avg(DEP_DELAY) AS mean_dep_delay
FROM flights GROUP BY ALL
"""


def _word_totals_sql() -> str:
    from weft.plans.ngrams import VALID_NGRAMS_SQL

    return VALID_NGRAMS_SQL + "SELECT word, CAST(sum(count) AS BIGINT) AS total FROM words GROUP BY word"


def _post_scoring_sql() -> str:
    from weft.plans.topics import _NB1_CTE

    sql = _NB1_CTE.replace("dev AS (SELECT doc_id, label FROM docs WHERE split = 'dev')", "dev AS (SELECT doc_id, label FROM docs WHERE split = 'test')")
    return sql + "SELECT doc_id, label, prediction FROM nb"


STREAMING_WORD_COUNTS_SQL = _word_totals_sql()
STREAMING_POST_SCORING_SQL = _post_scoring_sql()
