"""From raw documents to training windows: language, duplicates, personal data, packing.

Each stage takes the documents that the one before kept. Results are written as
Parquet between stages, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.language_id import learn_dictionaries, predict_language
from weft.llm.near_duplicates import near_duplicate_groups
from weft.llm.packing import pack_documents
from weft.llm.personal_data import redacted
from weft.session import fresh_dir, read_table, ship_package


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no language clearly fits."""
    ship_package(spark)
    found = predict_language(F.col("text"), learn_dictionaries(docs))
    return docs.where(~found["rejected"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    groups = near_duplicate_groups(docs)
    copies = groups.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by the names of its kinds."""
    ship_package(spark)
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all texts into training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
