"""Language identification by compression.

A text is compressed once per language, each time with a raw-content zstandard
dictionary made of text in that language. The dictionary that shares most with
the text gives the smallest output, and names its language. A long text is
compressed in pieces that know nothing of each other: else its own beginning
would serve as well as any dictionary, and the languages would draw level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.session import read_table, ship_package

UNKNOWN = "und"
SHORT = 100
#: Bytes that are compressed at a time, each time with the dictionary alone.
PIECE = 4096
RESULT = "lang string, score double, rejected boolean"
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> bytes:
    """Lower-case words separated by single spaces; digits and symbols go."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters.replace(" ", "").isalpha():
        # fractions and raised digits pass as word characters
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    return letters.encode()


def learn_dictionaries(
    labelled: DataFrame, text: str = "text", lang: str = "lang", samples: int = 200, sample_chars: int = 500
) -> dict[str, bytes]:
    """One dictionary per language, the most frequent language first.

    Each is made of at most ``samples`` different texts of the language, picked
    by the hash of the text, and at most ``sample_chars`` characters of each, so what
    reaches the driver is bounded by the number of languages. Rows with a null
    text or language are left out; without any row the result is empty.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    keyed = rows.select("lang", F.substring("text", 1, sample_chars).alias("text"), F.xxhash64("text").alias("key"))
    # copies share a key and count once
    # the lowest keys of each of 64 parts first, so that a frequent language is not ranked by one task
    keys = keyed.select("lang", "key").distinct().withColumn("part", F.pmod("key", F.lit(64)))
    for group in (["lang", "part"], ["lang"]):
        keys = keys.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("key"))).where(F.col("n") <= samples)
    keys = keys.drop("part")
    picked = (
        keyed.join(F.broadcast(keys), ["lang", "key"])
        .groupBy("lang", "n")
        .agg(F.min("text").alias("text"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("n", "text"))).alias("texts"))
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    texts = {r["lang"]: b" ".join(_letters(t["text"]) for t in r["texts"]) for r in picked.collect()}
    return {k: texts[k] for k in sorted(texts, key=lambda k: (-sizes[k], k))}


def predict_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01, level: int = 9) -> Column:
    """A struct with the language of ``text``, a score and whether it is rejected.

    ``score`` is the margin: the share by which the best language compresses
    better than the runner-up, 0 to 1, and does not fade with length. A text is rejected when its margin is
    below ``min_margin``; its ``lang`` still names the best guess. Texts that
    compress to less than ``SHORT`` bytes are not rejected, as a single byte
    decides their margin. Equal sizes go to the language met most often in
    training. A null text or one without letters is ``und``, with score 0, and
    rejected. With a single known language there is no runner-up and the score
    is 1.
    """

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [
            (name, zstandard.ZstdCompressor(level=level, dict_data=_dictionary(raw), write_content_size=False, write_dict_id=False))
            for name, raw in dictionaries.items()
        ]
        for texts in batches:
            yield pd.DataFrame([_smallest(_letters(t), coders, min_margin) for t in texts], columns=["lang", "score", "rejected"])

    return predict(text)


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict:
    # zstandard takes no raw dictionary under eight bytes
    return zstandard.ZstdCompressionDict(raw.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _smallest(letters: bytes, coders: list, min_margin: float) -> tuple[str, float, bool]:
    if not letters or not coders:
        return UNKNOWN, 0.0, True
    pieces = [letters[at : at + PIECE] for at in range(0, len(letters), PIECE)]
    sizes = [sum(len(coder.compress(piece)) for piece in pieces) for _, coder in coders]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    others = sizes[:best] + sizes[best + 1 :]
    margin = (min(others) - sizes[best]) / min(others) if others else 1.0
    return coders[best][0], margin, margin < min_margin and sizes[best] >= SHORT


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document.

    Learns from the documents outside the held-out fifth and predicts from the
    text alone, so the held-out rows measure accuracy.
    """
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
