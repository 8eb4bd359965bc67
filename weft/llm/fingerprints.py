"""Document fingerprints as threshold-scaled sketches.

Of all hashes of a text's 16-byte shingles, the sketch keeps those below a fixed
share of the hash range. Its size follows the text's, so the shared part of two
sketches estimates how much of a short text a long one contains, and the sketch
of two texts together is the union of their sketches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.words import BYTE_VALUES, mixed, text_bytes
from weft.session import read_table, ship_package

#: One hash in this many is kept.
SCALE = 16
_DIGITS = 8
_LIMIT = (1 << 4 * _DIGITS) // SCALE
_STEP = int(mixed(np.array([7], np.uint64))[0]) | 1
_FEW_BYTES = 1 << 20


def _shingle_hashes(data: np.ndarray, size: int = 16) -> np.ndarray:
    """A 32-bit hash for the ``size`` bytes (a power of two) from each place on, A-Z in lower case."""
    hashes, width = BYTE_VALUES[data], 1
    while width < size and len(hashes) > width:
        hashes = hashes[:-width] + hashes[width:] * np.uint64(pow(_STEP, width, 1 << 64))
        width *= 2
    return mixed(hashes) >> np.uint64(32)


def _sketches(texts: list[str]) -> list[frozenset[int]]:
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    if len(data) < 16:
        return [_smallest(t) for t in texts]
    hashes = _shingle_hashes(data)
    low = np.flatnonzero(hashes < _LIMIT)
    owner = np.searchsorted(offsets, low, side="right") - 1
    whole = low + 16 <= offsets[owner + 1]  # not one that runs into the next text
    low, owner = low[whole], owner[whole]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = hashes[low].tolist()
    return [frozenset(found[a:b]) or _smallest(t) for t, a, b in zip(texts, ends[:-1], ends[1:])]


def _smallest(text: str) -> frozenset[int]:
    """The least shingle hash alone, for a text too short to have one below the limit."""
    data = np.frombuffer(text.encode(), np.uint8)
    return frozenset(_shingle_hashes(data).min(keepdims=True).tolist()) if len(data) else frozenset()


def sketches(texts: list[str | None]) -> list[frozenset[int]]:
    """The sketch of each text; empty for a null or empty text, never for another."""
    out: list[frozenset[int]] = []
    texts = [t or "" for t in texts]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > _FEW_BYTES or i + 1 == len(texts):
            out += _sketches(texts[start : i + 1])
            start, size = i + 1, 0
    return out


def written(sketch: frozenset[int]) -> str:
    """A sketch as a string: eight hexadecimal digits for each hash, in rising order."""
    return "".join(f"{h:08x}" for h in sorted(sketch))


def containment(a: frozenset[int], b: frozenset[int]) -> float:
    """Estimated share of the smaller text that the other contains; 1 for two empty texts.

    Depends on the sketches alone. Texts of some 150 bytes or more have hashes to
    compare; a shorter one is sure to match only an equal text.
    """
    if not a or not b:
        return float(a == b)
    return len(a & b) / min(len(a), len(b))


def fingerprint(text: Column) -> Column:
    """The written sketch of each text."""

    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([written(s) for s in sketches(texts.tolist())])

    return F.pandas_udf(sketch, "string")(text)


def with_following(docs: DataFrame, tasks: int) -> DataFrame:
    """``doc_id`` and ``text`` in runs by falling doc_id, each run closed by the row that follows it.

    Adds ``run`` and ``extra``, true for the closing row, which also is the first
    of the run after (of the first run, for the last one). Every partition holds
    whole runs in order, so neighbours meet after one shuffle and no task sees
    more than its share. Rows without a doc_id come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (-F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))).alias("order"))
    cuts = sorted(set(docs.approxQuantile("order", [i / tasks for i in range(1, tasks)], 0.1 / tasks))) if tasks > 1 else []
    if cuts:
        docs = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="order", outputCol="run").transform(docs)
    else:
        docs = docs.withColumn("run", F.lit(0.0))
    firsts = docs.groupBy("run").agg(F.min("order").alias("order")).orderBy("run").collect()  # one row per run
    closes = [(now["order"], before["run"]) for before, now in zip(firsts, firsts[1:] + firsts[:1])]
    if not closes:
        return docs.withColumn("extra", F.lit(False))
    closing = F.broadcast(docs.sparkSession.createDataFrame(closes, "order double, closes double"))
    both = F.array(F.struct("run", F.lit(False).alias("extra")), F.struct(F.col("closes").alias("run"), F.lit(True).alias("extra")))
    own = F.array(F.struct("run", F.lit(False).alias("extra")))
    return (
        docs.join(closing, "order", "left")
        .withColumn("place", F.explode(F.when(F.col("closes").isNull(), own).otherwise(both)))
        .select("doc_id", "text", "order", "place.run", "place.extra")
        .repartition(tasks, "run")
        .sortWithinPartitions("run", "extra", "order", F.desc("doc_id"), "text")
    )


def compare_with_edits(docs: DataFrame, tasks: int) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends like the next document.

    The edit replaces the last third of a text by as much of the start of the
    document with the next smaller doc_id. Shows how a fingerprint holds up
    against edits (``near_edited``) and against unrelated text (``near_next``).
    A null text counts as empty. A document that is alone is its own next one.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            pairs = []
            for row in zip(batch["doc_id"], batch["text"], batch["run"], batch["extra"]):
                if last is not None and last[2] == row[2] and not last[3]:
                    pairs.append((last[0], last[1], row[1]))
                last = row
            for at in range(0, len(pairs), 500):
                yield _compared(pairs[at : at + 500])

    kind = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_following(docs, tasks).select("doc_id", "text", "run", "extra").mapInPandas(compare, kind)


def _compared(pairs: list[tuple]) -> pd.DataFrame:
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for _, text, after in pairs]
    own, other = sketches([text for _, text, _ in pairs]), sketches(edited)
    # mostly the next row's own sketch, but for the end of a run
    following = [b if after == text else sketches([after])[0] for (_, _, after), (_, text, _), b in zip(pairs, pairs[1:], own[1:])]
    following += sketches([pairs[-1][2]])
    return pd.DataFrame(
        {
            "doc_id": pd.array([i for i, _, _ in pairs], "Int64"),
            "n_chars": [len(text) for _, text, _ in pairs],
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": [written(s) for s in own],
            "edited_fingerprint": [written(s) for s in other],
            "near_edited": [containment(a, b) for a, b in zip(own, other)],
            "near_next": [containment(a, b) for a, b in zip(own, following)],
        }
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with the next document."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    return compare_with_edits(docs, 2 * docs.rdd.getNumPartitions())
