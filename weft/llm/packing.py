"""Packing tokenized documents into training windows with a steady source mixture.

Documents are dealt into lanes of similar size. In each lane every source has a
queue, and windows are filled by deficit round-robin: with each window a source
earns tokens by its target proportion and spends them on pieces of its
documents. What it has over or under its due carries on to the next window, and
from one lane to the next.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.session import fresh_dir, read_table, ship_package

WINDOW = 2048
#: A source waits until it has earned this many tokens, so that pieces stay readable.
LEAST_PIECE = 256
#: Tokens that a lane holds on average; a lane is packed in the memory of one task.
LANE_TOKENS = 4 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


class _Words(dict):
    """The ids of each word, found when first asked for."""

    # a word and the ASCII marks after it, which tokenizers of this kind never join
    _MARKED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]*)")

    #: Bytes that an entry takes besides the characters and ids.
    ENTRY_BYTES = 160

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self.tokenizer, self.dtype, self.bytes = tokenizer, dtype, 0
        apart = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("Word", "word", ")", "word)")]
        self.apart = apart[0] == apart[1] and apart[1] + apart[2] == apart[3]

    def __missing__(self, word: str) -> bytes:
        parts = self._MARKED.fullmatch(word) if self.apart else None
        if parts and parts[2] and parts[1].lower().isalpha():
            ids = self[parts[1]] + self[parts[2]]
        elif parts and word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif parts and word.isascii() and word.isalpha():
            # plain lower-case letters pass normaliser and splitter unchanged
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], self.dtype).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        self[word] = ids
        self.bytes += self.ENTRY_BYTES + 4 * len(word) + len(ids)
        return ids

    def forget(self) -> None:
        self.clear()
        self.bytes = 0


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Words repeat far more often than texts, so each distinct word is encoded
    once and remembered; the ids equal those of encoding the whole text. A
    "word" can be a whole sentence where a script has no spaces, so what is
    remembered is limited by bytes.
    """

    MOST_BYTES = 192 << 20

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = _Words(tokenizer, self.dtype)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian integers of ``dtype``; none for null."""
        if self.known.bytes > self.MOST_BYTES:
            self.known.forget()
        return b"".join(map(self.known.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python process, so words stay known between them."""
    return WordTokenizer(definition)


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source`` and the ``ids`` of each document, packed in bytes, with ``end_id`` last."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(definition)
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "source": rows["source"], "ids": [words.encode(t) + end for t in rows["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text").mapInPandas(
        encode, "doc_id long, source string, ids binary"
    )


def fill_windows(queues: dict[str, deque], shares: dict[str, float], due: dict[str, float], window: int, least: int):
    """Deals the documents of all queues into windows.

    ``queues`` holds (document, length) per source, ``shares`` the target
    proportions and ``due`` what each source is owed at the start. Yields
    (document, start, length, window number, offset) without gaps, until every
    queue is empty. When no source is owed a whole piece, the one owed most is
    served ahead of its time.
    """
    due = defaultdict(float, due)
    used = dict.fromkeys(queues, 0)
    number = 0
    while queues:
        for source in queues:
            due[source] += shares.get(source, 0.0) * window
        offset = 0
        while offset < window and queues:
            ready = [s for s in queues if due[s] >= least] or [max(queues, key=lambda s: (due[s], s))]
            for source in ready:
                document, length = queues[source][0]
                start = used[source]
                take = min(window - offset, length - start, max(least, round(due[source])))
                yield document, start, take, number, offset
                offset += take
                due[source] -= take
                used[source] += take
                if used[source] == length:
                    queues[source].popleft()
                    used[source] = 0
                    if not queues[source]:
                        del queues[source]
                if offset == window:
                    break
        number += 1


def pack(documents: DataFrame, folder: str, width: int, mixture: dict[str, float] | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, with its place in a window.

    ``documents`` has doc_id, source and ids (``width`` bytes each), as
    :func:`tokenized` returns them. ``mixture`` names the target proportion of
    each source; by default sources keep their share of all tokens. Every token
    is packed, so the mixture holds as long as the queues last. Only the last
    window of a lane can be short. A null source is a source of its own.
    """
    spark = documents.sparkSession
    documents.withColumn("source", F.coalesce("source", F.lit(""))).write.parquet(f"{folder}/ids")
    documents = spark.read.parquet(f"{folder}/ids").withColumn("tokens", F.length("ids") / width)
    total = documents.agg(F.sum("tokens")).first()[0] or 0
    lanes = int(total // LANE_TOKENS) + 1
    documents = documents.withColumn("lane", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(lanes)))

    held = documents.groupBy("lane", "source").agg(F.sum("tokens").alias("tokens"))
    if mixture is None:
        shares = held.groupBy("source").agg((F.sum("tokens") / F.lit(float(max(total, 1)))).alias("share"))
        held = held.join(shares, "source")
    else:
        known = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        held = held.withColumn("share", F.coalesce(known[F.col("source")], F.lit(0.0)))
    # what earlier lanes owe a source: its share of their tokens, less what they hold of it
    lane_tokens = held.groupBy("lane").agg(F.sum("tokens").alias("lane_tokens"))
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    owed = held.join(lane_tokens, "lane").select(
        F.col("lane").alias("lane"), F.col("source").alias("source"), "share", F.coalesce(F.sum(F.col("share") * F.col("lane_tokens") - F.col("tokens")).over(earlier), F.lit(0.0)).alias("due")
    )

    def pack_lane(key: tuple, rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "ids"], ignore_index=True)
        ids = [np.frombuffer(x, f"<u{width}").astype("<u4") for x in rows["ids"]]
        queues: dict[str, deque] = {}
        for i, source in enumerate(rows["source"]):
            queues.setdefault(source, deque()).append((i, len(ids[i])))
        placed = fill_windows(queues, dict(zip(sources["source"], sources["share"])), dict(zip(sources["source"], sources["due"])), window, LEAST_PIECE)
        pieces = [
            (i, start, length, zlib.crc32(ids[i][start : start + length]), len(ids[i]), (key[0] << 32) + number, offset)
            for i, start, length, number, offset in placed
        ]
        out = pd.DataFrame(pieces, columns=["row", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        out["doc_id"], out["source"] = rows["doc_id"].to_numpy()[out["row"]], rows["source"].to_numpy()[out["row"]]
        return out.drop(columns="row")

    return documents.select("lane", "doc_id", "source", "ids").groupBy("lane").cogroup(owed.groupBy("lane")).applyInPandas(pack_lane, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, mixture: dict[str, float] | None = None) -> DataFrame:
    """Tokenizes ``docs`` with the definition file ``tokenizer`` and packs all of it.

    Takes doc_id, source and text and ignores other columns. A null or empty
    text is a document of one token, ``end_id``. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    width = word_tokenizer(definition).dtype.itemsize
    return pack(tokenized(docs, definition, end_id), fresh_dir(spark, "packing"), width, mixture)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
