"""A hierarchical Pitman-Yor language model, trained and applied in parallel.

Every word is drawn in the restaurant of its context. A context restaurant
draws new tables from a parent that it shares with similar contexts, and all
parents draw from one root. The context is the word before, hashed into 256
restaurants for each of 256 classes of word endings; a class is the parent. So
totals by context are small, however large the corpus, and all that depends on
a word sits in the one shard that owns the word.

The seating is sampled by Gibbs: all customers of a restaurant who eat the same
dish get up and are seated anew, given all others. Only their number of tables
matters to others, so that is what is drawn and kept. Probabilities are averaged
over several sampled seatings.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.words import parts, word_hashes
from weft.session import fresh_dir, read_table, ship_package

DISCOUNT = 0.8
STRENGTH = 1.0
#: Seatings that are sampled and thrown away first, and seatings that are averaged.
WARM_UP, SAMPLES = 1, 3
#: Groups of at most so many customers are seated by the exact distribution.
EXACT = 1024
#: Weights that are held at once while groups are seated.
_WEIGHTS = 1 << 20
#: Bytes of text for each shard of the model.
SHARD_BYTES = 16 << 20
#: Tokens that one task scores against a shard before the shard is used by more tasks.
SHARD_TOKENS = 8 << 20
_PART_TOKENS = 3 << 20
_MERGED = 64
# A key holds 48 bits of the word's hash, 8 bits of the class and 8 bits of the context within it.
_LEVELS = (0, 8, 16)
_CONTEXTS = np.uint64(0xFFFF)
_END = np.uint64(0)


def _packed(values: np.ndarray) -> bytes:
    """An array in few bytes: equal bytes of neighbouring values come together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "u8"), dtype=np.uint64)


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every token, each text closed by one end token, and the token's text."""
    words, owner, endings = word_hashes(texts)
    n = len(texts)
    tokens, before = np.full(len(words) + n, _END), np.zeros(len(words) + n, np.uint64)
    at = np.arange(len(words)) + owner
    tokens[at] = words
    before[at] = (endings >> np.uint64(56) << np.uint64(8)) | (words >> np.uint64(56))
    # the token before a text's first one is the end of another text
    before = np.roll(before, 1)
    before[0] = 0
    texts_of = np.repeat(np.arange(n), np.bincount(owner, minlength=n) + 1)
    return (tokens & ~_CONTEXTS) | before, texts_of


def _shard_slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The shard of each stretch of sorted keys; all keys of a word are in one shard."""
    owner = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    edges = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(keys))
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(owner[a]), slice(a, b)


def _token_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, document index and document ids of a few million tokens at a time."""
    keys, owner, ids = [], [], []
    for batch in parts(batches, "text"):
        k, o = token_keys(batch.column("text"))
        keys.append(k)
        owner.append(o + sum(map(len, ids)))
        ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
        if sum(map(len, keys)) > _PART_TOKENS:
            yield np.concatenate(keys), np.concatenate(owner), np.concatenate(ids)
            keys, owner, ids = [], [], []
    if keys:
        yield np.concatenate(keys), np.concatenate(owner), np.concatenate(ids)


def count_tokens(docs: DataFrame, shards: int) -> DataFrame:
    """Training counts by shard: sorted keys and how often each occurs, packed.

    Partial tables are merged 64 at a time, so no task holds more than that,
    and a word that fills the corpus adds at most one row per context to each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, _ in _token_parts(batches):
            keys, counts = np.unique(keys, return_counts=True)
            found = [(s, _packed_keys(keys[at]), _packed(counts[at])) for s, at in _shard_slices(keys, shards)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["shard", "keys", "counts"])

    def merge(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpacked_keys(x) for x in rows["keys"]])
        keys, at = np.unique(keys, return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([_unpacked(x, "i8") for x in rows["counts"]])).astype(np.int64)
        words = len(np.unique(keys >> np.uint64(16)))
        row = (*group, counts.sum(), words, _packed_keys(keys), _packed(counts))
        return pd.DataFrame([row], columns=["shard", "part", "tokens", "words", "keys", "counts"])

    left = docs.rdd.getNumPartitions()
    counts = docs.mapInArrow(count, "shard long, keys binary, counts binary").withColumn("part", F.spark_partition_id().cast("long"))
    while True:
        left = -(-left // _MERGED)
        counts = counts.withColumn("part", F.floor(F.col("part") / _MERGED)).groupBy("shard", "part")
        counts = counts.applyInPandas(merge, "shard long, part long, tokens long, words long, keys binary, counts binary")
        if left <= 1:
            return counts


@functools.cache
def _arrangements() -> list[np.ndarray]:
    """For each number of customers up to ``EXACT``, the log weight of 1, 2, ... tables when a new table weighs 1."""
    found = [np.zeros(0), np.zeros(1)]
    for n in range(1, EXACT):
        opened = np.append(-np.inf, found[n])
        joined = np.append(found[n] + np.log(n - DISCOUNT * np.arange(1, n + 1)), -np.inf)
        found.append(np.logaddexp(opened, joined))
    return found


def _many_tables(n: np.ndarray, a: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Numbers of tables for groups of more than ``EXACT`` customers.

    Tables are like Poisson many draws of a size, given that the sizes sum to n.
    One large table takes what the others leave, and the sizes of the others
    fade just so fast that n is what they are expected to sum to.
    """
    low, high = np.zeros(len(n)), np.ones(len(n))
    for _ in range(60):
        fade = (low + high) / 2
        over = a * (1 - fade) * fade ** (DISCOUNT - 1) > n
        low, high = np.where(over, fade, low), np.where(over, high, fade)
    fade = (low + high) / 2
    mean = a / DISCOUNT * (1 - fade**DISCOUNT)
    total = a * (1 - fade) * fade ** (DISCOUNT - 1)
    spread = total * (1 + (1 - DISCOUNT) * (1 - fade) / fade)
    normal = mean + np.sqrt(np.maximum(mean - total**2 / spread, 0)) * random.standard_normal(len(n))
    few = mean < 100
    return np.clip(1 + np.where(few, random.poisson(np.where(few, mean, 0)), np.rint(normal)), 1, n).astype(np.int64)


def seat(customers: np.ndarray, appeal: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Gibbs draws of the numbers of tables, for groups of customers who eat the same dish.

    ``appeal`` is the weight of a new table in each group. All customers of a
    group get up and are seated anew at once, given all other groups. Up to
    ``EXACT`` customers the number of tables has its exact distribution; beyond,
    its mean is right to within one in a hundred.
    """
    tables = np.ones(len(customers), np.int64)
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, start, stop in zip(sizes.tolist(), starts, np.append(starts[1:], len(order))):
        if n > EXACT:
            rest = order[start:]
            tables[rest] = _many_tables(customers[rest], appeal[rest], random)
            break
        step = max(1, _WEIGHTS // n)
        for at in range(start, stop if n > 1 else start, step):
            some = order[at : min(at + step, stop)]
            weights = _arrangements()[n] + np.log(appeal[some])[:, None] * np.arange(n)
            weights = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            tables[some] = 1 + (weights < (random.random(len(some)) * weights[:, -1])[:, None]).sum(axis=1)
    return tables


class Totals:
    """Customers and tables of every restaurant, by level (context, class, root) and sample."""

    def __init__(self, rows: list, samples: int, words: int) -> None:
        self.words = words
        self.customers = [np.zeros((1 << 16 >> shift, samples)) for shift in _LEVELS]
        self.tables = [np.zeros((1 << 16 >> shift, samples)) for shift in _LEVELS]
        for row in rows:
            self.customers[row["level"]][row["place"]] = row["customers"]
            self.tables[row["level"]][row["place"]] = row["tables"]

    def probability(self, level: int, sample: int, place: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Predictive probability of dishes with so many customers and tables at ``place``."""
        own, all_tables = self.customers[level][place, sample], self.tables[level][place, sample]
        return (customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * all_tables) * parent) / (STRENGTH + own)


class Shard:
    """All that the model knows of the words of one shard.

    ``keys`` holds the sorted keys of each level, ``tables`` the numbers of
    tables by level and sample.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.up = [keys], []
        self.counts = counts
        for _ in _LEVELS[1:]:
            above, up = np.unique(self.keys[-1] >> np.uint64(8), return_inverse=True)
            self.keys.append(above)
            self.up.append(up)
        self.places = [(k & (_CONTEXTS >> np.uint64(shift))).astype(np.int64) for k, shift in zip(self.keys, _LEVELS)]
        self.tables = [np.ones((len(k), 1), np.int64) for k in self.keys]

    def customers(self, level: int, sample: int) -> np.ndarray:
        """The counts at the lowest level; above, the tables of the level below."""
        if level == 0:
            return self.counts
        return np.bincount(self.up[level - 1], weights=self.tables[level - 1][:, sample]).astype(np.int64)

    def probabilities(self, totals: Totals, sample: int) -> list[np.ndarray]:
        """The probability of every key at each level under one seating."""
        found = [np.full(len(self.keys[-1]), 1 / (totals.words + 1))]
        for level in (2, 1, 0):
            parent = found[0] if level == 2 else found[0][self.up[level]]
            found.insert(0, totals.probability(level, sample, self.places[level], self.customers(level, sample), self.tables[level][:, sample], parent))
        return found

    def sample(self, totals: Totals, seed: int) -> None:
        """Replaces the seating by sampled ones; ``totals`` are those of the seating before."""
        random, kept = np.random.default_rng(seed), []
        self.tables = [t[:, -1:] for t in self.tables]
        for _ in range(WARM_UP + SAMPLES):
            found = self.probabilities(totals, -1)
            for level in (0, 1, 2):
                parent = found[level + 1] if level == 2 else found[level + 1][self.up[level]]
                appeal = (STRENGTH + DISCOUNT * totals.tables[level][self.places[level], -1]) * parent
                self.tables[level] = seat(self.customers(level, 0), appeal, random)[:, None]
            kept.append(self.tables)
            self.tables = list(self.tables)
        self.tables = [np.concatenate([k[level] for k in kept[WARM_UP:]], axis=1) for level in range(len(_LEVELS))]

    def totals(self) -> pd.DataFrame:
        """What this shard adds to the customers and tables of every restaurant."""
        frames = []
        for level, place in enumerate(self.places):
            used, at = np.unique(place, return_inverse=True)
            sums = [np.zeros((len(used), self.tables[level].shape[1])) for _ in range(2)]
            for s in range(sums[0].shape[1]):
                sums[0][:, s] = np.bincount(at, weights=self.customers(level, s))
                sums[1][:, s] = np.bincount(at, weights=self.tables[level][:, s])
            frames.append(pd.DataFrame({"level": level, "place": used, "customers": list(sums[0]), "tables": list(sums[1])}))
        return pd.concat(frames)


def _shard(row) -> Shard:
    shard = Shard(_unpacked_keys(row.keys), _unpacked(row.counts, "i8"))
    if row.tables is not None:
        shard.tables = [_unpacked(t, "i8").reshape(len(k), -1) for t, k in zip(row.tables, shard.keys)]
    return shard


_MODEL = "shard long, tokens long, words long, keys binary, counts binary, tables array<binary>"


def _totals(model: DataFrame, samples: int, words: int) -> Totals:
    """Sums over all shards: at most one row per restaurant reaches the driver."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _shard(row).totals()

    rows = model.mapInPandas(add, "level int, place int, customers array<double>, tables array<double>")
    sums = [F.array(*[F.sum(F.col(c)[s]) for s in range(samples)]).alias(c) for c in ("customers", "tables")]
    return Totals(rows.groupBy("level", "place").agg(*sums).collect(), samples, words)


class LanguageModel:
    """A trained model: its shards as a table, and the totals of its restaurants."""

    def __init__(self, shards: DataFrame, n_shards: int, totals: Totals, tokens: int) -> None:
        self.shards, self.n_shards, self.totals, self.tokens = shards, n_shards, totals, tokens

    @staticmethod
    def train(docs: DataFrame, folder: str, n_shards: int, rounds: int = 2) -> LanguageModel:
        """Counts the tokens of ``docs``, then samples seatings.

        Within a round every shard sees the other shards as they were before it.
        Tables are written below ``folder``.
        """
        spark = docs.sparkSession
        counts = count_tokens(docs, n_shards).drop("part").withColumn("tables", F.lit(None).cast("array<binary>"))
        counts.write.parquet(f"{folder}/0")
        model = spark.read.schema(_MODEL).parquet(f"{folder}/0")

        sizes = model.agg(F.sum("tokens"), F.sum("words")).first()
        tokens, words = sizes[0] or 0, sizes[1] or 0
        totals = _totals(model, 1, words)
        for number in range(1, rounds + 1):
            _sampled(model, totals, number).write.parquet(f"{folder}/{number}")
            model = spark.read.schema(_MODEL).parquet(f"{folder}/{number}")
            totals = _totals(model, SAMPLES, words)
        return LanguageModel(model, n_shards, totals, tokens)

    def score(self, docs: DataFrame) -> DataFrame:
        """Log probabilities (base 10) of whole texts, one row per doc_id.

        Returns doc_id, n_tokens, n_known, base_score (a smoothed unigram model)
        and score. Tokens travel to the shard of their word in parts of a few
        million, and each shard answers a part with one packed row of sums.
        """
        n_shards, totals, tokens = self.n_shards, self.totals, self.tokens

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = TaskContext.get().partitionId() << 32
            for part, (keys, owner, ids) in enumerate(_token_parts(batches), task):
                order = np.argsort(keys, kind="stable")
                keys, owner = keys[order], owner[order]
                rows = []
                for shard, at in _shard_slices(keys, n_shards):
                    found, runs = np.unique(keys[at], return_counts=True)
                    here, local = np.unique(owner[at], return_inverse=True)
                    rows.append((shard, part, _packed_keys(found), _packed(runs.astype("u4")), _packed(local.astype("u4")), _packed(ids[here].astype("i8"))))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["shard", "part", "keys", "runs", "owner", "ids"])

        def look_up(_: tuple, sent: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            shard = _shard(next(held.itertuples())) if len(held) else Shard(np.zeros(0, np.uint64), np.zeros(0, np.int64))
            scorer = _Scorer(shard, totals, tokens)
            sums = [(row.part, row.ids, _packed(scorer.sums(row).ravel())) for row in sent.itertuples()]
            return pd.DataFrame(sums, columns=["part", "ids", "sums"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            ids, at = np.unique(np.concatenate([_unpacked(x, "i8") for x in rows["ids"]]), return_inverse=True)
            sums = np.concatenate([_unpacked(x, "f8").reshape(-1, len(_SUMS)) for x in rows["sums"]])
            return pd.DataFrame({"doc_id": ids} | {c: np.bincount(at, weights=sums[:, i]) for i, c in enumerate(_SUMS)})

        sent = docs.mapInArrow(send, "shard long, part long, keys binary, runs binary, owner binary, ids binary")
        # a shard whose words fill the corpus is used by several tasks
        turns = self.shards.select("shard", (F.floor(F.col("tokens") / SHARD_TOKENS) + 1).alias("turns"))  # a number per shard
        sent = sent.join(F.broadcast(turns), "shard", "left").withColumn("turn", F.pmod(F.xxhash64("part"), F.coalesce("turns", F.lit(1))))
        held = self.shards.join(F.broadcast(turns.withColumnRenamed("shard", "own")), F.col("shard") == F.col("own"))
        held = held.select(F.col("shard").alias("shard"), "keys", "counts", "tables", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
        sums = sent.groupBy("shard", "turn").cogroup(held.groupBy("shard", "turn")).applyInPandas(look_up, "part long, ids binary, sums binary")
        sums = sums.groupBy("part").applyInPandas(add, "doc_id long, " + ", ".join(f"{c} double" for c in _SUMS))
        total = sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in _SUMS])
        return total.withColumns({c: F.col(c).cast("long") for c in ("n_tokens", "n_known")})


_SUMS = ("n_tokens", "n_known", "base_score", "score")


def _sampled(model: DataFrame, totals: Totals, number: int) -> DataFrame:
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                shard = _shard(row)
                shard.sample(totals, seed=row.shard * 1000 + number)
                tables = [_packed(np.ascontiguousarray(t).ravel()) for t in shard.tables]
                yield pd.DataFrame([(row.shard, row.tokens, row.words, row.keys, row.counts, tables)], columns=list(batch))

    return model.mapInPandas(sample, _MODEL)


class _Scorer:
    """Scores tokens against one shard."""

    def __init__(self, shard: Shard, totals: Totals, tokens: int) -> None:
        self.shard, self.totals, self.tokens = shard, totals, tokens
        self.samples = totals.tables[0].shape[1]
        self.counts = np.bincount(shard.up[1][shard.up[0]], weights=shard.counts) if len(shard.counts) else np.zeros(0)
        self.customers = [np.stack([shard.customers(level, s) for s in range(shard.tables[level].shape[1])], axis=1) for level in range(len(_LEVELS))]

    def _known(self, level: int, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        """``values`` of the given keys, and zero for keys that the shard does not hold."""
        own = self.shard.keys[level]
        if not len(own):
            return np.zeros((len(keys), *values.shape[1:]))
        at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        hit = own[at] == keys
        return values[at] * hit.reshape(-1, *[1] * (values.ndim - 1))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each key, averaged over the sampled seatings."""
        mean = np.zeros(len(keys))
        wanted = [keys >> np.uint64(shift) for shift in _LEVELS]
        held = [(self._known(i, k, self.customers[i]), self._known(i, k, self.shard.tables[i])) for i, k in enumerate(wanted)]
        for s in range(self.samples):
            found = np.full(len(keys), 1 / (self.totals.words + 1))
            for level in (2, 1, 0):
                place = (wanted[level] & (_CONTEXTS >> np.uint64(_LEVELS[level]))).astype(np.int64)
                customers, tables = held[level]
                found = self.totals.probability(level, s, place, customers[:, min(s, customers.shape[1] - 1)], tables[:, min(s, tables.shape[1] - 1)], found)
            mean += found / self.samples
        return np.log10(mean)

    def sums(self, row) -> np.ndarray:
        """A row of sums for each document that a packed row of tokens names."""
        keys, runs, owner = _unpacked_keys(row.keys), _unpacked(row.runs, "u4"), _unpacked(row.owner, "u4")
        counts = self._known(2, keys >> np.uint64(16), self.counts)
        base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.totals.words + 1)))
        columns = (np.ones(len(keys)), counts > 0, base, self.log_probabilities(keys))
        return np.stack([np.bincount(owner, weights=np.repeat(c, runs)) for c in columns], axis=1)


def score_held_out(docs: DataFrame, held_out) -> DataFrame:
    """Scores all ``docs`` with a model that learns from those where ``held_out`` is false.

    Takes doc_id and text; a null text is empty and has only its end token. Rows
    without a doc_id teach the model but have no score of their own; rows that
    repeat one are scored together. Words are told apart by 48 bits of a hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    learned = docs.where("not held_out").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text")
    model = LanguageModel.train(learned, fresh_dir(spark, "language-model"), size // SHARD_BYTES + 1)
    scores = model.score(docs.where("doc_id is not null").select("doc_id", "text"))
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability and perplexity of every document; a tenth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_held_out(read_table(spark, data_dir, "documents"), held_out)
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", perplexity.alias("perplexity")
    )
