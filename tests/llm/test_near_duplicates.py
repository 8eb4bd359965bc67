import random
import re

import numpy as np
from pyspark.sql import functions as F

from weft.llm import near_duplicates
from weft.llm.near_duplicates import CHUNK, CHUNKS, _candidate_links, _described, connected_components, document_groups, lookup_keys, near_duplicate_groups


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, percent):
    """doc_id -> (set size, smallest reachable doc_id), comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in docs}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(words, changes, draw):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_same_as_all_pairs(spark, small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, small).collect()}
    assert found == brute_force(docs, 3, 85)


def test_large_group_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    docs = [(i, edited(words, draw.randrange(9), draw)) for i in range(150)] + [(200 + i, " ".join(words)) for i in range(50)]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, kept int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(table, 3, 85).collect()}
    assert found == brute_force(docs, 3, 85)


def test_unlike_documents_are_no_candidates(spark, tmp_path):
    """3,000 sets with a mean similarity of 0.1: many meet under a key, but few signatures are near."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(draw.sample(words, 180)) for _ in range(3000)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = _described(docs, 1).select(F.col("doc_id").alias("id"), "signature", F.explode("keys").alias("key"))
    assert nodes.groupBy("key").count().where("count > 1").count() > 3000
    links = _candidate_links(nodes, 120_000).distinct().collect()
    assert (3000, 0) in {(r.a, r.b) for r in links} and len(links) < 10


def test_large_keys_in_blocks(spark, monkeypatch):
    """Signatures that only a chain of near ones connects, with a key that fills several blocks."""
    monkeypatch.setattr(near_duplicates, "KEY_BLOCK", 4)
    chain = np.zeros((40, CHUNKS * CHUNK), np.uint8)
    for i in range(1, 40):
        chain[i] = chain[i - 1]
        chain[i, [(12 * i + j) % 40 for j in range(12)]] = i
    nodes = spark.createDataFrame([(i, bytearray(row.tobytes()), 5) for i, row in enumerate(chain)], "id long, signature binary, key long")
    links = _candidate_links(nodes, 40).collect()
    group = list(range(40))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert set(group) == {0}


def test_very_long_text(spark):
    words = [f"w{i}" for i in range(700_000)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:-9])), (3, " ".join(words[:300_000])), (4, "short")]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_odd_rows(spark):
    docs = [(5, "A b"), (4, "a B "), (3, "a b c"), (2, None), (1, ""), (0, " \n"), (None, "a b"), (None, "alone"), (7, "x y z"), (7, "x y q"), (8, "a b")]
    found = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 1, 4, False), (4, 1, 4, True), (3, 1, 3, True), (2, 0, 2, True), (1, 0, 1, True), (0, 0, 0, True)]
        + [(None, 1, 4, False), (None, 1, None, True), (7, 1, 7, True), (7, 1, 7, True), (8, 1, 4, False)],
        key=str,
    )
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fifteen_differences_are_always_found():
    draw = np.random.default_rng(3)
    a = draw.integers(0, 1 << 16, (500, CHUNKS * CHUNK)).astype(np.uint64)
    b = a.copy()
    for row in b:
        row[draw.choice(CHUNKS * CHUNK, 15, replace=False)] ^= np.uint64(1)
    assert (lookup_keys(a) == lookup_keys(b)).any(axis=1).all()


def test_components_of_a_long_chain(spark, tmp_path):
    links = [(i, i + 1) for i in range(100)] + [(300, 301), (302, 301), (500, 500)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "rounds")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(101)] + [(300, 300), (301, 300), (302, 300)]
