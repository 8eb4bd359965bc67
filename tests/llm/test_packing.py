import os
import random
import zlib
from collections import defaultdict, deque

import numpy as np
import pytest
from tokenizers import Tokenizer

from weft.llm import packing
from weft.llm.packing import WINDOW, WordTokenizer, fill_windows, pack_documents, packed_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_same_ids_as_whole_texts(path):
    odd = [" ", "\n", "\t", "\x1c", "\x85", "　", "é", "́", "Σ", "İ", "漢字", "🎉", "12", "'s", "don't", "<|endoftext|>", "\x00", "The", "&", ",", "word", "_", "=", "̸"]
    draw, whole = random.Random(3), Tokenizer.from_file(path)
    texts = ["".join(draw.choices(odd, k=draw.randrange(20))) for _ in range(2000)]
    with open(path, encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    for text in texts:
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


def check_packing(pieces, ids):
    """Every id lies in one piece, and windows have no gaps."""
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_window[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    assert by_doc.keys() == ids.keys()
    for group, place in ((by_doc, "start"), (by_window, "offset")):
        for own in group.values():
            at = 0
            for p in sorted(own, key=lambda p: p[place]):
                assert p[place] == at and p.length > 0
                at += p.length
            assert at == p.doc_tokens if place == "start" else at <= WINDOW
    return [sum(p.length for p in own) for own in by_window.values()]


def test_whole_table(spark, path, small):
    whole = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    ids = {r.doc_id: np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in docs}
    filled = check_packing(packed_documents(spark, small).collect(), ids)
    assert sum(n < WINDOW for n in filled) <= 1


def test_lanes_and_odd_rows(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 3000)
    rows = [(i, "word " * (i * 7 % 900), f"s{i % 3}", 1) for i in range(60)] + [(100, None, None, 1), (101, "", "s0", 1), (102, "word " * 9000, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lane int")
    word = Tokenizer.from_file(path).encode("word", add_special_tokens=False).ids
    ids = {i: np.array(word * len((t or "").split()) + [1], "<u4") for i, t, *_ in rows}
    check_packing(pack_documents(docs, path).collect(), ids)
    check_packing(pack_documents(docs, path, mixture={"s0": 0.5, "s1": 0.5}).collect(), ids)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_windows_keep_the_mixture():
    queues = {"a": deque((i, 500) for i in range(600)), "b": deque((i, 90) for i in range(1200))}
    used = defaultdict(lambda: defaultdict(int))
    names = {500: "a", 90: "b"}
    lengths = {(s, i): n for s, q in queues.items() for i, n in q}
    shares = {"a": 0.75, "b": 0.25}
    marked = {s: deque(((s, i), n) for i, n in q) for s, q in queues.items()}
    for (source, i), _, length, window, _ in fill_windows(marked, shares, {"b": 300.0}, 2048, 64):
        assert names[lengths[source, i]] == source
        used[window][source] += length
    running = 0
    for window in range(150):
        running += used[window]["b"]
        # what b had over from before is served, and later windows stay on target
        assert abs(running - 300 - 0.25 * 2048 * (window + 1)) <= 400
