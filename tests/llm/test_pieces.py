import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from weft.llm.pieces import CharacterMap, PieceEncoder, document_pieces, encode_pieces

ODD = [" ", "  ", "\n", "\t", "▁", "é", "é", "漢字", "🎉", "\x00", "ﬁ", "<s>", "<0x41>", "word", "a", "1", ".", "　"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_same_ids_as_the_library(model, spark, small):
    encoder, draw = PieceEncoder(model), random.Random(1)
    texts = ["".join(draw.choices(ODD, k=draw.randrange(20))) for _ in range(2000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    for text in texts:
        found = encoder.encode(text)
        assert found.ids == encoder.full.encode(text)
        # the pieces cover the source without gaps
        assert np.array_equal(found.starts[1:], found.ends[:-1])
        assert (found.ends - found.starts).sum() == len(text.encode())


def test_spans_name_the_source_of_each_piece(model):
    encoder = PieceEncoder(model)
    found, source = encoder.encode("Hello big world"), b"Hello big world"
    parts = [source[a:b].decode() for a, b in zip(found.starts, found.ends)]
    assert "".join(parts) == "Hello big world"
    assert [p.strip() for p in parts] == [encoder.full.id_to_piece(i).strip("▁") for i in found.ids]


def compiled_map(rules):
    """A character map whose trie gives each prefix a block of 256 units for its children."""
    prefixes = sorted({key[:n] for key in rules for n in range(len(key) + 1)})
    block = {prefix: 256 * (n + 1) for n, prefix in enumerate(prefixes)}
    units, texts = [0] * (256 * (len(prefixes) + 1)), b""
    for prefix in prefixes:
        own = block[prefix[:-1]] ^ prefix[-1] if prefix else 0
        units[own] = (block[prefix] ^ own) << 10 | (prefix[-1] if prefix else 0)
        if prefix in rules:
            units[own] |= 0x100
            units[block[prefix]] = 0x80000000 | len(texts)
            texts += rules[prefix] + b"\0"
    return struct.pack(f"<{len(units) + 1}I", 4 * len(units), *units) + texts


def test_longest_prefix_and_alignment(model):
    rules = {"ﬁ".encode(): b"fi", b"ab": b"X", b"abcd": b"YYY", b"\t": b" "}
    mapping = CharacterMap(compiled_map(rules))
    assert mapping.longest(b"abcde", 0) == (4, b"YYY")
    assert mapping.longest(b"abcx", 0) == (2, b"X")
    assert mapping.longest(b"xab", 0) is None
    encoder = PieceEncoder(model)
    encoder.map, encoder.rules.remove_extra_whitespaces = mapping, True
    normal, origin = encoder.normalised("  abcé \t ﬁ  ")
    assert normal == "▁Xcé▁fi"
    # three bytes for each space, and both letters come from the ligature's first byte
    assert origin.tolist() == [2] * 3 + [2, 4, 5, 6] + [7] * 3 + [10, 10, 15]


def test_query_and_nulls(spark, model, small):
    rows = document_pieces(spark, small).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len(t.encode()) for i, t in texts.items()}
    docs = spark.createDataFrame([(None, 1), ("", 2), ("a b", 3)], "text string, ids int")
    assert [len(r[0].ids) for r in docs.select(encode_pieces(F.col("text"), model)).collect()] == [0, 0, 2]
