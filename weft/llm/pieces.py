"""SentencePiece encoding that knows where each piece stands in the source text.

The text is normalised here, with the character map that the model carries: at
each place the longest known prefix is replaced, and every byte of the result
remembers the source byte it comes from. The library then only splits the
normalised text, and each piece is projected back to a span of source bytes.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from weft.session import read_table, ship_package

SPACE = "▁"
_SPACE_BYTES = np.frombuffer(SPACE.encode(), np.uint8)
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class CharacterMap:
    """Longest-prefix replacement with a model's compiled character map.

    The map is a double-array trie in 32-bit units, preceded by its size in
    bytes and followed by the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        # bit 9 says that the offset counts in steps of 256
        return (unit >> 10) << (8 if unit & 0x200 else 0)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known prefix of ``text[at:]`` and its replacement."""
        found, units = None, self.units
        node = self._children(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            if node >= len(units) or units[node] & 0x800000FF != text[end]:
                break
            unit = units[node]
            node ^= self._children(unit)
            if unit & 0x100:
                start = units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(0, start)]
        return found


class Encoded(NamedTuple):
    """Piece ids and the source bytes [start, end) of each piece."""

    ids: list[int]
    starts: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes exactly as the library does with the same model, and adds spans."""

    MOST_SEGMENTS = 600_000

    def __init__(self, model: bytes) -> None:
        self.full = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        self.rules = type(proto.normalizer_spec)()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", b"", False, False
        self.splitter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Without a piece that goes on after a space, text between spaces is encoded on its own.
        self.apart = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        kinds = type(proto.pieces[0])
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.UNKNOWN else len(p.piece.encode()) for p in proto.pieces])
        self.known: dict[str, list[int]] = {}

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is split, and for each of its bytes, and its end, the source byte."""
        source = text.encode()
        if not source:
            return "", np.zeros(1, np.int64)
        if self.map is None:
            out = np.frombuffer(source, np.uint8)
            origin = np.arange(len(out))
        else:
            out, origin = self._mapped(source)
        if self.rules.remove_extra_whitespaces:
            space = out == 32
            kept = ~space
            kept[1:] |= ~space[:-1]  # the first space of a run stays, except at either end
            words = np.flatnonzero(~space)
            kept[words[-1] + 1 if len(words) else 0 :] = False
            out, origin = out[kept], origin[kept]
        if not len(out):
            return "", np.array([len(source)])
        if self.rules.add_dummy_prefix:
            out, origin = np.append(np.uint8(32), out), np.append(origin[0], origin)
        width = np.where(out == 32, len(_SPACE_BYTES), 1) if self.rules.escape_whitespaces else np.ones(len(out), np.int64)
        normal = out.tobytes().decode()
        return normal.replace(" ", SPACE) if self.rules.escape_whitespaces else normal, np.append(np.repeat(origin, width), len(source))

    def _mapped(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        parts, origin, at = [], [], 0
        while at < len(source):
            if found := self.map.longest(source, at):
                length, new = found
                origin += [at] * len(new)
            else:
                length = 1
                while at + length < len(source) and source[at + length] & 0xC0 == 0x80:
                    length += 1
                new = source[at : at + length]
                origin += range(at, at + length)
            parts.append(new)
            at += length
        return np.frombuffer(b"".join(parts), np.uint8), np.array(origin, np.int64)

    def encode(self, text: str | None) -> Encoded:
        """The ids of ``text`` and their spans; nothing for null or empty text."""
        normal, origin = self.normalised(text or "")
        segments = _SEGMENT.findall(normal) if self.apart else [normal] if normal else []
        ids: list[int] = []
        for segment in segments:
            found = self.known.get(segment)
            if found is None:
                found = self.splitter.encode(segment)
                if len(self.known) >= self.MOST_SEGMENTS:
                    self.known = {}
                if len(segment) < 64:
                    self.known[segment] = found
            ids += found
        lengths = self.lengths[ids]
        if ids and lengths.min() == 0:
            lengths = self._unknown(normal)
        ends = np.cumsum(lengths)
        return Encoded(ids, origin[ends - lengths], origin[ends])

    def _unknown(self, normal: str) -> np.ndarray:
        """Lengths of the pieces when some are unknown characters, as the library reports them."""
        pieces = self.splitter.encode(normal, out_type="immutable_proto").pieces
        return np.array([len(normal[p.begin : p.end].encode()) for p in pieces])


@functools.cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python process, so segments stay known between them."""
    return PieceEncoder(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """A struct with the ids of each text and the source bytes [start, end) of each piece."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        for texts in batches:
            yield pd.DataFrame([encoder.encode(t) for t in texts], columns=["ids", "starts", "ends"])

    return F.pandas_udf(encode, "ids array<int>, starts array<int>, ends array<int>")(text)


def piece_digests(text: Column, model: bytes) -> Column:
    """A struct that sums up the encoding of each text without returning all of it.

    Holds the number of ids, a digest of the ids, a digest of the text that the
    library decodes from them, and the number of source bytes the pieces cover.
    """

    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model)
        names = [str(i) for i in range(encoder.full.get_piece_size())]
        for texts in batches:
            rows = []
            for text in texts:
                ids, starts, ends = encoder.encode(text)
                listed = ",".join(map(names.__getitem__, ids))
                decoded = encoder.full.decode(ids) if ids else ""
                rows.append((len(ids), _sha256(listed), _sha256(decoded), int((ends - starts).sum())))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long"
    return F.pandas_udf(digest, kind)(text)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is encoded and what its ids decode to."""
    ship_package(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return read_table(spark, data_dir, "documents").select("doc_id", piece_digests(F.col("text"), model).alias("found")).select("doc_id", "found.*")
