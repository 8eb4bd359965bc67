"""64-bit hashes for the words and word shingles of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Everything works on the UTF-8 bytes of a whole Arrow batch with numpy, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatters unsigned 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: One random value per byte, the same for a letter in either case.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def parts(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows again in batches with at most ``most_bytes`` of text, or one row.

    Nulls in ``column`` become empty strings.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word in order: its hash, the index of its text, and a hash of its last two bytes."""
    data, offsets = text_bytes(texts)
    inside = ~_WHITE[data]
    if not inside.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    letters = data[inside]
    first = np.flatnonzero(begins[inside])
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.full(lengths.max(), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(BYTE_VALUES[letters] * powers[place], first)
    last = first + lengths - 1
    endings = BYTE_VALUES[letters[last]] + np.where(lengths > 1, BYTE_VALUES[letters[last - 1]] * _STEP, np.uint64(0))
    return mixed(hashes), np.searchsorted(offsets, np.flatnonzero(begins), side="right") - 1, mixed(endings)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles of ``size`` words, and the text's index.

    A text with fewer words has its whole word sequence as its only shingle, and
    one without words has none. Sorted by text, then by value.
    """
    words, owner, _ = word_hashes(texts)
    total, n = np.zeros(len(words), np.uint64), len(words)
    whole = np.ones(n, bool)
    for i in range(min(size, n)):
        same = np.zeros(n, bool)
        same[: n - i] = owner[i:] == owner[: n - i]
        factor = mixed(np.array([i + 1], np.uint64))[0] | np.uint64(1)
        total[: n - i] += np.where(same[: n - i], words[i:] * factor, np.uint64(0))
        whole &= same
    if n < size:
        whole[:] = False
    head = np.ones(n, bool)
    head[1:] = owner[1:] != owner[:-1]
    kept = whole | (head & (np.bincount(owner, minlength=1)[owner] < size if n else head))
    values, owner = mixed(total[kept]), owner[kept]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
