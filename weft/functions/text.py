"""Tokenisers and text normalisers as Column expressions.

Word characters are Unicode letters, Unicode digits and ``_`` -- the same set a
Unicode-aware ``\\w`` matches -- spelled out as classes because Java's ``\\w`` is
ASCII-only by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_RUN = r"[\p{L}\p{N}_]+"
LONG_WORD_RUN = r"[\p{L}\p{N}_]{2,}"
# runs of Unicode whitespace
WHITESPACE_RUN = r"(?U)\s+"

TOKEN_MODES = ("space", "whitespace", "word", "vectorizer")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_empty(tokens: Column) -> Column:
    """The array without empty strings."""
    return F.filter(tokens, lambda t: t != F.lit(""))


def space_tokens(text: Column | str) -> Column:
    """Split on the single space character, keeping case; empty pieces dropped."""
    return drop_empty(F.split(_col(text), " ", -1))


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase, then split on runs of Unicode whitespace."""
    return drop_empty(F.split(F.lower(_col(text)), WHITESPACE_RUN, -1))


def word_tokens(text: Column | str) -> Column:
    """Lowercase, then take maximal runs of word characters."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0)


def vectorizer_tokens(text: Column | str) -> Column:
    """Lowercase, then take maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LONG_WORD_RUN), 0)


def tokens(text: Column | str, mode: str) -> Column:
    """Tokens of ``text`` under one of :data:`TOKEN_MODES`."""
    makers = {
        "space": space_tokens,
        "whitespace": whitespace_tokens,
        "word": word_tokens,
        "vectorizer": vectorizer_tokens,
    }
    if mode not in makers:
        raise ValueError(f"unknown token mode {mode!r}; expected one of {TOKEN_MODES}")
    return makers[mode](text)


def normalize_words(text: Column | str, width: int = 4) -> Column:
    """Lowercase, digits to ``n``, non-word characters and ``_`` to spaces, words cut to
    ``width`` characters, each written after one space (so a non-empty result starts
    with a space)."""
    s = F.lower(_col(text))
    s = F.regexp_replace(s, r"\p{Nd}", "n")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", " ")
    s = F.regexp_replace(s, "_", " ")
    words = F.transform(drop_empty(F.split(s, WHITESPACE_RUN, -1)), lambda w: F.substring(w, 1, width))
    return F.when(F.size(words) > 0, F.concat(F.lit(" "), F.array_join(words, " "))).otherwise(F.lit(""))


def collapse_whitespace_runs(text: Column | str) -> Column:
    """Lowercase and turn every run of two or more whitespace characters into one space."""
    return F.regexp_replace(F.lower(_col(text)), r"(?U)\s\s+", " ")


def _shifted_concat(parts: Column, n: int, sep: str = "") -> Column:
    """Joins of ``n`` consecutive elements, built by zipping shifted slices so no
    lambda refers back to ``parts`` (which would be re-evaluated per element)."""
    size = F.size(parts)
    count = F.greatest(size - n + 1, F.lit(0))
    out = F.slice(parts, 1, count)
    for k in range(1, n):
        out = F.zip_with(out, F.slice(parts, k + 1, count), lambda a, b: F.concat(a, F.lit(sep), b))
    return F.when(size >= n, out).otherwise(F.array().cast("array<string>"))


def code_points(text: Column | str) -> Column:
    """The characters (code points) of a string, newlines included."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def char_grams(text: Column | str, sizes: tuple[int, ...] = (2, 3)) -> Column:
    """All substrings of the given lengths, in code points, as one array."""
    chars = code_points(text)
    return F.concat(*[_shifted_concat(chars, n) for n in sizes])


def adjacent_pairs(toks: Column | str, sep: str = " ") -> Column:
    """Adjacent token pairs joined by ``sep``; empty for fewer than two tokens."""
    return _shifted_concat(_col(toks), 2, sep)
