"""Labelled discussion posts: choose topics and strip headers, signatures and quotes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lines dropped as quotations: those starting with one of the prefixes, or
# containing one of the phrases. Matching is case-sensitive.
QUOTE_PREFIXES = (">", "|", "In article", "Quoted from")
QUOTE_PHRASES = ("writes in", "writes:", "wrote:", "says:", "said:")


def _quote_pattern() -> str:
    def esc(s: str) -> str:
        return "\\Q" + s + "\\E"

    alts = ["^" + esc(p) for p in QUOTE_PREFIXES] + [esc(p) for p in QUOTE_PHRASES]
    return "(" + "|".join(alts) + ")"


def strip_header(text: Column) -> Column:
    """Keep what follows the first blank line; no blank line means no body."""
    pos = F.instr(text, "\n\n")
    return F.when(pos > 0, F.substring(text, pos + 2, 1 << 30)).otherwise(F.lit(""))


def strip_signature(text: Column) -> Column:
    """Cut at the last line that is empty or only dashes, unless that is the first line."""
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    lines = F.split(trimmed, "\n", -1)
    marks = F.transform(
        lines, lambda line, i: F.when(F.regexp_replace(line, r"(?U)^\s+|\s+$", "").rlike("^-*$"), i).otherwise(F.lit(-1))
    )
    last = F.array_max(marks)
    return F.when(last > 0, F.array_join(F.slice(lines, 1, last), "\n")).otherwise(text)


def strip_quotes(text: Column) -> Column:
    """Drop quotation lines and rejoin the rest with newlines."""
    pattern = _quote_pattern()
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~line.rlike(pattern)), "\n")


def clean_text(text: Column | str) -> Column:
    """Header, then signature, then quotation stripping, in that order."""
    t = F.col(text) if isinstance(text, str) else text
    return strip_quotes(strip_signature(strip_header(t)))


def labelled_corpus(posts: DataFrame, newsgroups: Iterable[str] | None = None) -> DataFrame:
    """Posts of the chosen newsgroups (all when ``None``) with ``clean_text``."""
    df = posts
    if newsgroups is not None:
        df = df.where(F.col("newsgroup").isin(list(newsgroups)))
    return df.select("doc_id", "newsgroup", "label", "split", clean_text("text").alias("clean_text"))


def stopword_list(stop_words: DataFrame, list_name: str) -> DataFrame:
    """The distinct words of one named stopword list, as a single ``word`` column."""
    return stop_words.where(F.col("list_name") == list_name).select("word").distinct()
