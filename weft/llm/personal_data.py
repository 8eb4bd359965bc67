"""Finding personal data: patterns propose, checksums confirm, context scores.

Every kind has a pattern that runs in linear time on any text. Card numbers
must pass the Luhn check and bank account numbers (IBAN) the mod-97 check.
Words near a span, such as "card" or "call", raise its score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import read_table, ship_package

SPANS = "array<struct<kind string, start int, end int, score double>>"
#: Kinds found by pattern and checksum alone; order breaks ties between spans with one start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "id_number")

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a run of digits that fails at its start fails at every later start, so it is tried once;
# the look-behinds stand after the first character, which lets the search skip to it
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# looks ahead only, as the capitals and digits that follow may belong to the next number
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)(?=([A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}))")
#: Characters of an account number, without spaces, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
_ID_NUMBER = re.compile(r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed span without any context word, per kind.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "id_number": 0.3}
#: Words that make a kind more likely when they stand near it.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "id_number": ("ssn", "social", "security", "identity"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
_WORD = re.compile(r"[^\W\d_]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has the remainder 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str):
    """Matches of local part, @ and dotted domain, found from each @ backwards."""
    free = 0
    for m in _AT.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _ibans(text: str):
    """Account numbers of their country's length that pass the check; words in capitals or numbers may follow them."""
    free = 0
    for m in _IBAN.finditer(text):
        start, length = m.start(), IBAN_LENGTHS.get(text[m.start() : m.start() + 2], 0)
        places = [i for i in range(start, m.end(1)) if text[i] != " "]
        if start < free or not 0 < length <= len(places):
            continue
        end = places[length - 1] + 1
        if not text[end : end + 1].isalnum() and mod97(text[start:end].replace(" ", "")):
            yield start, end
            free = end


def _candidates(text: str):
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in _ID_NUMBER.finditer(text):
        yield "id_number", *m.span()


def find_spans(text: str | None, min_score: float = 0.5) -> list[Span]:
    """Personal data in one text as spans of code points, end exclusive.

    Spans come by start, then in the order of ``KINDS``; spans of different
    kinds may overlap. Email, IP, card and phone spans always stay; the other
    kinds only with a score of ``min_score`` or more. A null text has none.
    """
    found = []
    for kind, start, end in _candidates(text or ""):
        near = set(_WORD.findall((text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()))
        score = min(1.0, PRIOR[kind] + CONTEXT_BONUS * (not near.isdisjoint(CONTEXT[kind])))
        if kind in BASE_KINDS or score >= min_score:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str | None) -> str | None:
    """The text with each stretch of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first.
    """
    if text is None:
        return None
    parts, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_spans(text: Column) -> Column:
    """The spans of :func:`find_spans` for each text; an empty list for null."""

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts])

    return F.pandas_udf(find, SPANS)(text)


def redacted(text: Column) -> Column:
    """Each text after :func:`redact`; null stays null."""

    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return F.pandas_udf(replace, "string")(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the list of personal data spans of every document."""
    ship_package(spark)
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans")
    )
