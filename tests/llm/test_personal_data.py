import hashlib
import re

from pyspark.sql import functions as F

from weft.llm.personal_data import BASE_KINDS, document_personal_data, find_spans, luhn, mod97, personal_spans, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The same kinds by their plain patterns, checked one by one."""
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), place, kind, m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def spans(text):
    return [f"{s.kind}:{s.start}:{s.end}" for s in find_spans(text) if s.kind in BASE_KINDS]


# made up for the test
TRICKY = [
    "a@b.com@c.org x@y @z.de é.q@w-1.co.uk. a..b@-.-",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3 9.9.9.9",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111",
    "+1 (017) 555-7713. +12 +1234567890123456 ++49 30 1234567-",
    "1" * 5000 + " " + "a" * 5000 + "@" + "+1" + "(" * 3000,
    "",
]


def test_same_as_plain_patterns(spark, medium):
    texts = [r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()]
    for text in texts + TRICKY:
        assert spans(text) == plain_spans(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("DE89370400440532013000") and not mod97("DE88370400440532013000")


def test_context_decides_weak_kinds():
    # invented numbers
    assert [s.kind for s in find_spans("my ssn is 123-45-6789")] == ["id_number"]
    assert find_spans("part 123-45-6789") == []
    assert [s.kind for s in find_spans("IBAN DE89 3704 0044 0532 0130 00")] == ["iban"]


def test_account_number_before_capitals_and_numbers():
    # well-known sample numbers, not real accounts
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for after in ("BIC COBADEFF", "12 EUR", "A", "AND MORE IN CAPITALS", british, "x"):
        text = f"IBAN {german} {after}"
        assert text[slice(*find_spans(text)[0][1:3])] == german
    assert redact(f"{german} {british} OK") == "<IBAN> <IBAN> OK"
    # what only looks like the start of a number hides none
    assert redact(f"REF AB12 CDEF {german} BIC") == "REF AB12 CDEF <IBAN> BIC"


def test_redaction():
    # invented address and number
    assert redact("mail a.b@c.de or +1 (017) 555-7713 now") == "mail <EMAIL> or <PHONE> now"
    assert redact("nothing here") == "nothing here"
    assert redact(None) is None


def test_query_and_nulls(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    rows = document_personal_data(spark, odd).collect()
    assert len(rows) == table.count()
    assert sum(r.n_email for r in rows) > 0
    empty = [r for r in rows if not r.spans]
    assert all(r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in empty)
    null = spark.createDataFrame([(None, 1)], "text string, kind int").select(personal_spans(F.col("text"))).first()[0]
    assert null == []


def test_account_numbers_have_their_countrys_length():
    """Invented numbers whose checksum is right, one of them too short for its country."""

    def number(country, account):
        digits = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
        return f"{country}{98 - digits % 97:02}{account}"

    assert [s.kind for s in find_spans(number("DE", "370400440532013000"))] == ["iban"]
    assert [s.kind for s in find_spans(number("DE", "ABCDEFGHIJKLMNO"))] == []
