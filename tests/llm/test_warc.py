import gzip
import hashlib
from collections import defaultdict

import pytest

from weft.llm.warc import page_archive, read_archives, read_records, write_archives, write_record


def test_one_member_per_record_round_trip():
    payloads = [b"", b"x" * 200_000, "é\r\n\r\nWARC/1.1".encode()]
    members = [write_record(i, "http://a b/", p) for i, p in enumerate(payloads)]
    assert all(gzip.decompress(m).startswith(b"WARC/1.1\r\n") for m in members)
    records = list(read_records(b"".join(members)))
    assert [r.block.split(b"\r\n\r\n", 1)[1] for r in records] == payloads


def test_damaged_archives_are_errors():
    record = write_record(1, "http://a/", b"payload")
    with pytest.raises(ValueError):
        list(read_records(record[:-20]))
    with pytest.raises(ValueError):
        list(read_records(gzip.compress(gzip.decompress(record)[:-6] + b"more text\r\n\r\n")))


def test_archives_of_other_writers(spark, tmp_path):
    """A made-up archive with a note, a field without a space and an id that is no page."""
    note = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:f0000000-1111-2222-3333-444444444444>\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"
    page = (
        b"WARC/1.0\r\nWARC-Type:response\r\nWARC-Record-ID:<urn:uuid:70000000-1111-2222-3333-444444444444>\r\nWARC-Target-URI:http://a/\r\n"
        b"Content-Length:23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(note) + gzip.compress(page))
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [(r.page_id, r.url, r.payload_bytes, bytes(r.payload)) for r in rows] == [(None, "http://a/", 4, b"body")]


def test_revisits_and_odd_pages(spark, tmp_path):
    long, short = "é" * 600, "short"
    rows = [(1, "http://a/", long), (2, None, long), (9, "http://c/", long), (3, "", short), (4, "u", short), (5, "u", None), (-6, "u", long), (5, "u", "again"), (None, "u", "x")]
    pages = spark.createDataFrame([(*r, "response") for r in rows], "page_id long, url string, html string, record_type string")
    folder = str(tmp_path / "archives")
    assert write_archives(pages.repartition(3), folder) == 8
    found = read_archives(spark, folder).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.refers_to is not None) == [(-6, "revisit", 9), (1, "revisit", 9), (2, "revisit", 9)]
    assert all(r.payload_bytes == 1200 for r in found if r.record_type == "revisit")
    assert sorted((r.page_id, bytes(r.payload)) for r in found if r.record_type == "response") == [(3, b"short"), (4, b"short"), (5, b""), (5, b"again"), (9, long.encode())]


def test_query(spark, medium):
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{medium}/pages.parquet").collect():
        groups[(r.html or "").encode()].append(r.page_id)
    expected = []
    for payload, ids in groups.items():
        for i in ids:
            again = len(payload) >= 1000 and i != max(ids)
            expected.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", max(ids) if again else None))
    found = page_archive(spark, medium).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
