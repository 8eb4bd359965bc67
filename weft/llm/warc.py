"""Writing and reading web archives (WARC 1.1) with one gzip member per record.

Pages with equal payloads are stored once: one becomes a response, the others
revisit records that name it. The reader goes through an archive in order. It
inflates each member bit by bit, takes as many bytes as the record's length
says, and checks the payload's digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import fresh_dir, read_table, ship_package

#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 16 << 20
_STEP = 64 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class Record(NamedTuple):
    """A record as read: its header fields and its block."""

    fields: dict[str, str]
    block: bytes


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % (1 << 128))}>"


def _page_id(record_id: str) -> int | None:
    """The page that a record of :func:`write_record` stands for; None for ids that others made."""
    try:
        value = uuid.UUID(record_id.removeprefix("<urn:uuid:").removesuffix(">")).int
    except ValueError:
        return None
    value = value - (1 << 128) if value >> 127 else value
    return value if -(1 << 63) <= value < 1 << 63 else None


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields; white space after the colon is optional."""
    return {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def write_record(page_id: int, url: str, payload: bytes, refers_to: int | None = None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzip member. A revisit keeps only the HTTP header of the response it repeats."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    coder = zlib.compressobj(wbits=31)
    return coder.compress(head.encode() + block + b"\r\n\r\n") + coder.flush()


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of an archive in order; an error if one is cut short or damaged."""
    at = 0
    while at < len(archive):
        member, data, need, head = zlib.decompressobj(wbits=31), bytearray(), None, -1
        while not member.eof:
            if at >= len(archive):
                raise ValueError("the archive ends inside a record")
            some = archive[at : at + _STEP]
            data += member.decompress(some)
            at += len(some) - len(member.unused_data)
            if need is None and (head := data.find(b"\r\n\r\n")) >= 0:
                version, *lines = data[:head].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError("not a WARC record")
                fields = _fields(lines)
                need = head + 4 + int(fields["Content-Length"])
        if need is None or data[need:] != b"\r\n\r\n":
            raise ValueError("a record's length does not match its content")
        yield Record(fields, bytes(data[head + 4 : need]))


def _read_page(record: Record) -> tuple:
    fields = record.fields
    head, _, payload = record.block.partition(b"\r\n\r\n")
    http = _fields(head.decode(errors="replace").split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    stated = fields.get("WARC-Payload-Digest", "")
    digest = base64.b32decode(stated.removeprefix("sha1:")) if stated.startswith("sha1:") else hashlib.sha1(payload).digest()
    size = int(http.get("Content-Length", len(payload)))
    if not revisit and (hashlib.sha1(payload).digest() != digest or len(payload) != size):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    refers_to = _page_id(fields.get("WARC-Refers-To", "")) if revisit else None
    url = fields["WARC-Target-URI"]
    return _page_id(fields["WARC-Record-ID"]), url, size, digest.hex(), fields["WARC-Type"], refers_to, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> int:
    """Writes page_id, url and html of ``pages`` as ``*.warc.gz`` below ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id is the response that the others refer to. Null html is an
    empty payload and a null url is empty. Rows without a page_id cannot be
    named in an archive and are left out; rows that repeat a page_id are each
    written. Returns the number of records.

    A file's name depends only on its partition and place, and files appear
    whole, so a task that runs again replaces what it wrote before.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    large = pages.where(F.length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    shared = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(shared, "digest").where("page_id < first").groupBy("page_id").agg(F.min("digest").alias("digest"), F.max("first").alias("first"))
    # a repeated page_id can stand for another payload, so the digest must agree as well
    placed = pages.join(revisits, "page_id", "left").withColumn("refers_to", F.when(F.sha1("payload") == F.col("digest"), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        held, size, number, count = [], 0, 0, 0

        def close() -> None:
            name = f"{root}/{task.partitionId():06d}-{number:06d}.warc.gz"
            with store.open_output_stream(f"{name}.{task.taskAttemptId()}", compression=None) as file:
                for record in held:
                    file.write(record)
            store.move(f"{name}.{task.taskAttemptId()}", name)

        for batch in batches:
            for page_id, url, payload, refers_to in batch.itertuples(index=False):
                held.append(write_record(page_id, url, payload, None if pd.isna(refers_to) else int(refers_to)))
                size, count = size + len(held[-1]), count + 1
                if size >= ARCHIVE_BYTES:
                    close()
                    held, size, number = [], 0, number + 1
        if held:
            close()
        yield pd.DataFrame({"records": [count]})

    ordered = placed.select("page_id", "url", "payload", "refers_to").sortWithinPartitions("page_id", "url", "payload")
    return ordered.mapInPandas(write, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit of all archives below ``folder``; the payload of a revisit is null.

    Other records, such as requests or notes on the archive, are passed over.
    Records that :func:`write_archives` did not write have no page_id.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) always describe
    the full payload. A damaged archive raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in read_records(archive):
                    if record.fields["WARC-Type"] not in ("response", "revisit"):
                        continue
                    rows.append(_read_page(record))
                    size += len(record.block)
                    if size >= ARCHIVE_BYTES:
                        yield _frame(rows, columns)
                        rows, size = [], 0
                yield _frame(rows, columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from the files."""
    ship_package(spark)
    folder = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).drop("url", "payload")
