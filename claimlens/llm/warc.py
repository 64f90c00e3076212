"""Write web pages as WARC archives that hold each payload once, and read them back.

Pages are matched by payload digest. Only headers are shuffled by digest: one
small row per page finds the first page of each payload. That page becomes a
``response`` record; every other page with the payload becomes a ``revisit``
record with fresh headers that name the response, and no payload.

Archives are written by Spark's text writer, one record per row, with the blank
lines that end a WARC record as the separator, so a lost task is simply written
again. Reading parses each archive as a stream by its ``Content-Length`` fields
and joins revisits to their responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Most records of an archive, and most bytes of their payloads, as a reader takes an archive whole.
RECORDS_PER_FILE, BYTES_PER_FILE = 10_000, 1 << 30
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32 (32 digits)."""
    sha1 = F.sha1(payload.cast("binary"))
    # 40 bits are 10 hexadecimal or 8 base-32 digits
    parts = [F.lpad(F.conv(F.substring(sha1, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def _record_id(page: Column, digest: Column, copy: Column) -> Column:
    """A name-based UUID, so that a revisit can name its response without seeing it."""
    md5 = F.md5(F.concat_ws(" ", F.coalesce(page.cast("string"), F.lit("-")), digest, copy.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(md5, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolved_pages(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0) -> DataFrame:
    """Pages with ``digest``, ``record_id`` and, for revisits, ``refers_to`` (the response's record id).

    Of equal payloads of at least ``min_bytes``, the page with the smallest id is the
    response. A null payload counts as empty, and null ids come last. A page that is
    repeated with the same id and payload is one response and revisits of it.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), body.alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html"))).withColumn("same", F.struct("page", "digest"))
    headers = rows.select("same", "page", "digest")
    firsts = headers.groupBy("digest").agg(F.min("page").alias("first"))
    known = headers.distinct().join(firsts, "digest").select("same", "first")
    copy = F.row_number().over(Window.partitionBy("same").orderBy(F.lit(1)))
    original = (F.octet_length("html") < min_bytes) | ((F.col("copy") == 1) & F.col("page").eqNullSafe(F.col("first")))
    return (rows.join(known, "same").withColumn("copy", copy)
            .select("page", "url", "html", "digest", _record_id(F.col("page"), F.col("digest"), F.col("copy")).alias("record_id"),
                    F.when(~original, _record_id(F.col("first"), F.col("digest"), F.lit(1))).alias("refers_to")))


def write_archives(pages: DataFrame, path: str, *, date: str = "1970-01-01T00:00:00Z", **columns) -> None:
    """Write gzip-compressed WARC 1.1 archives under ``path``, duplicates as revisit records.

    ``date`` is the capture time to state (WARC requires one). Control characters and
    spaces in a URL, which would break a header, are left out; a null URL is ``urn:page``.
    """
    longest = pages.agg(F.max(F.octet_length(columns.get("html", "html")))).first()[0] or 1
    rows = resolved_pages(pages, **columns)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.lit("urn:page"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.col("refers_to")),
        ("Page-ID", F.col("page").cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    (rows.withColumn("block", block)
     .select(F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), F.col("block")).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, BYTES_PER_FILE // max(longest, 1)))).text(path))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each record of a WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the archive ends inside a record")
        yield fields, block


ARCHIVE_FIELDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("page", pa.string()),
    ("digest", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows):
        return pa.RecordBatch.from_pylist(rows, schema=ARCHIVE_FIELDS)

    for files in batches:
        for content in files.column(0):
            rows, held = [], 0
            for fields, block in records(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                payload = block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
                stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stated:
                    raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                rows.append({"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                             "url": fields.get("warc-target-uri"), "page": fields.get("page-id"), "digest": stated,
                             "refers_to": fields.get("warc-refers-to"), "payload": payload,
                             "payload_bytes": None if payload is None else len(payload)})
                held += len(block)
                if held > 4 << 20 or len(rows) >= 2000:
                    yield batch(rows)
                    rows, held = [], 0
            yield batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``; every payload is checked against its digest."""
    from pyspark.sql.pandas.types import from_arrow_schema
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, from_arrow_schema(ARCHIVE_FIELDS))


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """Each record with the page and payload size of the response that holds its payload."""
    responses = (archived.filter("record_type = 'response'")
                 .select(F.col("record_id").alias("held_by"), F.col("page").alias("response_page"),
                         F.col("payload_bytes").alias("response_bytes")))
    # a response holds its own payload: rows that refer to nothing would all meet in one task
    joined = archived.withColumn("held_by", F.coalesce("refers_to", "record_id")).join(responses, "held_by", "left")
    return joined.select("record_id", "record_type", "url", "page", "digest", F.when(F.col("refers_to").isNotNull(), F.col("response_page")).alias("response_page"),
                         F.coalesce("payload_bytes", "response_bytes").alias("payload_bytes"))
