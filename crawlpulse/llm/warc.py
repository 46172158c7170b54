"""Write web pages as WARC archives and read archives back as one row per capture."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT = 100
#: Captures per archive file, and bytes of payloads that a reading task passes on at once.
FILE_CAPTURES, BATCH_BYTES = 2_000, 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_head string, payload binary, payload_bytes long, payload_sha256 string"
)


def _urn(kind: str) -> Column:
    """A record's name, which follows from its page's id, address and payload."""
    digest = F.md5(F.to_json(F.struct(F.lit(kind).alias("kind"), "page_id", "url", "digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record but for its last line feed; headers whose value is null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to gzipped WARC files in ``folder``.

    Each page becomes three records: the response with the page in UTF-8, the
    request for it, and metadata that hold its id; the last two name the first
    as concurrent. Of pages with equal payloads of at least 100 bytes, the one
    with the least id is stored and the others are revisits that refer to it.

    A null page counts as empty, a null address is left out, and white space
    and control characters in an address are percent-encoded. ``date`` is the
    time of capture.
    """
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    named = rows.select("digest", F.struct("page_id", _urn("response").alias("record_id"), "url").alias("page"))
    first = named.groupBy("digest").agg(F.min("page").alias("first"))
    rows = rows.join(first, "digest").withColumn("record_id", _urn("response"))
    again = (F.octet_length("html") >= LEAST_REVISIT) & (F.col("first.record_id") != F.col("record_id"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    shared = [("WARC-Date", date), ("WARC-Target-URI", uri)]
    answer = _record(
        [
            ("WARC-Type", F.when(again, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.col("record_id")),
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Refers-To", F.when(again, F.col("first.record_id"))),
            ("WARC-Profile", F.when(again, PROFILE)),
            ("Content-Type", "application/http;msgtype=response"),
        ],
        F.concat(head, F.when(again, "").otherwise(F.col("html"))),
    )
    others = [
        _record(
            [("WARC-Type", kind), ("WARC-Record-ID", _urn(kind)), ("WARC-Concurrent-To", F.col("record_id")), *shared, ("Content-Type", content)],
            block,
        )
        for kind, content, block in (
            ("request", "application/http;msgtype=request", F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
            ("metadata", "application/warc-fields", F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))),
        )
    ]
    records = rows.select(F.concat_ws("\n", answer, *others).alias("value"))
    records.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_CAPTURES).text(folder)


def parse(archive: BinaryIO) -> Iterator[dict[str, object]]:
    """The records of an uncompressed archive, each read by its stated length."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline().strip()) :
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers.get("content-length", 0)))
        head = b""
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
        yield {
            "record_id": headers.get("warc-record-id"),
            "type": headers.get("warc-type"),
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload_digest": headers.get("warc-payload-digest"),
            "http_head": head.decode("utf-8", "replace"),
            "payload": block,
            "payload_bytes": len(block),
            "payload_sha256": hashlib.sha256(block).hexdigest(),
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record of the files in ``folder``, gzipped (as a whole or by record) or not.

    A task holds one file at a time, so files should be of a few hundred MB at most.
    """
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[f.split()[1]]) for f in RECORD.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_buffer()
                file = io.BufferedReader(pa.BufferReader(data))
                rows, held = [], 0
                for record in parse(gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file):
                    rows.append(record)
                    held += record["payload_bytes"]
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture of :func:`read_records`: its response or revisit, its request and its metadata.

    Requests and metadata belong to the record that they name as concurrent.
    Archives may repeat a record; each name counts once. A capture without a
    request has null there, one without metadata an empty list. Requests and
    metadata that name no response of ``records`` are left out.

    Returns ``record_id``, ``target_uri``, ``response`` and ``request``
    (structs of a record's fields) and ``metadata`` (a list of payloads).
    """
    fields = F.struct(*[c for c in records.columns if c not in ("record_id", "target_uri", "concurrent_to")])
    answers = records.filter(F.col("type").isin("response", "revisit")).groupBy("record_id").agg(F.first("target_uri").alias("target_uri"), F.first(fields).alias("response"))
    others = (
        records.filter(F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(
            F.first(F.when(F.col("type") == "request", fields), ignorenulls=True).alias("request"),
            F.collect_set(F.when(F.col("type") == "metadata", F.col("payload").cast("string"))).alias("metadata"),
        )
    )
    return answers.join(others, "record_id", "left").withColumn("metadata", F.coalesce("metadata", F.array().cast("array<string>")))
