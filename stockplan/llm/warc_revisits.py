"""Write pages as web archives in which each payload is stored once.

Only headers (page, payload digest and size) are shuffled, by digest, to find which records
repeat another's payload. Those become revisit records, which refer to the record that keeps
the payload. Every record gets fresh headers and is a gzip member of its own, as archive
readers expect.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.tables import map_texts, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_id string, record_type string, refers_to_record string, payload_bytes long, payload_digest string, payload binary"
RECORDS_PER_FILE = 2000


def find_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The payloads, by ``page_id`` and ``digest``, that repeat that of another page and have at
    least ``least_bytes`` bytes, with ``refers_to``, the largest page id that has this payload.
    Null payloads count as empty. A page without id repeats nothing."""
    html = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    headers = headers.where(F.col("bytes") >= least_bytes)
    originals = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = originals.where(F.col("n") > 1)
    return headers.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archive
    files in the new folder ``path``; ``date`` is the records' time (ISO 8601, UTC).

    Null urls and payloads are written as empty. Repeated rows of a page give repeated
    records, and pages that share an id keep their own payloads. An empty table gives no record.
    """
    # The revisits are stored first, so that the planner knows their size: if they are few,
    # the payloads are written from where they are read.
    revisits = stored(find_revisits(pages, least_bytes), "revisits")
    digest = F.sha1(F.coalesce("html", F.lit(""))).alias("digest")
    records = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), "html", digest).join(revisits, ["page_id", "digest"], "left")
    key = F.to_json(F.struct("page_id", "refers_to", "url")).alias("key")

    def setup():
        return lambda texts, keys: [[_member(t, k, date) for t, k in zip(texts, keys)]]

    members = map_texts(records.select(key, "html"), setup, "member binary", "key", "html", with_id=True)
    # Spark's text writer puts a separator after each value. A gzip member ends with a zero
    # byte, the highest of its size, so the separator supplies that byte.
    value = F.col("member").cast("string").alias("value")
    members.select(value).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _member(html: str, key: str, date: str) -> bytes:
    """A compressed record without its last byte, which is zero."""
    import json

    page = json.loads(key)
    payload = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    page_id, original, digest = page.get("page_id"), page.get("refers_to"), b32encode(sha1(payload).digest()).decode()
    block = http if original is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Target-URI: {' '.join(page['url'].split())}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {'' if page_id is None else page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        headers[4:4] = [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(original, digest)}"]
    record = "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    member = gzip.compress(record, 6, mtime=0)
    if member[-1]:  # a record of 16 MB or more: an empty member after it ends with zero
        member += gzip.compress(b"", mtime=0)
    return member[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files in ``path``. Sizes and digests of responses are
    taken from their payloads; revisits have no payload, and theirs come from the headers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in _records(io.BytesIO(content.as_buffer())):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema(list(zip(
        ("page_id", "url", "record_id", "record_type", "refers_to_record", "payload_bytes", "payload_digest", "payload"),
        (whole, text, text, text, text, whole, text, pa.binary()),
    )))
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, RECORDS)


def _records(compressed: io.BytesIO) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=compressed) as file:
        while line := file.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not the start of an archive record: {line[:80]!r}")
            headers = _headers(file)
            block = io.BytesIO(file.read(int(headers["Content-Length"])))
            file.read(4)
            block.readline()
            http = _headers(block)
            revisit = headers["WARC-Type"] == "revisit"
            payload = None if revisit else block.read()
            stated = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            yield {
                "page_id": int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None,
                "url": headers["WARC-Target-URI"],
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                "payload_digest": stated if revisit else sha1(payload).hexdigest(),
                "payload": payload,
            }


def _headers(file) -> dict[str, str]:
    headers = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
    return headers


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisit records to the responses that they refer to: ``records`` without payloads,
    with ``refers_to``, the page id of the response (null for responses)."""
    heads = records.drop("payload")
    revisits = heads.where("record_type = 'revisit'")
    responses = heads.where("record_type = 'response'")
    targets = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(F.max("page_id").alias("refers_to"))
    plain = responses.withColumn("refers_to", F.lit(None).cast("long"))
    return revisits.join(targets, "refers_to_record", "left").select(*heads.columns, "refers_to").unionByName(plain)
