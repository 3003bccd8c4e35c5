"""Web pages in WARC archives: written in segments, read back and reassembled.

A page is an HTTP response in chunked transfer coding. A message longer than a
segment is continued in further records, which name the first one as their
origin. Pages of equal content are stored once; the others are revisit records
that refer to the stored one. Archives are gzip files of the standard format.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm.common import as_bytes, stored, table
from recengine.session import job_folder

SEGMENT = 16_384  # bytes of a record's content, at most
CHUNK = 4_096  # bytes of a chunk in transfer coding
LEAST_REVISIT = 100  # bytes of a payload that is worth a revisit record
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(key: int | None, digest: str) -> str:
    """The same for rows of equal key and payload, whose records are alike."""
    return uuid.UUID(sha256(f"{key} {digest}".encode()).hexdigest()[:32]).urn


def _record(headers: dict[str, object], content: bytes) -> bytes:
    """A record without the two empty lines that end it."""
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": len(content)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + content


def _records(key: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> Iterator[bytes]:
    headers = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{_record_id(key, digest)}>",
        "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}", "Page-Key": key,
        "Content-Type": "application/http;msgtype=response"}
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        yield _record(headers | {"WARC-Refers-To": f"<{_record_id(first, digest)}>", "WARC-Profile": PROFILE}, message + b"\r\n")
        return
    chunks = [payload[i:i + CHUNK] for i in range(0, len(payload), CHUNK)]
    message += b"Transfer-Encoding: chunked" + END + b"".join(
        b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + END
    if len(message) <= SEGMENT:
        yield _record(headers, message)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, message[:SEGMENT])
    for n, at in enumerate(range(SEGMENT, len(message), SEGMENT), 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{_record_id(key, f'{digest} {n}')}>",
            "WARC-Date": headers["WARC-Date"], "WARC-Segment-Number": n, "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Total-Length": len(message) if at + SEGMENT >= len(message) else None}, message[at:at + SEGMENT])


def write_archives(pages: DataFrame, path: str, key_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page to gzip archives in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, that of the
    smallest key is a response and the others revisit it. Null pages have an empty
    payload. Rows that repeat key and payload are written as often as they occur.
    """
    pages = pages.select(F.col(key_col).cast("long").alias("key"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = (pages.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("key", "url", "payload", "digest", "first")))
            for key, url, payload, digest, first in rows:
                yield pa.RecordBatch.from_pydict({"value": pa.array(
                    _records(key, url, payload, digest, first if first != key else None), pa.binary())})

    # The text writer adds the end of each record. It writes bytes as they are.
    (pages.join(shared, "digest", "left").mapInArrow(frame, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


BREAK = END + b"WARC/"
PARSED = "id string, type string, uri string, key long, refers_to string, digest string, segment int, total long, content binary"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the files of a partition.

    Spark cuts a file where a record seems to begin. A payload may hold such a
    place too, so the pieces are joined again until the stated length is reached.
    """
    named = PARSED.replace(",", "").split()[::2]

    def take(data: bytes) -> tuple[dict, int] | None:
        """The first record of ``data`` and where it ends, unless it is incomplete."""
        head = data.find(END)
        if head < 0:
            return None
        fields = dict(re.findall(r"([^:\r\n]+):[ \t]*([^\r\n]*)", data[:head].decode("utf-8", "replace")))
        fields = {k.lower(): v for k, v in fields.items()}
        end = head + len(END) + int(fields.get("content-length", 0))
        if end > len(data):
            return None
        number = lambda name: int(fields[name]) if fields.get(name, "").strip().isdigit() else None
        segment, own = number("warc-segment-number"), fields.get("warc-record-id")
        return {"id": fields.get("warc-segment-origin-id", own), "type": fields.get("warc-type"),
                "uri": fields.get("warc-target-uri"), "key": number("page-key"), "refers_to": fields.get("warc-refers-to"),
                "digest": fields.get("warc-payload-digest"), "segment": segment,
                "total": number("warc-segment-total-length"), "content": data[head + len(END):end]}, end

    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    file, data = None, b""
    for batch in batches:
        found = []
        for path, piece in zip(batch.column("file").to_pylist(), as_bytes(batch, "value")):
            if path != file:  # what is left of a file that was cut short is lost
                file, data = path, piece
            else:
                data = data + BREAK + piece if data else b"WARC/" + piece
            while data and (record := take(data)):
                found.append(record[0])
                data = data[record[1]:].lstrip(b"\r\n")
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in zip(named, types)], named)


def _payload(message: bytes) -> tuple[bytes, bool]:
    """Body of an HTTP message, and whether it is whole. Decodes chunks."""
    head, _, body = message.partition(END)
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body, True
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:line]) if line >= 0 else None
        if not size:
            return b"".join(parts), False
        n = int(size[0], 16)
        if n == 0:
            return b"".join(parts), True
        parts.append(body[line + 2:line + 2 + n])
        at = line + 4 + n
        if at > len(body):
            return b"".join(parts), False


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, whole = [], []
        for parts, total in zip(batch.column("parts").to_pylist(), batch.column("total").to_pylist()):
            message = b"".join(p["content"] for p in parts)
            payload, complete = _payload(message)
            numbers = [p["segment"] for p in parts]
            payloads.append(payload)
            whole.append(complete and (numbers == [None] or (
                numbers == list(range(1, len(parts) + 1)) and total == len(message))))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "type", "uri", "key", "refers_to", "digest")),
             pa.array(payloads, pa.binary()), pa.array(whole, pa.bool_())],
            ["id", "type", "uri", "key", "refers_to", "digest", "payload", "whole"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC archives in ``path``, segments put together.

    Continuation records are grouped by the record they continue and joined in the
    order of their numbers. Returns ``id``, ``type``, ``uri``, ``key``,
    ``refers_to``, ``digest``, ``payload`` (the HTTP body, chunks decoded) and
    ``whole``: false if a segment or chunk is missing or the total length is not
    the stated one. Records that occur several times are returned as often.
    """
    files = spark.read.option("lineSep", BREAK.decode()).text(path)
    records = files.select("value", F.col("_metadata.file_path").alias("file")).mapInArrow(_parse, PARSED)
    part = F.struct("segment", "content")
    single = records.where("segment is null").withColumn("parts", F.array(part))
    # Equal records have equal segments, so each of them has as many copies.
    segments = records.where("segment is not null").groupBy("id", "segment").agg(
        F.count("*").alias("copies"), F.max("total").alias("total"), F.first("content").alias("content"),
        *[F.first(c, ignorenulls=True).alias(c) for c in ("uri", "key", "refers_to", "digest")],
        F.max(F.when(F.col("type") != "continuation", F.col("type"))).alias("type"))
    joined = segments.groupBy("id").agg(
        F.max("copies").alias("copies"), F.max("total").alias("total"), F.sort_array(F.collect_list(part)).alias("parts"),
        *[F.first(c, ignorenulls=True).alias(c) for c in ("type", "uri", "key", "refers_to", "digest")])
    joined = joined.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    columns = ["id", "type", "uri", "key", "refers_to", "digest", "total", "parts"]
    return single.select(columns).unionByName(joined.select(columns)).mapInArrow(
        _decode, "id string, type string, uri string, key long, refers_to string, digest string, payload binary, whole boolean")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives hold of every page after writing all pages and reading them back."""
    path = job_folder(spark, "web-archives")
    write_archives(table(spark, data_dir, "pages"), path)
    records = stored(read_archives(spark, path).select(
        "id", "type", "key", "refers_to", "whole", F.length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("sha256")), "archived-pages")
    stored_pages = records.where("type = 'response'").groupBy("id").agg(
        F.first("key").alias("first"), F.first("bytes").alias("first_bytes"), F.first("sha256").alias("first_sha256"))
    return (records.join(stored_pages.withColumnRenamed("id", "refers_to"), "refers_to", "left")
            .select(F.col("key").alias("page_id"), F.coalesce("first_bytes", "bytes").alias("payload_bytes"),
                    F.coalesce("first_sha256", "sha256").alias("payload_digest"), F.col("type").alias("record_type"),
                    F.col("first").alias("refers_to"), "whole"))
