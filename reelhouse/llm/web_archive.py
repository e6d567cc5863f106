"""Web archives: writing captures as WARC records and putting them together again.

Each page becomes a request, a response and a metadata record. A page whose
content another page has already delivered becomes a revisit record, which
holds the digest of the content instead of the content. Reading joins the
records of one capture through the identifiers they name as concurrent.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import fresh_dir
from reelhouse.sources.parquet import stored

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of content in one archive file, and bytes of records that a reader hands on at once.
FILE_BYTES, BATCH_BYTES = 1 << 28, 1 << 24
FIELDS = {"record_id": pa.string(), "kind": pa.string(), "concurrent_to": pa.string(), "uri": pa.string(), "date": pa.string(),
          "payload_digest": pa.string(), "payload_bytes": pa.int64(), "head": pa.string(), "payload": pa.binary()}


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each of the 32 letters stands for 5 of the
    160 bits, which lie in two neighbouring hex digits."""
    digest = F.sha1(payload)

    def letter(i: Column) -> Column:
        pair = F.conv(F.substr(digest, F.floor(i * 5 / 4).cast("int") + 1, F.lit(2)), 16, 10).cast("int")
        value = F.call_function("shiftright", pair, 3 - i * 5 % 4).bitwiseAND(F.lit(31))
        return F.substr(F.lit(BASE32), value + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def _record(kind: str | Column, record_id: Column, uri: Column, date: Column, block: Column, *fields: Column) -> Column:
    """One record without its closing blank lines; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                       F.concat(F.lit("WARC-Date: "), date), F.concat(F.lit("WARC-Target-URI: "), uri), *fields,
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit(CRLF * 2), block)


def repeated_contents(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Digests of contents of at least ``min_bytes`` that several pages hold, with
    the largest page_id among them."""
    held = (pages.where(F.octet_length("html") >= min_bytes).groupBy("content")
            .agg(F.min("page_id").alias("first"), F.max("page_id").alias("latest")))
    return stored(held.where("first < latest").select("content", "latest"), "repeated-contents")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as gzip WARC files under ``path``.

    A null html is an empty payload and a null url an empty address; white
    space and control characters in an address are written as %20. Pages
    without an id are written as responses of no page. Repeated rows are
    captures of their own, and so are different contents under one id. Files
    hold about FILE_BYTES of content. An empty table writes no records."""
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    html = F.coalesce("html", F.lit(""))
    contents = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content"))
    mean_bytes = int(contents.agg(F.avg(F.octet_length("html"))).first()[0] or 0)
    captures = (contents.join(repeated_contents(contents, min_bytes), "content", "left")
                .select("page_id", F.when(F.col("page_id") < F.col("latest"), F.col("latest")).alias("refers_to"), "html", F.uuid().alias("capture"),
                        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\s\p{Cntrl}]", "%20").alias("uri"),
                        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")))
    part = lambda name: text("<urn:capture:", F.col("capture"), f":{name}>")
    again = F.col("refers_to").isNotNull()
    concurrent = text("WARC-Concurrent-To: ", part("response"))
    http = text("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
                F.octet_length("html").cast("string"), CRLF * 2)
    about = F.concat_ws(CRLF, text("page: ", F.col("page_id").cast("string")), text("refers-to-page: ", F.col("refers_to").cast("string")))
    common = (F.col("uri"), F.col("date"))
    records = F.array(
        _record("request", part("request"), *common, text("GET ", F.col("uri"), " HTTP/1.1", CRLF * 2), concurrent,
                F.lit("Content-Type: application/http; msgtype=request")),
        _record(F.when(again, "revisit").otherwise("response"), part("response"), *common,
                F.when(again, http).otherwise(text(http, F.col("html"))),
                F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")), text("WARC-Payload-Digest: sha1:", payload_digest(F.col("html"))),
                F.lit("Content-Type: application/http; msgtype=response")),
        _record("metadata", part("metadata"), *common, about, concurrent, F.lit("Content-Type: application/warc-fields")))
    (captures.select(F.explode(records).alias("value")).write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * max(1, FILE_BYTES // (mean_bytes + 1000))).text(path))


def _http(block: bytes) -> tuple[str, bytes]:
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, framed by their stated lengths."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        kind = fields["warc-type"]
        record = {"record_id": fields["warc-record-id"], "kind": kind, "concurrent_to": fields.get("warc-concurrent-to"),
                  "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload": None,
                  "payload_digest": None, "payload_bytes": None}
        if kind == "response":
            record["head"], record["payload"] = _http(block)
            record["payload_digest"] = base64.b32encode(hashlib.sha1(record["payload"]).digest()).decode()
            record["payload_bytes"] = len(record["payload"])
        elif kind == "revisit":  # the content lies elsewhere; the headers tell its digest and length
            record["head"], _ = _http(block)
            record["payload_digest"] = fields["warc-payload-digest"].removeprefix("sha1:")
            record["payload_bytes"] = next(int(x.partition(":")[2]) for x in record["head"].split(CRLF)
                                           if x.lower().startswith("content-length:"))
        else:
            record["head"] = block.decode("utf-8", "replace")
        yield record


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[f] for r in rows], t) for f, t in FIELDS.items()], names=list(FIELDS))

    rows, held = [], 0
    for files in batches:
        for content in files.column(0):
            for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                rows.append(record)
                held += len(record["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
    yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip WARC files under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read, "record_id string, kind string, concurrent_to string, uri string, date string, "
                                   "payload_digest string, payload_bytes long, head string, payload binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id (the response's record id), uri, date,
    request and metadata (their text), and response, a struct of record_type
    (response or revisit), head, payload, payload_digest and payload_bytes.

    Request and metadata records join the response they name as concurrent. A
    part that is missing is null. Records that name no response are captures of
    their own."""
    main, of = F.col("kind").isin("response", "revisit"), lambda value, condition: F.max(F.when(condition, F.col(value)))
    grouped = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.max("uri").alias("uri"), F.max("date").alias("date"), of("head", F.col("kind") == "request").alias("request"),
        of("head", F.col("kind") == "metadata").alias("metadata"), of("kind", main).alias("record_type"), of("head", main).alias("head"),
        F.max("payload").alias("payload"), F.max("payload_digest").alias("payload_digest"), F.max("payload_bytes").alias("payload_bytes"))
    response = F.struct("record_type", "head", "payload", "payload_digest", "payload_bytes")
    return grouped.select("capture_id", "uri", "date", "request", response.alias("response"), "metadata")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and read them back."""
    path = fresh_dir(spark, "web-archive")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    captures = assemble_captures(read_records(spark, path))
    field = lambda name: F.nullif(F.regexp_extract("metadata", rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("long")
    return captures.select(field("page").alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
                           field("refers-to-page").alias("refers_to"), "uri")
