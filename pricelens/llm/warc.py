"""Write web pages to WARC archives and read archives back.

Pages with equal payloads are stored once: one of them is a response record,
the others revisit it. Long records are split into segments. Reading groups
the segments by the record they continue, orders them by number, checks the
total length and decodes chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, scratch_path, stored

# Longest block of a record; what is longer continues in further records.
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
RECORDS_IN_FILE = 4_000
_FIELDS = ("type", "record_id", "page_id", "refers_to", "url", "segment", "origin_id", "total_length", "digest")
_HEADERS = dict(zip(("warc-type", "warc-record-id", "page-id", "refers-to-page-id", "warc-target-uri", "warc-segment-number",
                     "warc-segment-origin-id", "warc-segment-total-length", "warc-payload-digest"), _FIELDS))


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_records(page_id, url: str | None, payload: bytes, revisits, name: str, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page, without the blank lines that end each."""
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http;msgtype=response",
              "WARC-Payload-Digest": f"sha1:{digest_of(payload)}", "Page-ID": page_id,
              "WARC-Target-URI": url and "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url)}
    if revisits is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record({"WARC-Type": "revisit", "WARC-Record-ID": _urn(name), "WARC-Profile": profile,
                         "Refers-To-Page-ID": revisits} | common, block)]
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)] + [b""]
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", "WARC-Record-ID": _urn(name)} | common, block)]
    records = []
    for number, part in enumerate(parts, 1):
        own = {"WARC-Type": "continuation" if number > 1 else "response", "WARC-Record-ID": _urn(f"{name}/{number}"), "WARC-Segment-Number": number}
        if number > 1:
            own["WARC-Segment-Origin-ID"] = _urn(f"{name}/1")
        if number == len(parts):
            own["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(own | (common if number == 1 else {"WARC-Date": common["WARC-Date"]}), part))
    return records


def _urn(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _record(headers: dict, block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None] + [f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one page of ``pages`` after another to gzipped archives in the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is a response and the others revisit it. A null page is
    an empty payload. Rows that repeat the largest id are responses too.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    keyed = rows.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    light = keyed.filter(F.octet_length("html") >= least_bytes).select("page_id", "sha").distinct()
    originals = light.groupBy(F.col("sha").alias("same")).agg(F.max("page_id").alias("original"), F.count("*").alias("times")).filter("times > 1")
    revisits = light.join(originals, F.col("sha") == F.col("same")).filter(~F.col("page_id").eqNullSafe(F.col("original"))).select(
        F.col("page_id").alias("again"), "same", "original")
    marked = keyed.join(revisits, (F.col("sha") == F.col("same")) & F.col("page_id").eqNullSafe(F.col("again")), "left")

    def run(batches):
        task, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            for page_id, url, original, payload in zip(*(c.to_pylist() for c in batch.columns)):
                count += 1
                records = page_records(page_id, url, payload, original, f"{path}/{task}/{count}")
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = marked.select("page_id", "url", "original", F.col("html").cast("binary")).mapInArrow(run, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_IN_FILE).text(path)


def parse_archive(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped as a whole or record by record, or plain."""
    file = io.BytesIO(archive)
    file = io.BufferedReader(gzip.GzipFile(fileobj=file)) if archive[:2] == b"\x1f\x8b" else file
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        found, size = dict.fromkeys(_FIELDS), 0
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name = name.strip().lower()
            if name == "content-length":
                size = int(value)
            elif name in _HEADERS:
                found[_HEADERS[name]] = value.strip()
        yield found | {"block": file.read(size)}


def decode_http(block: bytes) -> tuple[int | None, bytes | None]:
    """(stated length, body) of an HTTP response; the body is None if its chunks are broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    length = headers.get(b"content-length")
    if headers.get(b"transfer-encoding", b"").lower() != b"chunked":
        return int(length) if length else None, body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None, None
        if not size:
            return None, b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of the archives in ``path``, segments joined.

    Returns (page_id, type, refers_to, url, payload_bytes, digest, payload,
    problem). A revisit has no payload and states the length of the page it
    repeats. ``problem`` says why a record has no payload: "segments" if some
    are missing or their total length is wrong, "chunks" if the transfer
    framing is broken, "digest" if the payload isn't what was archived. A task
    holds one archive at a time.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                for record in parse_archive(content.as_py()):
                    if record["type"] in ("response", "revisit", "continuation"):
                        yield pa.RecordBatch.from_pylist([record], schema=schema)

    schema = pa.schema([(f, pa.string()) for f in _FIELDS] + [("block", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("content")
    records = stored(files.mapInArrow(run, ", ".join(f"{f} string" for f in _FIELDS) + ", block binary"), "warc-records")
    part = F.struct(F.col("segment").cast("int").alias("number"), F.col("total_length").cast("long").alias("total"), "block")
    whole = records.filter("segment is null").withColumn("parts", F.array(part))
    first = records.filter("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("origin")).agg(
        *[F.max(F.when(F.col("segment") == "1", F.col(f))).alias(f) for f in _FIELDS], F.sort_array(F.collect_list(part)).alias("parts"))
    joined = whole.select(*_FIELDS, "parts").unionByName(first.select(*_FIELDS, "parts"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                parts = row["parts"]
                block = b"".join(p["block"] for p in parts)
                numbers = [p["number"] for p in parts]
                if numbers != [None] and (numbers != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block)):
                    size, payload, problem = None, None, "segments"
                else:
                    size, payload = decode_http(block)
                    problem = "chunks" if payload is None else None
                if row["type"] == "revisit":
                    payload = None
                elif payload is not None:
                    size = len(payload)
                    if row["digest"] and row["digest"] != f"sha1:{digest_of(payload)}":
                        payload, problem = None, "digest"
                yield pa.RecordBatch.from_pylist([{
                    "page_id": row["page_id"], "type": row["type"], "refers_to": row["refers_to"], "url": row["url"], "payload_bytes": size,
                    "digest": (row["digest"] or "").removeprefix("sha1:") or None, "payload": payload, "problem": problem}], schema=out)

    out = pa.schema([("page_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                     ("payload_bytes", pa.int64()), ("digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
    return joined.mapInArrow(decode, "page_id string, type string, refers_to string, url string, payload_bytes long, "
                                     "digest string, payload binary, problem string")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell what each page's record is."""
    path = scratch_path(spark, "archives")
    pages = read_table(spark, sf_dir, "pages")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.col("refers_to").cast(kind), "problem")
