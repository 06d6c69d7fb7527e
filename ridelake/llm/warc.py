"""Web archives: writing pages as WARC records and putting segmented records together again.

Pages with equal content are stored once; the others become ``revisit``
records. HTTP bodies are written in chunked transfer framing, and responses
beyond ``SEGMENT_BYTES`` are split into a first record and continuations,
which may end up in other files. Reading groups continuations by the record
they continue, orders them by segment number, checks the total length and
removes the framing. Only segments are shuffled; whole records are decoded
where they are read.

Records are written by Spark's text writer, whose row separator is the two
line breaks that end a record, so any storage that Spark can write to will do.
"""

import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 5000
# Smaller payloads are always stored, as a reference to another record would save nothing.
LEAST_SHARED_BYTES = 1000
BATCH_BYTES = 8 << 20
_LINE = b"\r\n"


def with_references(pages: DataFrame, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """page_id, url, html, digest and ``refers_to``: the largest page_id of equal content, if that is another page.

    The page referred to is found by an aggregation with partial sums, so a
    page copied millions of times leaves each task as one row.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    keyed = keyed.withColumn("digest", F.sha1("html"))
    shared = (
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "refers_to")
    )
    joined = keyed.join(shared, "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8", "replace") + 2 * _LINE


def _chunked(body: bytes) -> bytes:
    parts = (body[k : k + CHUNK_BYTES] for k in range(0, len(body), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records of one page, without the line breaks that end them."""
    body, name = page["html"].encode("utf-8", "replace"), f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Page-ID": page["page_id"],
        "WARC-Target-URI": page["url"] and re.sub(r"\s", "%20", page["url"]), "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if page["refers_to"] is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To-Page-ID": page["refers_to"]}
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    else:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + _chunked(body)
    parts = [block[k : k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(parts) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _header(fields | {"Content-Type": "application/http; msgtype=response", "Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Write every row of ``pages`` to gzipped WARC files in the new folder ``folder``.

    Null html is an empty payload, a null url or page_id leaves its field out.
    Of repeated rows with the largest page_id each is stored as a response.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for k in range(batch.num_rows):
                for record in page_records({c: batch.column(c)[k].as_py() for c in batch.schema.names}, date):
                    records.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})
                    records, size = [], 0
            yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    records = with_references(pages, least_bytes).mapInArrow(build, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, under lower-case names, and block of each record; lengths are taken from the headers."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError("the archive ends within a record")
        yield fields, block


_FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "page_id": "warc-page-id", "url": "warc-target-uri",
    "refers_to": "warc-refers-to-page-id", "digest": "warc-payload-digest", "segment": "warc-segment-number",
    "origin_id": "warc-segment-origin-id", "total_length": "warc-segment-total-length",
}
_NUMBERS = ("page_id", "refers_to", "segment", "total_length")
RECORD_SCHEMA = ", ".join(f"{c} {'bigint' if c in _NUMBERS else 'string'}" for c in _FIELDS) + ", block binary"


def read_records(spark: SparkSession, folder: str, segments: bool) -> DataFrame:
    """All records of the archives in ``folder`` that are segments, or all that are not."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ready(rows: list[tuple[dict[str, str], bytes]]) -> pa.RecordBatch:
            out = {}
            for column, field in _FIELDS.items():
                values = [fields.get(field) for fields, _ in rows]
                number = column in _NUMBERS
                out[column] = pa.array([x and int(x) for x in values] if number else values, pa.int64() if number else pa.string())
            return pa.RecordBatch.from_pydict(out | {"block": pa.array([block for _, block in rows], pa.binary())})

        for batch in batches:
            for content in batch.column("content"):
                stream = io.BytesIO(content.as_buffer())
                if stream.getbuffer()[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                rows, size = [], 0
                for fields, block in parse_records(stream):
                    if ("warc-segment-number" in fields) == segments:
                        rows.append((fields, block))
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield ready(rows)
                        rows, size = [], 0
                yield ready(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def decode_response(block: bytes) -> tuple[bytes, int]:
    """Body of an HTTP response without its framing, and the length that its header gives, else that of the body."""
    head, _, body = block.partition(2 * _LINE)
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(_LINE)[1:])}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        parts, at = [], 0
        while True:
            end = body.index(_LINE, at)
            size = int(body[at:end].partition(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
    return body, int(fields.get(b"content-length", len(body)))


PAGE_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, payload_digest string, intact boolean"


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: its payload (null for revisits), length, SHA-1 and what it refers to.

    ``intact`` is false if segments are missing or the length or digest is not
    the one announced.
    """
    rest = ["record_type", "page_id", "url", "refers_to", "digest"]
    whole = read_records(spark, folder, segments=False)
    whole = whole.where(F.col("record_type").isin("response", "revisit")).select(*rest, "total_length", F.array("block").alias("blocks"))
    segments = read_records(spark, folder, segments=True)
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (
        segments.groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(*(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in rest), F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"), ordered.alias("parts"))
        .select(*rest, "total_length", F.col("parts.block").alias("blocks"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                block, announced = b"".join(row["blocks"]), (row["digest"] or "").removeprefix("sha1:")
                intact = row["total_length"] in (None, len(block))
                payload, length = decode_response(block) if intact else (None, None)
                digest = announced
                if row["record_type"] == "revisit":
                    payload = None
                elif payload is not None:
                    digest = hashlib.sha1(payload).hexdigest()
                    intact = digest == (announced or digest)
                rows.append({c: row[c] for c in ("page_id", "url", "record_type", "refers_to")} | {"payload": payload, "payload_bytes": length, "payload_digest": digest, "intact": intact})
            yield pa.RecordBatch.from_pylist(rows, _ARROW_PAGE)

    return whole.unionByName(joined).mapInArrow(decode, PAGE_SCHEMA)


_ARROW_PAGE = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
])
