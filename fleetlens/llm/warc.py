"""Web archives: writing pages as WARC records and reading them back whole.

Each page becomes an HTTP response in chunked transfer coding. Pages whose payload
another page already has become `revisit` records without payload. Responses over
`segment_bytes` are cut into a first record and `continuation` records, which any
file may hold. Reading groups the segments by their origin record, orders them by
number, checks the total length and undoes the chunked coding.

Archives are gzip files written and read by Spark's own sources, so any shared file
system will do. Segments and chunks are cut between characters.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize

VERSION = b"WARC/1.1"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32_768
RECORDS_PER_FILE = 20_000
_LINE = b"\r\n"
_RECORD_END = _LINE + _LINE


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most `size` bytes (at least 4) that end between UTF-8 characters."""
    at = 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80 and end > at + 1:
            end -= 1
        yield data[at:end]
        at = end


def encode_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer coding of a payload."""
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in _cut(payload, size)) + b"0\r\n\r\n"


def decode_chunks(body: bytes) -> bytes:
    """Undo chunked transfer coding; raises ValueError if it is cut short or malformed."""
    parts, at = [], 0
    while True:
        line = body.index(_LINE, at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size : at + size + 2] != _LINE:
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[at : at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    clean = lambda value: str(value).replace("\r", "%0D").replace("\n", "%0A").encode()
    lines = [VERSION, *(name.encode() + b": " + clean(value) for name, value in headers.items() if value is not None), b"Content-Length: %d" % len(block)]
    return _LINE.join(lines) + _RECORD_END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Target-URI": url,
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response", "Page-ID": page_id}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if refers_to is not None:
        yield _record(headers | {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": refers_to}, http)
        return
    block = http + encode_chunks(payload)
    segments = list(_cut(block, segment_bytes))
    if len(segments) == 1:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        total = len(block) if number == len(segments) else None
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": record_id,
                       "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, segment)


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
                  records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write `pages` (`page_id`, `url`, `html`) as compressed archives to the new folder `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, that with the
    smallest page_id is a response and the others revisit it. Null html is empty. Rows
    that repeat both id and payload of a response are responses too; a page without id
    is one if no page with an id has its payload.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("same", F.sha1(F.col("html").cast("binary")))
    first = pages.groupBy("same").agg(F.min("page_id").alias("first"))
    revisits = (F.octet_length("html") >= least_revisit_bytes) & ~F.col("first").eqNullSafe(F.col("page_id"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                records = page_records(row["page_id"], row["url"], row["html"].encode("utf-8", "surrogatepass"), row["refers_to"], segment_bytes)
                yield pa.record_batch([pa.array([r.decode("utf-8", "surrogatepass") for r in records])], names=["value"])

    (pages.join(first, "same").select("page_id", "url", "html", F.when(revisits, F.col("first")).alias("refers_to"))
     .mapInArrow(run, "value string").write.option("maxRecordsPerFile", records_per_file)
     .text(path, compression="gzip", lineSep=_RECORD_END.decode()))


def parse_records(compressed: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzip archive, unpacked as it is read."""
    unpack, held, at = zlib.decompressobj(31), b"", 0

    def more() -> bool:
        nonlocal held, at, unpack, compressed
        if unpack.eof and unpack.unused_data:
            compressed, unpack = unpack.unused_data, zlib.decompressobj(31)
        new = unpack.decompress(compressed, 1 << 20)
        compressed = unpack.unconsumed_tail
        held, at = held[at:] + new, 0
        return bool(new)

    while True:
        while (end := held.find(_RECORD_END, at)) < 0:
            if not more():
                if held[at:].strip():
                    raise ValueError("the archive ends inside a record")
                return
        version, *lines = held[at:end].split(_LINE)
        if not version.startswith(b"WARC/"):
            raise ValueError("no record starts where the last one ends")
        headers = {name: value.strip() for name, _, value in (line.decode("utf-8", "surrogatepass").partition(":") for line in lines)}
        at, size = end + 4, int(headers["Content-Length"])
        while len(held) - at < size + 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield headers, held[at : at + size]
        at += size + 4


_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "origin_id": "WARC-Segment-Origin-ID", "url": "WARC-Target-URI", "digest": "WARC-Payload-Digest"}
_NUMBERS = {"segment": "WARC-Segment-Number", "total": "WARC-Segment-Total-Length", "page_id": "Page-ID", "refers_to": "Refers-To-Page-ID"}
_RECORDS = pa.schema([*((name, pa.string()) for name in _FIELDS), *((name, pa.int64()) for name in _NUMBERS), ("block", pa.binary())])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, one row each, segments apart."""

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in parse_records(content.as_py()):
                    rows.append({name: headers.get(field) for name, field in _FIELDS.items()} | {"block": block}
                                | {name: int(headers[field]) if field in headers else None for name, field in _NUMBERS.items()})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
            .mapInArrow(run, ", ".join([*(f"{n} string" for n in _FIELDS), *(f"{n} long" for n in _NUMBERS), "block binary"])))


def reassembled(records: DataFrame) -> DataFrame:
    """Join the segments of each record. Fails if one is missing or the length is not
    the one that the last segment states."""
    whole = records.filter("segment is null").drop("origin_id", "segment", "total")
    parts = F.transform(F.array_sort("parts"), lambda x: x["block"])
    names = [c for c in whole.columns if c not in ("record_id", "block")]
    joined = (records.filter("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(F.collect_list(F.struct("segment", "block")).alias("parts"), F.max("total").alias("total"),
                   F.max(F.when(F.col("segment") == 1, F.struct(*names))).alias("head"))
              .select("record_id", "head.*", "total", F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b)).alias("block"))
              .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block"))
                          .otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "record_id")).cast("binary"))))
    return whole.unionByName(joined.drop("total"))


def _payloads(batches):
    names = ["page_id", "record_type", "refers_to", "digest", "payload"]
    for batch in batches:
        payloads = []
        for kind, block, digest in zip(*(batch.column(c).to_pylist() for c in ("record_type", "block", "digest"))):
            payload = decode_chunks(block[block.index(_RECORD_END) + 4 :]) if kind == "response" else None
            if payload is not None and f"sha1:{payload_digest(payload)}" != digest:
                raise ValueError("a payload does not match its digest")
            payloads.append(payload)
        bare = [digest.removeprefix("sha1:") for digest in batch.column("digest").to_pylist()]
        yield pa.record_batch([*(batch.column(c) for c in names[:3]), pa.array(bare, pa.string()), pa.array(payloads, pa.binary())], names=names)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of an archive folder: `page_id`, `record_type`, `refers_to`, `digest` and the decoded
    `payload` (null for revisits). Payloads are checked against their digests."""
    return reassembled(read_records(spark, path)).mapInArrow(
        _payloads, "page_id long, record_type string, refers_to long, digest string, payload binary")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the whole pages table on the shared folder and describe what is read back."""
    path = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    found = materialize(read_pages(spark, path).withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).drop("payload"), "pages")
    sizes = found.filter("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("_bytes"))
    return found.join(sizes, "digest").select("page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
                                              F.col("digest").alias("payload_digest"), "record_type", "refers_to")
