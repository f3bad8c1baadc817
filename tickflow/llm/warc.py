"""Web archives: writing captures as WARC records and joining them again on reading.

Each capture is a request, a response (or a revisit, where another capture has
the same payload) and a metadata record. Request and metadata name the
response in WARC-Concurrent-To, and reading joins them by it. Every record is
a gzip member of its own.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import new_run_dir
from tickflow.sources.files import read_landed

MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
GZIP_LEVEL = 4
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string,"
    " payload_digest string, http_header string, payload binary"
)


def one_line(value: str) -> str:
    """A header value may not break its line."""
    return " ".join(value.split())


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member; fields without a value are left out."""
    named = {"WARC-Type": kind, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {one_line(v)}\r\n" for k, v in named.items() if v is not None)
    data = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(data, GZIP_LEVEL, mtime=0)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Name each capture of `pages` (page_id, url, html), and the one it revisits, if any.

    Of captures with equal payloads of at least `min_bytes` bytes the one with
    the largest page_id is the response, which the others revisit. Rows equal
    in all three columns are one capture. Only digests are grouped, not payloads.
    """
    captures = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    name = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    uuid_text = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    captures = captures.withColumn("record_id", F.format_string("<urn:uuid:%s>", uuid_text))
    large = captures.where(F.octet_length("payload") >= min_bytes).select("digest", "page_id", "record_id")
    originals = (
        large.groupBy("digest")
        .agg(F.max(F.struct("page_id", "record_id")).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", F.col("original.record_id").alias("refers_to"))
    )
    revisits = (
        large.join(originals, "digest").where("record_id != refers_to").select("record_id", "refers_to").distinct()
    )
    return captures.join(revisits, "record_id", "left")


def write_archives(captures: DataFrame, folder: str, captured_at: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write the result of `with_revisits` to archive files in `folder`, one per task.

    Returns the list of files, itself stored in the folder. A task that runs
    again writes a new file; only files of finished tasks are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, name = None, f"pages-{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    store, path = fs.FileSystem.from_uri(folder)
                    store.create_dir(path, recursive=True)
                    sink = store.open_output_stream(f"{path}/{name}", compression=None)
                own, payload, url = row["record_id"], row["payload"], row["url"]
                common = {"WARC-Date": captured_at, "WARC-Target-URI": url}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                fields = common | {
                    "WARC-Record-ID": own,
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
                    "Content-Type": "application/http;msgtype=response",
                }
                if row["refers_to"] is None:
                    sink.write(record("response", fields, http.encode() + payload))
                else:
                    fields |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": IDENTICAL}
                    sink.write(record("revisit", fields, http.encode()))
                beside = lambda part: common | {
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, part + own)}>",
                    "WARC-Concurrent-To": own,
                }
                request = f"GET {one_line(url or '/')} HTTP/1.1\r\n\r\n".encode()
                sink.write(record("request", beside("request") | {"Content-Type": "application/http;msgtype=request"}, request))
                about = "" if row["page_id"] is None else f"page_id: {row['page_id']}\r\n"
                sink.write(record("metadata", beside("metadata") | {"Content-Type": "application/warc-fields"}, about.encode()))
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    captures.mapInArrow(write, "file string").write.parquet(f"{folder}/files")
    return captures.sparkSession.read.parquet(f"{folder}/files")


def gzip_members(source) -> Iterator[bytes]:
    """The unpacked gzip members of a file, read a piece at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], source.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or source.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD_SCHEMA for one record; what it lacks is null."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        fields[key.lower()] = value.strip()
    block, http = rest[: int(fields.get("content-length", 0))], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and len(digest) == 37:
        digest = base64.b32decode(digest[5:]).hex()
    return (
        kind, fields.get("warc-record-id"), fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
        fields.get("warc-target-uri"), digest.removeprefix("sha1:").lower() or None,
        http and http.decode("utf-8", "replace"), None if kind == "revisit" else block,
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives listed in `folder`, one row each."""
    files = spark.read.parquet(f"{folder}/files")
    types = [pa.string()] * 7 + [pa.binary()]
    names = [f.split()[0] for f in RECORD_SCHEMA.split(",")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for data in gzip_members(source):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, request, response, metadata), each a record or null.

    Records belong together if they name the same record in WARC-Concurrent-To
    or are that record. `response` holds a response or a revisit. A record read
    twice counts once; parts whose response is missing form a capture without one.
    """
    part = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    of = lambda *kinds: F.max(F.when(F.col("record_type").isin(*kinds), part))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive `pages` and return how each capture reads back from the files."""
    folder = new_run_dir(spark, "warc")
    write_archives(with_revisits(read_landed(spark, data_dir, "pages")), folder)
    records = read_records(spark, folder)
    is_response = F.col("record_type") == "response"
    declared = F.regexp_extract("http_header", r"(?i)content-length:\s*(\d+)", 1)
    light = records.select(
        "record_type", "record_id", "concurrent_to", "refers_to",
        F.when(is_response, F.octet_length("payload")).otherwise(F.try_to_number(declared, F.lit("999999999999999999")))
        .cast("long").alias("payload_bytes"),
        F.when(is_response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", F.regexp_extract(F.col("payload").cast("string"), r"page_id: (-?\d+)", 1))
        .alias("about"),
    )
    captures = assemble_captures(light).select(
        "capture_id", "response.*", F.expr("try_cast(metadata.about AS BIGINT)").alias("page_id")
    )
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original_page")
    )
    return captures.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original_page").alias("refers_to")
    )
