"""Web pages as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import scratch_path, stored
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.tables import table_path

# A frame is closed once it holds this much uncompressed data, a bundle once it holds this many compressed bytes.
FRAME_BYTES = 262_144
BUNDLE_BYTES = 268_435_456
# Uncompressed records that one task reads back, about.
READ_BYTES = 134_217_728
# Numbers of the seekable Zstandard format: a skippable frame that holds the seek table, and the mark that ends it.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
FOOTER_BYTES = 9

INDEX_SCHEMA = "page_id long, bundle string, frame int, record_offset long, record_length long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path within it of a plain path or a URI such as ``file:``, ``hdfs:`` or ``s3:``."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://") if ":" in path else f"file://{path}")


def _resolved(spark: SparkSession, folder: str) -> str:
    """``folder`` where Spark itself would write it: without a scheme, on the session's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return full.getPath() if full.getScheme() == "file" else full.toString()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame of a bundle: compressed and uncompressed size of every frame before it."""
    entries = b"".join(struct.pack("<II", *f) for f in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of a bundle."""
    size = file.size()
    file.seek(size - FOOTER_BYTES)
    count, _, magic = struct.unpack("<IBI", file.read(FOOTER_BYTES))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    file.seek(size - FOOTER_BYTES - 8 * count)
    frames, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        frames.append((start, packed))
        start += packed
    return frames


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One ``response`` record, or a ``revisit`` that names the page whose payload is the same.

    A revisit keeps the HTTP header with the full payload's length and leaves
    the payload out.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c for c in url or "" if c.isprintable() and c != " ")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {address}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload of one record; a revisit's payload is None."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line.split(b": ")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "id": fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">"),
        "type": fields["WARC-Type"],
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": fields["WARC-Refers-To"].removeprefix("<urn:page:").removesuffix(">") if revisit else None,
        "payload_bytes": length,
        "payload": None if revisit else payload,
    }


class _Bundle:
    """One file being written: frames of whole records, then the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, inner = _open(self.path)
        self.file = system.open_output_stream(inner, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.buffer = io.BytesIO()
        self.size = 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        if self.buffer.tell() >= FRAME_BYTES:
            self.close_frame()
        at = self.buffer.tell()
        self.buffer.write(record)
        return self.path, len(self.frames), at, len(record)

    def close_frame(self) -> None:
        data = self.buffer.getvalue()
        if data:
            packed = zstandard.ZstdCompressor(level=3).compress(data)
            self.file.write(packed)
            self.frames.append((len(packed), len(data)))
            self.size += len(packed)
            self.buffer = io.BytesIO()

    def close(self) -> None:
        self.close_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()


def _write(folder: str):
    """Write a task's pages into bundles and return the place of every record."""

    def index(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        names = ["page_id", "bundle", "frame", "record_offset", "record_length"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page, url, html, refers in zip(*batch.columns):
                if bundle is None or bundle.size >= BUNDLE_BYTES:
                    if bundle is not None:
                        bundle.close()
                    bundle = _Bundle(folder)
                payload = (html.as_py() or "").encode("utf-8", "replace")
                page_id = page.as_py()
                rows.append((page_id, *bundle.add(warc_record(page_id, url.as_py(), payload, refers.as_py()))))
            yield index(rows)
        if bundle is not None:
            bundle.close()

    return run


def write_bundles(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record into bundles under ``folder``; return where each record lies.

    Of pages with the same payload, at least ``min_revisit_bytes`` long, the
    one with the largest id is written in full and the others refer to it. The
    payloads are compared by SHA-1, the digest that the records carry.

    Records are grouped into frames that decompress by themselves, and a seek
    table closes each bundle, so one record costs one frame to read. A task that
    is run again writes new files and its index names only those, so a lost
    executor leaves files that nothing refers to, never a wrong record.

    NULL html is an empty payload. Pages that share id and payload are all
    written in full when theirs is the largest id. A page with a NULL id refers
    to the group's largest id, or is written in full if there is none.

    Returns ``page_id, bundle, frame, record_offset, record_length``; offsets
    count within the uncompressed frame.
    """
    folder = _resolved(pages.sparkSession, folder)
    system, inner = _open(folder)
    system.create_dir(inner, recursive=True)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    repeated = (
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("full"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .select("digest", "full")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("full")), F.col("full"))
    placed = rows.join(broadcast_if_small(repeated), "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    return stored(placed.mapInArrow(_write(folder), INDEX_SCHEMA), "warc-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records named by index rows; rows arrive sorted by bundle and frame, so each frame is read once."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    path, frame, file, frames, data = None, None, None, [], b""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        rows, held = [], 0
        for r in batch.select(["bundle", "frame", "record_offset", "record_length"]).to_pylist():
            if r["bundle"] != path:
                path, frame = r["bundle"], None
                system, inner = _open(path)
                file = system.open_input_file(inner)
                frames = read_seek_table(file)
            if r["frame"] != frame:
                frame = r["frame"]
                start, size = frames[frame]
                file.seek(start)
                data = zstandard.ZstdDecompressor().decompress(file.read(size))
            found = parse_record(data[r["record_offset"] : r["record_offset"] + r["record_length"]])
            number = lambda x: int(x) if x else None
            rows.append((number(found["id"]), found["payload_bytes"], found["digest"], found["type"], number(found["refers_to"]), found["payload"]))
            held += r["record_length"]
            if held > 16_000_000:
                yield batch_of(rows)
                rows, held = [], 0
        yield batch_of(rows)


def read_bundles(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, each by its frame and its offset in that frame.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload``; a revisit's payload is NULL. Tasks are counted by the records'
    bytes, since the index itself is far smaller than what it leads to.
    """
    size = index.agg(F.sum("record_length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / READ_BYTES))
    return index.repartition(tasks, "bundle", F.floor(F.col("frame") / 64)).sortWithinPartitions("bundle", "frame", "record_offset").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archive_pages_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive the ``pages`` table as WARC bundles in the shared folder and report what they hold."""
    index = write_bundles(spark.read.parquet(table_path(base, "pages")), scratch_path(spark, "warc"))
    return read_bundles(index).drop("payload")


# States the same result on the pages table, except for the digest's base 32 text.
ARCHIVE_PAGES_SQL = """
SELECT page_id,
       octet_length(encode(coalesce(html, ''))) AS payload_bytes,
       CASE WHEN page_id = max(page_id) OVER same THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> max(page_id) OVER same THEN max(page_id) OVER same END AS refers_to
FROM pages
WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
