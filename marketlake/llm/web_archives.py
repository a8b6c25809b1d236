"""Web pages in WARC 1.1 archives that can be read from any place.

Every archive is a bundle of independent Zstandard frames, each holding some
whole records, with a seek table as its last, skippable frame. Any Zstandard
tool unpacks a bundle to a plain WARC file, while the index of records (bundle,
frame, offset inside the frame) leads a reader to one record without unpacking
what lies before it.

A payload found on several pages is stored once, as a ``response``; the other
pages get a short ``revisit`` record that refers to it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import stage
from marketlake.session import fresh_dir

FRAME_BYTES = 1 << 20
READ_BYTES = 64 << 20
OUTPUT_BYTES = 8 << 20
# Payloads below this size are stored each time: a reference would be as long.
SHARED_BYTES = 100

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "page_id long, bundle string, frame long, offset long, length long"
RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)
RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


def record_uri(page_id: int | None) -> str:
    """A UUID of version 8 that carries the page's number; null has one of its own."""
    number = 0 if page_id is None else page_id & (2**64 - 1)
    return uuid.UUID(int=(page_id is None) << 80 | 8 << 76 | (number >> 52) << 64 | 2 << 62 | number & (2**52 - 1)).urn


def page_of(uri: str) -> int | None:
    """The page number that :func:`record_uri` put into ``uri``."""
    whole = uuid.UUID(uri).int
    number = (whole >> 64 & 0xFFF) << 52 | whole & (2**52 - 1)
    return None if whole >> 80 else number - (number >> 63 << 64)


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_uri(page_id)}>",
        "WARC-Date": written,
        "WARC-Target-URI": NO_URL if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~|{}^"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_uri(refers_to)}>"}
    return _head("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict[str, object]:
    """The fields of :data:`RECORD_SCHEMA` of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    original, url = fields.get("WARC-Refers-To"), fields["WARC-Target-URI"]
    return {
        "page_id": page_of(fields["WARC-Record-ID"][1:-1]),
        "url": None if url == NO_URL else url,
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(original[1:-1]) if original else None,
        "payload": None if original else payload,
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
    }


class Bundle:
    """A bundle being written: frames one after another, then the seek table."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.frames, self.waiting, self.size = out, [], [], 0
        self.zstd = zstandard.ZstdCompressor()

    def add(self, raw: bytes) -> tuple[int, int, int]:
        """Append a record; returns its frame, its offset there and its length."""
        if self.size and self.size + len(raw) > FRAME_BYTES:
            self.flush()
        self.waiting.append(raw)
        self.size += len(raw)
        return len(self.frames), self.size - len(raw), len(raw)

    def flush(self) -> None:
        packed = self.zstd.compress(b"".join(self.waiting))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def finish(self) -> None:
        if self.size:
            self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and packed size of every frame, from the seek table at the end of ``file``."""
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle has no seek table")
    file.seek(file.size() - 9 - 8 * count)
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        places.append((start, packed))
        start += packed
    return places


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, path = folder.partition(":")
    if colon and scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(folder)


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of every page whose payload an earlier page has.

    Only ids and digests are shuffled. A payload that very many pages share is
    one hot key of the join, which adaptive execution splits.
    """
    large = stage(pages.where(F.octet_length("payload") >= SHARED_BYTES).select("page_id", "digest"), "payload-digests")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    return large.join(first, "digest").where("not page_id <=> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, written: datetime | None = None) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder``; returns the index of records.

    ``folder`` is a URI or path that all executors reach (``file:``, ``hdfs:``,
    ``s3:``, ``gs:``). Every task writes a bundle under a new name, and the index is
    itself a stored table: what a lost or repeated task left behind is in no index.

    A null ``html`` is an empty payload. A null ``page_id`` is kept, but no record
    refers to it. Repeated rows get a record each; rows that repeat the smallest
    page_id with its payload are responses too. An empty table gives an empty index.
    Other columns are ignored.
    """
    moment = (written or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    found = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = shared_payloads(found).withColumnsRenamed({"page_id": "copy_id", "digest": "copy_digest"})
    marked = found.join(copies, F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, name = None, f"{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            if bundle is None and len(batch):
                files, base = _open_folder(folder)
                files.create_dir(base, recursive=True)
                bundle = Bundle(files.open_output_stream(f"{base}/{name}", compression=None))
            places = [bundle.add(record(*(v.as_py() for v in row), moment)) for row in zip(*batch.columns, strict=True)]
            frame, offset, length = zip(*places, strict=True) if places else ((), (), ())
            columns = [batch.column(0), pa.array([name] * len(batch), pa.string()), *(pa.array(c, pa.int64()) for c in (frame, offset, length))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.finish()

    return stage(marked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from the bundles in ``folder``.

    Any selection of the index will do; only the frames it names are unpacked, each
    by one task. ``payload`` is null for a revisit, whose size and digest come from
    its header. URLs come back with blanks and non-ASCII characters percent-encoded.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        zstd, name, number, file = zstandard.ZstdDecompressor(), None, None, None
        rows, size = [], 0
        for batch in batches:
            for bundle, frame, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    name, number, file = bundle, None, files.open_input_file(f"{base}/{bundle}")
                    places = frame_places(file)
                if frame != number:
                    file.seek(places[frame][0])
                    number, data = frame, zstd.decompress(file.read(places[frame][1]))
                rows.append(parsed(data[offset : offset + length]))
                size += length
                if size >= OUTPUT_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    wanted = index.select("bundle", "frame", "offset", "length").repartition(1 + total // READ_BYTES, "bundle", "frame")
    return wanted.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all web pages, read the archives back and describe every record.

    Size and digest of a response are computed from the payload as read back.
    """
    folder = folder or fresh_dir(spark, "web-archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, folder), folder).select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
