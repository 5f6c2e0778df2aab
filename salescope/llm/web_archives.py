"""Web archives (WARC 1.1) in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. Each bundle ends with a seek
table, a skippable frame that lists the size of every frame, so any Zstandard tool can
unpack the bundle and a reader can fetch one frame. The record index maps every record
identifier to its bundle, frame and offset within the decompressed frame.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the largest id
is stored in full; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.files import create_file, open_file
from salescope.llm.tables import corpus_table, saved
from salescope.sources.workspace import new_run_dir

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
ARCHIVE_DATE = "2024-01-01T00:00:00Z"

# The public seekable format: a skippable frame with two sizes per frame, then frame count,
# descriptor and magic number.
_SKIPPABLE = 0x184D2A5E
_SEEK_MAGIC = 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")
_ENTRY = struct.Struct("<II")

_INDEX_SCHEMA = "record_id string, bundle string, frame int, frame_offset long, record_bytes long"
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, payload binary"
)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BundleWriter:
    """Appends records to frames, frames to a bundle file, and the seek table at its end."""

    def __init__(self, folder: str):
        self.path, self._out = create_file(folder, ".warc.zst")
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []
        self.bytes_written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Stores a record; its frame number and its offset in the decompressed frame."""
        if self._frame and len(self._frame) + len(record) > FRAME_BYTES:
            self._close_frame()
        place = len(self._sizes), len(self._frame)
        self._frame += record
        return place

    def _close_frame(self) -> None:
        packed = self._compressor.compress(bytes(self._frame))
        self._out.write(packed)
        self._sizes.append((len(packed), len(self._frame)))
        self.bytes_written += len(packed)
        self._frame = bytearray()

    def close(self) -> None:
        if self._frame:
            self._close_frame()
        table = b"".join(_ENTRY.pack(*sizes) for sizes in self._sizes) + _FOOTER.pack(len(self._sizes), 0, _SEEK_MAGIC)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self._out.close()


def read_seek_table(bundle: pa.NativeFile) -> list[tuple[int, int, int]]:
    """``(offset, compressed size, size)`` of every frame, from the end of the file."""
    size = bundle.size()
    bundle.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(bundle.read(_FOOTER.size))
    if magic != _SEEK_MAGIC:
        raise ValueError("the file has no seek table")
    bundle.seek(size - _FOOTER.size - count * _ENTRY.size)
    frames, offset = [], 0
    for packed, unpacked in _ENTRY.iter_unpack(bundle.read(count * _ENTRY.size)):
        frames.append((offset, packed, unpacked))
        offset += packed
    return frames


def read_frame(bundle: pa.NativeFile, offset: int, packed: int) -> bytes:
    bundle.seek(offset)
    return zstandard.ZstdDecompressor().decompress(bundle.read(packed))


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    digits = name[len("<urn:page:") : -1] if name else ""
    return int(digits) if digits else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that repeats only the HTTP headers."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # A control character in an address would end its header line.
    address = "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {ARCHIVE_DATE}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode().split("\r\n")[1:]
    return {key: value for key, _, value in (line.partition(": ") for line in lines)}, end + 4


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a decompressed frame, as rows of the record schema."""
    at = 0
    while at < len(data):
        head, body = _headers(data, at)
        http, payload = _headers(data, body)
        end = body + int(head["Content-Length"])
        revisit = head["WARC-Type"] == "revisit"
        content = None if revisit else data[payload:end]
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if content is not None and hashlib.sha1(content).hexdigest() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
        name = head["WARC-Record-ID"]
        yield (name, _page_of(name), head["WARC-Target-URI"], int(http["Content-Length"]), digest,
               head["WARC-Type"], _page_of(head.get("WARC-Refers-To")), content)
        at = end + 4


def _arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_INDEX = pa.schema(
    [("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("frame_offset", pa.int64()), ("record_bytes", pa.int64())]
)
_RECORDS = pa.schema(
    [("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, refers_to`` of every page; null html is an empty payload.

    Rows that repeat the largest id of their payload are all stored in full, and so are
    pages without an id, which no record could name.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    payloads = payloads.withColumn("same", F.when(large & F.col("page_id").isNotNull(), F.sha1("payload")))
    stored = (
        payloads.where("same is not null")
        .groupBy("same")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("same", "stored")
    )
    refers_to = F.when(F.col("stored") != F.col("page_id"), F.col("stored"))
    return payloads.join(saved(stored, "stored"), "same", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one record per page into bundles under ``folder``; returns the record index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle is not None and bundle.bytes_written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
                if bundle is None:
                    bundle = BundleWriter(folder)
                record = build_record(*values)
                rows.append((record_name(values[0]), bundle.path, *bundle.add(record), len(record)))
            yield _arrow(rows, _INDEX)
        if bundle is not None:
            bundle.close()

    return saved(mark_revisits(pages).mapInArrow(write, _INDEX_SCHEMA), "record-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that the index names; the payload of revisits is null."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as bundle:
                    table = read_seek_table(bundle)
                offsets, packed, _ = zip(*table)
                yield pa.RecordBatch.from_pydict({"bundle": [path] * len(table), "at": pa.array(offsets, pa.int64()), "packed": pa.array(packed, pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset, packed in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(path) as bundle:
                    yield _arrow(list(parse_records(read_frame(bundle, offset, packed))), _RECORDS)

    bundles = index.select("bundle").distinct()
    listed = bundles.mapInArrow(frames, "bundle string, at long, packed long")
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(parts).mapInArrow(records, _RECORD_SCHEMA)


def read_records(index: DataFrame, names: DataFrame) -> DataFrame:
    """Only the records with the given ``record_id``, fetched frame by frame through the index."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, frame, offsets, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(path) as bundle:
                    data = read_frame(bundle, *read_seek_table(bundle)[frame][:2])
                yield _arrow([r for at, n in zip(offsets, sizes) for r in parse_records(data[at : at + n])], _RECORDS)

    wanted = index.join(names.select("record_id").distinct(), "record_id", "left_semi")
    by_frame = wanted.groupBy("bundle", "frame").agg(F.collect_list(F.struct("frame_offset", "record_bytes")).alias("r"))
    return by_frame.select("bundle", "frame", "r.frame_offset", "r.record_bytes").mapInArrow(fetch, _RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reads the archives back: one row per record, without the payload."""
    index = write_archives(corpus_table(spark, data_dir, "pages"), new_run_dir(spark, "web-archives"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
