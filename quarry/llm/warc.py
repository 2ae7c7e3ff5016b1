"""WARC archives in seekable Zstandard bundles.

A bundle is a sequence of independent Zstandard frames of whole WARC records, closed by a
seek table in a skippable frame that lists every frame's sizes. Plain decoders read a bundle
from end to end; with the table a reader opens the one frame that holds a record. A table
beside the archive maps each page_id to the bundle, the frame and the offset within the frame
of its record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import materialise, read_files, write_files
from quarry.session import new_work_dir

# Numbers of the seekable format: a skippable frame's start and the seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "bundle string, frame int, offset int")


def record(page_id: int | None, url: str | None, digest: str, size: int, payload: bytes | None,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url:
        fields.append("WARC-Target-URI: " + "%20".join(url.split()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(frame: bytes, offset: int) -> tuple[dict[str, str], memoryview, int]:
    """Header fields (lower-case names), block and end of the record at ``offset``."""
    end = frame.index(b"\r\n\r\n", offset)
    lines = frame[offset:end].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError("no WARC record at this offset")
    fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines[1:])}
    start = end + 4
    last = start + int(fields["content-length"])
    return fields, memoryview(frame)[start:last], last + 4


def seek_table(content: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of a bundle."""
    count, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    sizes = [size for size, _ in struct.iter_unpack("<II", content[-9 - 8 * count:-9])]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes, strict=False))


def read_frame(content: bytes, frame: int) -> bytes:
    """The records of one frame; the others stay closed."""
    start, size = seek_table(content)[frame]
    return zstandard.decompress(content[start:start + size])


def bundle(frames: list[bytes]) -> bytes:
    """Compress each frame by itself and append the seek table."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    packed = [squeeze(frame) for frame in frames]
    table = b"".join(struct.pack("<II", len(p), len(f)) for p, f in zip(packed, frames, strict=True))
    footer = table + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return b"".join([*packed, struct.pack("<II", SKIPPABLE, len(footer)), footer])


def write_archive(pages: DataFrame, path: str, least_revisit: int = 0, date: str = "2000-01-01T00:00:00Z",
                  frame_bytes: int = 256 << 10, bundle_bytes: int = 32 << 20) -> None:
    """Write one record per row of ``pages`` (page_id, url, html; other columns are ignored).

    The payload is the html in UTF-8, empty for null. Of records with equal payloads of at
    least ``least_revisit`` bytes, the one with the largest page_id is a response and the
    others revisit it; repeated rows of that page_id are responses too, as are equal payloads
    that no page with an id has. Frames and bundles close once they reach their sizes.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"digest": F.sha1("html"), "size": F.octet_length("html").cast("long")})
    shared = materialise(
        rows.where(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").cast("long").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n"), "origins",
    )
    typed = rows.join(shared, "digest", "left").select(
        F.col("page_id").cast("long"), "url", "digest", "size",
        F.when(~F.col("page_id").eqNullSafe(F.col("origin")), F.col("origin")).alias("refers_to"), "html",
    ).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        frames, frame, held = [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{number:04d}"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([bundle(frames)], pa.binary())], ["bundle", "content"])

        for batch in batches:
            for page_id, url, digest, size, refers_to, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = None if html is None else html.encode()
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                frame.append(record(page_id, url, code, size, payload, refers_to, date))
                held += len(frame[-1])
                if held >= frame_bytes:
                    frames.append(b"".join(frame))
                    frame, held = [], 0
                    if sum(map(len, frames)) >= bundle_bytes:
                        yield flush()
                        number, frames = number + 1, []
        if frame:
            frames.append(b"".join(frame))
        if frames:
            yield flush()

    write_files(typed.mapInArrow(bundles, "bundle string, content binary"), path, last_byte="\x8f")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: what it holds and where it is.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; a response's digest is
    taken from the payload read. ``frame`` and ``offset`` address the record in ``bundle``.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda field: int(field[10:-1]) if field and len(field) > 11 else None
        for batch in batches:
            for k in range(batch.num_rows):
                name, content = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                rows = []
                for frame in range(len(seek_table(content))):
                    data, offset = read_frame(content, frame), 0
                    while offset < len(data):
                        fields, block, end = parse(data, offset)
                        head = bytes(block[:200]).split(b"\r\n\r\n", 1)[0]
                        size = int(head.rsplit(b": ", 1)[1])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if fields["warc-type"] == "response":
                            digest = base64.b32encode(hashlib.sha1(block[len(head) + 4:]).digest()).decode()
                        rows.append((number(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                     number(fields.get("warc-refers-to")), name, frame, offset))
                        offset = end
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32()]
    return read_files(spark, path, bundle="string").mapInArrow(records, RECORD)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """Store the places of all records beside the archive, by page_id, and return that table."""
    records = read_archive(spark, path)
    records.repartitionByRange("page_id").sortWithinPartitions("page_id").write.parquet(f"{path}-places")
    return spark.read.schema(records.schema).parquet(f"{path}-places")


def look_up(spark: SparkSession, path: str, page_ids: list[int]) -> DataFrame:
    """The payloads of a few pages of an indexed archive: page_id, payload (binary).

    Only the bundles that hold them are read, and of those only their frames are opened. A
    revisit gives the payload of the page that it refers to. Ids without a record give no row;
    repeated records of one id give a row each.
    """
    places = spark.read.parquet(f"{path}-places")
    asked = places.where(F.col("page_id").isin(page_ids)).collect()
    origins = {row.refers_to for row in asked if row.refers_to is not None}
    # Records of one origin are equal, so any of them serves.
    held = {row.page_id: row for row in places.where(F.col("page_id").isin([*origins])).collect()} if origins else {}
    wanted: dict[str, list] = {}
    for row in asked:
        place = row if row.refers_to is None else held[row.refers_to]
        wanted.setdefault(place.bundle, []).append((place.frame, place.offset, row.page_id))

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                content, frames = content.as_py(), {}
                for frame, offset, page_id in sorted(wanted[name]):
                    if frame not in frames:
                        frames = {frame: read_frame(content, frame)}
                    block = bytes(parse(frames[frame], offset)[1])
                    payload = block.split(b"\r\n\r\n", 1)[1]
                    yield pa.RecordBatch.from_arrays([pa.array([page_id]), pa.array([payload], pa.binary())], ["page_id", "payload"])

    if not wanted:
        return spark.createDataFrame([], "page_id long, payload binary")
    folders = [f"{path}/bundle={name}" for name in wanted]
    return read_files(spark, folders, bundle="string").mapInArrow(payloads, "page_id long, payload binary")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages in the work folder and list the records read back."""
    path = new_work_dir(spark, "archive") + "/bundles"
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    return index_archive(spark, path)
