"""Token ids of documents in bit-packed binary files.

File layout, little endian: packed ids, each in the fewest bits that hold the vocabulary,
in blocks of ``BLOCK`` ids that start on a byte; then the footer: byte offset of each block
(u64), doc_id (i64), has-id flag (u8) and end position (u64) of each document; then the
trailer: counts of ids, blocks and documents (u64 each), bits (u8) and ``MAGIC``.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.chunks import ChunkTable, chunk_lists, word_encoder, worker_table
from quarry.llm.tables import bucket_bounds, read_files, shuffle_partitions, write_files
from quarry.llm.words import slices
from quarry.session import new_work_dir

BLOCK = 65_536
MAGIC = b"PACKIDS\n"
TRAILER = struct.Struct("<QQQB8s")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes, as u32."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = flat.reshape(count, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def build_file(doc_ids: list[int | None], parts: list[bytes], bits: int) -> bytes:
    """One file of the documents' ids (u32 bytes each), in the given order."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    blocks = [pack(ids[at:at + BLOCK], bits) for at in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)], dtype="<u8")[:-1]
    ends = np.cumsum([len(p) // 4 for p in parts], dtype="<u8")
    keys = np.array([i or 0 for i in doc_ids], "<i8")
    named = np.array([i is not None for i in doc_ids], np.uint8)
    trailer = TRAILER.pack(len(ids), len(blocks), len(parts), bits, MAGIC)
    return b"".join([*blocks, offsets.tobytes(), keys.tobytes(), named.tobytes(), ends.tobytes(), trailer])


class TokenFile:
    """Random access to one packed file: ``ids(first, last)`` unpacks only the blocks it needs."""

    def __init__(self, content: bytes):
        self.data = memoryview(content)
        self.n_ids, blocks, docs, self.bits, magic = TRAILER.unpack(self.data[-TRAILER.size:])
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        at = len(content) - TRAILER.size - 8 * blocks - 17 * docs
        self.offsets = np.frombuffer(self.data, "<u8", blocks, at)
        at += 8 * blocks
        self.doc_ids = np.frombuffer(self.data, "<i8", docs, at)
        self.named = np.frombuffer(self.data, np.uint8, docs, at + 8 * docs).astype(bool)
        self.ends = np.frombuffer(self.data, "<u8", docs, at + 9 * docs).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids at positions ``first`` up to ``last``, the end excluded."""
        if first >= last:
            return np.zeros(0, "<u4")
        low, high = first // BLOCK, (last - 1) // BLOCK
        found = [
            unpack(self.data[int(self.offsets[k]):], min(BLOCK, self.n_ids - k * BLOCK), self.bits)
            for k in range(low, high + 1)
        ]
        return np.concatenate(found)[first - low * BLOCK:last - low * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, file_ids: int = 8_000_000) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending doc_id order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A null text
    is empty, so only the end id is written. Rows without a doc_id come first; rows that
    share one follow each other in order of their ids' bytes. The order runs through files by
    ``part``, then ``file``; each holds at most ``file_ids`` ids, or one longer document. An
    empty table writes no file.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        model = source.read()
    bits = max(1, (max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id)).bit_length())
    parts = shuffle_partitions(spark)
    bounds = bucket_bounds(docs.select("doc_id"), "doc_id", parts)
    shared = spark.sparkContext.broadcast(model)
    key, end = uuid.uuid4().hex, np.uint32(end_id)

    def table() -> ChunkTable:
        encode = word_encoder(Tokenizer.from_str(shared.value), fold=True)
        return ChunkTable(lambda chunk: array("I", encode(chunk)).tobytes())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_table(key, table)
        for batch in slices(batches, text=1):
            owner = np.searchsorted(bounds, batch.column(0).fill_null(-2**63).to_numpy(), "right") - 1
            values, which, rows = known.column(chunk_lists(batch.column(1), fold=True))
            sizes = np.array([len(v) // 4 for v in values], np.int32)
            lists = pa.ListArray.from_arrays(
                np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.frombuffer(b"".join(values), "<u4")
            )
            ids = lists.take(pa.array(which)).flatten().to_numpy()
            places = np.concatenate([[0], np.cumsum(sizes[which], dtype=np.int64)])[rows]
            packed = [
                struct.pack("<I", b - a + 1) + pack(np.append(ids[a:b], end).astype("<u4"), bits)
                for a, b in zip(places[:-1], places[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.maximum(owner, 0), pa.int32()), batch.column(0), pa.array(packed, pa.binary())],
                ["part", "doc_id", "packed"],
            )

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = 0, 0, 0
        keys: list = []
        texts: list[bytes] = []

        def flush() -> pa.RecordBatch:
            content = build_file(keys, texts, bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([held], pa.int64()),
                 pa.array([content], pa.binary())], ["part", "file", "ids", "content"]
            )

        for batch in batches:
            for part, doc_id, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                count = struct.unpack_from("<I", packed)[0]
                if held and held + count > file_ids:
                    yield flush()
                    number, held, keys, texts = number + 1, 0, [], []
                held += count
                keys.append(doc_id)
                texts.append(unpack(packed[4:], count, bits).tobytes())
        if keys:
            yield flush()

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "part int, doc_id long, packed binary")
    ordered = rows.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "packed")
    write_files(ordered.mapInArrow(files, "part int, file int, ids long, content binary"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the written files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. It adds the totals of earlier files,
    which their folder names hold, to the position in the document's own file.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file = TokenFile(batch.column(2)[row].as_py())
                starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                ids = file.ids(0, file.n_ids)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, file.ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), batch.column(0)[row].as_py(), np.int32)),
                     pa.array(np.full(len(starts), batch.column(1)[row].as_py(), np.int32)),
                     pa.array(file.doc_ids, mask=~file.named), pa.array(starts), pa.array(file.ends - starts),
                     pa.array(sums, pa.int64())],
                    ["part", "file", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    names = {"part": "int", "file": "int"}
    rows = read_files(spark, path, **names).mapInArrow(
        documents, "part int, file int, doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = read_files(spark, path, **names, ids="long").drop("content")
    firsts = sizes.select("part", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    return rows.join(firsts, ["part", "file"]).select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids as packed files in the work folder and read them back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_work_dir(spark, "token-files") + "/files"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)
