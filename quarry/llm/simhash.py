"""Near copies by SimHash fingerprints, found through an index of byte positions.

Fingerprints of 64 bits that differ in at most two bits share at least six of their eight
bytes. A single byte has too few values to be selective, so a posting is keyed by the values
at six byte positions: two fingerprints meet in one exactly when the tally of their shared
positional bytes reaches that guaranteed six. Within a posting only two bytes are left to
differ, so it holds at most 65,536 fingerprints however large the corpus is. A posting
yields a chain of candidate pairs instead of all pairs; each is tallied and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import materialise

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """SimHash of the ``width``-word shingles of a text in lower-case ASCII, 0 without words.

    Words are runs between ASCII white space. Shorter texts form one shingle. A bit is set
    when it is set in more than half of the shingles' XXH64 values, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    spans = zip(*(words[i:] for i in range(min(width, len(words)))), strict=False)
    values = np.array([hashed(b" ".join(span), seed) for span in spans], "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(values[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, copy (a hash of the text) and the fingerprint's bits (a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, width) for t in batch.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(values.view(np.int64))], ["doc_id", "copy", "bits"]
            )

    return docs.select("doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, copy long, bits long"
    )


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of at most ``distance`` (0 to 2) bits apart.

    ``prints`` has one row per distinct ``bits`` with its representative ``doc``. Pairs that
    other pairs connect may be missing; no pair joins what is further apart.
    """
    keep = 8 - distance
    masks = [sum(0xFF << (8 * p) for p in positions) for positions in combinations(range(8), keep)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            bits = lists.flatten().field(0).to_numpy().view(np.uint64)
            docs = lists.flatten().field(1).to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            posting = np.repeat(np.arange(len(sizes)), sizes)
            free = ~np.repeat(np.array(masks, np.uint64)[batch.column(0).to_numpy()], sizes)
            # Two members at most two bits apart have a value in common that lies within one
            # bit of both. Members of a value are linked to one of them: to its own member,
            # which is one bit from the others, if there is one.
            rows, near = [np.arange(len(bits))], [bits]
            for bit in range(64 if distance else 0):
                at = np.flatnonzero(free >> np.uint64(bit) & np.uint64(1))
                rows.append(at)
                near.append(bits[at] ^ np.uint64(1 << bit))
            row, value = np.concatenate(rows), np.concatenate(near)
            flipped = np.arange(len(row)) >= len(bits)
            order = np.lexsort((flipped, value, posting[row]))
            row, value = row[order], value[order]
            meet = np.r_[False, (posting[row[1:]] == posting[row[:-1]]) & (value[1:] == value[:-1])]
            first = np.maximum.accumulate(np.where(meet, 0, np.arange(len(row))))
            a, b = row[meet], row[first[meet]]
            apart = bits[a] ^ bits[b]
            shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            kept = (shared >= keep) & (np.bitwise_count(apart) <= distance)
            pairs = np.unique(np.stack([docs[a[kept]], docs[b[kept]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    spots = F.explode(F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("bits").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(signed)
    ])).alias("spot")
    postings = (
        prints.select(spots, "bits", "doc").groupBy("spot")
        .agg(F.collect_list(F.struct("bits", "doc")).alias("members")).where(F.size("members") > 1)
    )
    return postings.select("spot.positions", "members").mapInArrow(linked, "a long, b long")


def near_copy_groups(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (hex), component_id, copy.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest doc_id that links reach, its own included. ``docs`` needs
    ``doc_id`` (integer) and ``text``; other columns are ignored. Null and empty texts have
    fingerprint zero, which links like any other. Repeated rows give repeated rows. A null
    doc_id names no group but gets the group of its fingerprint, or null where no document
    with an id has that. ``copy`` is a hash of the text that tells rows of one doc_id apart.
    """
    rows = materialise(fingerprints(docs, width), "fingerprints")
    prints = rows.groupBy("bits").agg(F.min(F.col("doc_id").cast("long")).alias("doc")).where("doc IS NOT NULL")
    roots = connected_components(near_pairs(prints, distance))
    groups = prints.join(roots, prints.doc == roots.node, "left").select(
        "bits", F.coalesce("root", "doc").alias("component_id")
    )
    return rows.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "copy"
    )


def one_of_each_group(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-copy group: the one with the smallest doc_id.

    All columns stay. Of repeated rows one stays. Documents without an id give way to those
    with one; among themselves, one of each fingerprint stays.
    """
    groups = near_copy_groups(docs, width, distance)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "copy")
    alone = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = groups.groupBy("component_id", alone).agg(F.min(first).alias("row")).select(
        F.col("row.doc_id").alias("id"), F.col("row.copy").alias("same")
    )
    # The caller's columns travel as one, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("copy"))
    return rows.join(
        kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("same")), "left_semi"
    ).dropDuplicates(["doc_id", "copy"]).select("row.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
