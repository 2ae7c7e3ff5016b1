"""Passages that repeat across documents, found exactly through super-k-mers of words.

A window is ``WINDOW`` consecutive words of a document. Neighbouring windows that share a
minimiser, the least hash of their ``GRAM``-word runs, travel as one packed string to the
minimiser's pack, so that each word is sent about three times instead of ``WINDOW`` times.
Equal windows have equal minimisers and meet in one pack, where sorting finds the smallest
doc_id of each. A task first settles repeats among its own documents and sends only the
earliest of them, so a passage in a third of all documents reaches its pack once per task
batch and not once per document.

Runs of words that are frequent in the corpus come last in the order of hashes, so that
common phrases seldom are minimisers. A window made of nothing else goes to a pack by its own
hash, which spreads the windows of one frequent minimiser over all packs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import materialise, shuffle_partitions
from quarry.llm.words import hashed_words, slices

WINDOW = 13
GRAM = 3
_SPANS = "doc_id long, copy int, first int, last int"
# A run of words is frequent if its bin holds over one in ``SHARES`` of a pack's part of all runs.
BINS, SHARES = 256, 16
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def run_hash(words: np.ndarray, width: int, factor: np.uint64) -> np.ndarray:
    """Hash of the ``width`` words from each position on, by joining runs half as long."""
    total, span = words, 1
    while span < width:
        step = min(span, width - span)
        left = total[:max(0, len(total) - step)]
        total = (left ^ (left >> np.uint64(29))) * factor + total[step:]
        span += step
    return total * factor ^ (total >> np.uint64(32))


def later_copies(words: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the windows from positions ``at`` also start in a document with a smaller id.

    Windows count as equal when two independent 64-bit hashes agree.
    """
    key = run_hash(words, WINDOW, _FACTORS[0])[at]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    some = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    gone = np.zeros(len(at), bool)
    if len(some):
        proof = run_hash(words, WINDOW, _FACTORS[1])[at[some]]
        some, proof = (x[np.lexsort((proof, key[some]))] for x in (some, proof))
        first = np.r_[True, (key[some[1:]] != key[some[:-1]]) | (proof[1:] != proof[:-1])]
        least = np.minimum.reduceat(doc[some], np.flatnonzero(first))
        gone[some] = doc[some] > least[np.cumsum(first) - 1]
    return gone


def runs(at: np.ndarray, *alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the first and last of each run of consecutive positions with equal ``alike``."""
    if not len(at):
        return at[:0].astype(int), at[:0].astype(int)
    new = at[1:] != at[:-1] + 1
    for values in alike:
        new |= values[1:] != values[:-1]
    starts = np.r_[0, np.flatnonzero(new) + 1]
    return starts, np.r_[starts[1:], len(at)] - 1


def _spans(doc: np.ndarray, copy: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    return [pa.array(doc.astype(np.int64)), pa.array(copy.astype(np.int32)),
            pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))]


def frequent_runs(texts: DataFrame, packs: int) -> np.ndarray:
    """Which of ``BINS * packs`` bins hold frequent runs of ``GRAM`` words, counted over all texts.

    A task reports only bins that are frequent in its own texts, at most ``2 * SHARES * packs``.
    """
    bins, most = BINS * packs, SHARES * packs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bins, np.int64)
        for batch in slices(batches, text=0):
            _, words, _ = hashed_words(batch.column(0))
            counts += np.bincount((run_hash(words, GRAM, _FACTORS[1]) % np.uint64(bins)).astype(np.int64), minlength=bins)
        total = counts.sum()
        many = np.flatnonzero(counts * 2 * most > total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-1, many]), pa.array(np.r_[total, counts[many]])], ["bin", "n"]
        )

    found = materialise(
        texts.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")), "runs"
    )
    total = found.where("bin = -1").select("n").first()
    frequent = np.zeros(bins, bool)
    if total:
        frequent[[row.bin for row in found.where((F.col("bin") >= 0) & (F.col("n") * most > total.n)).collect()]] = True
    return frequent


def minimisers(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """What decides the pack of each window: its least run of words, or its own hash if all are frequent."""
    grams = run_hash(words, GRAM, _FACTORS[1])
    late = frequent[(grams % np.uint64(len(frequent))).astype(np.int64)]
    grams = grams >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63)
    count = max(0, len(words) - WINDOW + 1)
    least = grams[:count]
    for j in range(1, WINDOW - GRAM + 1):
        least = np.minimum(least, grams[j:j + count])
    return np.where(least >> np.uint64(63), run_hash(words, WINDOW, _FACTORS[0]), least)


def _packed(docs: pa.RecordBatch, packs: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Settled spans of one slice of documents, then its super-k-mers, one row per pack."""
    names = ["pack", "blob", "doc_id", "copy", "first", "last"]
    ids, copies = docs.column(0).fill_null(0).to_numpy(), docs.column(1).to_numpy()
    named = docs.column(0).is_valid().to_numpy(zero_copy_only=False)
    flat, words, row = hashed_words(docs.column(2))
    count = len(words) - WINDOW + 1
    if count <= 0:
        return
    at = np.flatnonzero((row[:count] == row[WINDOW - 1:]) & named[row[:count]])
    origin = np.searchsorted(row, np.arange(docs.num_rows))
    gone = later_copies(words, at, ids[row[at]])

    lost = at[gone]
    first, last = runs(lost, row[lost])
    owner = row[lost[first]]
    settled = _spans(ids[owner], copies[owner], lost[first] - origin[owner], lost[last] + WINDOW - origin[owner])
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[owner] % packs, pa.int32()), pa.nulls(len(first), pa.binary()), *settled], names
    )

    least = minimisers(words, frequent)
    at = at[~gone]
    first, last = runs(at, least[at])
    if not len(first):
        return
    pack = (least[at[first]] % np.uint64(packs)).astype(np.int32)
    order = np.argsort(pack, kind="stable")
    pack, start = pack[order], at[first[order]]
    size = at[last[order]] + WINDOW - start
    ends = np.cumsum(size)
    places = np.arange(ends[-1]) + np.repeat(start - (ends - size), size)
    bounds = np.r_[np.flatnonzero(np.r_[True, pack[1:] != pack[:-1]]), len(pack)]
    cuts = np.r_[0, ends][bounds].astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(cuts, flat.take(pa.array(places))), " ").cast(pa.binary())
    squeeze = zstandard.ZstdCompressor(level=1).compress
    owner, blobs = row[start], []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = owner[a:b]
        head = [np.array([b - a], "<i8"), ids[own].astype("<i8"), copies[own].astype("<i4"),
                (start[a:b] - origin[own]).astype("<i4"), size[a:b].astype("<i4")]
        blobs.append(squeeze(b"".join([*(x.tobytes() for x in head), texts[k].as_py()])))
    none = pa.nulls(len(blobs), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(pack[bounds[:-1]]), pa.array(blobs, pa.binary()), pa.nulls(len(blobs), pa.int64()), none, none, none],
        names,
    )


def _settle(blobs: list[bytes]) -> pa.RecordBatch:
    """Spans of one pack's windows that also start in a document with a smaller id."""
    heads, texts = [], []
    for blob in blobs:
        data = zstandard.decompress(blob)
        n = int(np.frombuffer(data, "<i8", 1)[0])
        heads.append((np.frombuffer(data, "<i8", n, 8), *(np.frombuffer(data, "<i4", n, 8 + 8 * n + 4 * n * k) for k in range(3))))
        texts.append(data[8 + 20 * n:])
    doc, copy, start, size = (np.concatenate(x) for x in zip(*heads, strict=True))
    _, words, _ = hashed_words(pa.array(texts, pa.binary()).cast(pa.string()))
    part = np.repeat(np.arange(len(size)), size)
    count = max(0, len(words) - WINDOW + 1)
    at = np.flatnonzero(part[:count] == part[WINDOW - 1:][:count])
    at = at[later_copies(words, at, doc[part[at]])]
    first, last = runs(at, part[at])
    owner = part[at[first]]
    shift = start[owner] - (np.cumsum(size) - size)[owner]
    return pa.RecordBatch.from_arrays(
        _spans(doc[owner], copy[owner], at[first] + shift, at[last] + WINDOW + shift), ["doc_id", "copy", "first", "last"]
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Word spans (first, last excluded) covered by windows that also start in a smaller doc_id.

    ``texts`` has doc_id, ``copy`` (a number that tells rows of one doc_id apart) and text.
    """
    parts = shuffle_partitions(texts.sparkSession)
    packs = 2 * parts
    frequent = frequent_runs(texts, packs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=2):
            yield from _packed(batch, packs, frequent)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                sent = batch.column(1).is_valid()
                passed.append(batch.filter(pc.invert(sent)).select(["doc_id", "copy", "first", "last"]))
                kept = batch.filter(sent)
                yield from zip(kept.column(0).to_pylist(), kept.column(1).to_pylist(), strict=True)

        passed: list[pa.RecordBatch] = []
        for _, rows in groupby(packed(), lambda pair: pair[0]):
            yield _settle([blob for _, blob in rows])
            yield from passed
            passed.clear()
        yield from passed

    sent = texts.mapInArrow(cut, f"pack int, blob binary, {_SPANS}")
    return sent.repartitionById(parts, F.col("pack") % parts).sortWithinPartitions("pack").mapInArrow(settle, _SPANS)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the words of passages that a smaller doc_id also holds.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are
    runs between ASCII white space. Returns doc_id, n_words, n_removed and ``kept`` (the
    other words, joined by one space), one row per input row. A null text has no words. Rows
    that share a doc_id never remove from each other; rows without one keep all their words
    and take none from others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("copy"), "text")
    spans = (
        repeated_spans(texts).groupBy(F.col("doc_id").alias("id"), F.col("copy").alias("same"))
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, firsts, lasts in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                words = (text or "").encode().split()
                counts.append(len(words))
                if firsts:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, firsts, 1)
                    np.add.at(cover, lasts, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(spans, (F.col("doc_id") == F.col("id")) & (F.col("copy") == F.col("same")), "left")
    return joined.select("doc_id", "text", "firsts", "lasts").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every document and the digest of what is left without repeated passages."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
