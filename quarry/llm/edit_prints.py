"""Document fingerprints that keep edit distance: random walks over characters.

A walk reads a text with a clock. At each tick it writes down the current character and
moves on or stays, as a shared table of coin tosses for (tick, character) says. After an
insertion or deletion two walks soon fall into step again, so a few edits change few ticks
of the written string: edit distance becomes Hamming distance. A fingerprint samples one
bit at each of ``SAMPLES`` ticks. The ticks depend only on the walk's length and stay mostly
the same when that changes a little. Near texts are found by bands of sampled bits, whose
width grows with the number of texts so that unlike ones seldom meet.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import bucket_bounds, materialise, shuffle_partitions

SAMPLES, CLASSES, PERIOD = 512, 128, 256
# Bands of up to so many fingerprints are compared together, larger ones one by one.
SMALL = 8


def _tables() -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Shared randomness: the walk's next phase, ticks to sample, bits of characters."""
    rng = np.random.default_rng(20)
    stays = np.minimum(rng.geometric(0.5, (PERIOD, CLASSES)), PERIOD - 1)
    moves = [row.tobytes() for row in ((np.arange(PERIOD)[:, None] + stays) % PERIOD).astype(np.uint8)]
    # For each sample, ticks in random priority: the last entry below a walk's length is the
    # first in priority among all its ticks.
    ticks = np.zeros((SAMPLES, 64))
    for k in range(1, 64):
        ticks[:, k] = np.minimum(np.floor((ticks[:, k - 1] + 1) / rng.uniform(1e-9, 1, SAMPLES)), 2.0**62)
    bits = rng.integers(0, 2, (SAMPLES, CLASSES), np.uint8)
    return moves, ticks.astype(np.int64), bits


_MOVES, _TICKS, _CODES = _tables()


def char_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (points * np.uint32(0x9E3779B1) >> np.uint32(25)).astype(np.uint8)


def walk(classes: np.ndarray, phase: int = 0) -> np.ndarray:
    """Phase of the clock after each character."""
    moves = _MOVES
    return np.frombuffer(bytes([phase := moves[phase][c] for c in classes.tobytes()]), np.uint8)


def sample(classes: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """The fingerprint's bits of a walked text; zeros for an empty one."""
    if not len(classes):
        return np.zeros(SAMPLES, np.uint8)
    ends = np.cumsum(np.diff(phases, prepend=np.uint8(0)), dtype=np.int64)
    row = np.arange(SAMPLES)
    ticks = _TICKS[row, (_TICKS < ends[-1]).sum(axis=1) - 1]
    return _CODES[row, classes[np.searchsorted(ends, ticks, "right")]]


def fingerprint(text: str) -> np.ndarray:
    classes = char_classes(text)
    return sample(classes, walk(classes))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common ticks of two fingerprints, 0 to 1: chance agreement of bits counts as 0."""
    return max(0.0, 2 * float((a == b).mean()) - 1)


def _hex(bits: np.ndarray) -> str:
    return np.packbits(bits).tobytes().hex()


def edited_prints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose end comes from the next document.

    The copy's last quarter (rounded down) gives way to as many first characters of the next
    document in ascending doc_id order, or all it has; the last document is followed by the
    first. ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. A
    null text is empty. Rows without a doc_id come first; rows that share one follow each
    other in a fixed order. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    parts = shuffle_partitions(docs.sparkSession)
    bounds = bucket_bounds(docs.select("doc_id"), "doc_id", parts)
    starts = {int(bound): k for k, bound in enumerate(bounds)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text to its range of ids, and a range's first also to the range before."""
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids = batch.column(0).to_pylist()
            owner = np.maximum(np.searchsorted(bounds, batch.column(0).fill_null(-2**63).to_numpy(), "right") - 1, 0)
            texts = [squeeze((t or "").encode()) for t in batch.column(1).to_pylist()]
            first = [k for k, i in enumerate(ids) if i in starts]
            before = [(starts[ids[k]] - 1) % len(bounds) for k in first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*owner.tolist(), *before], pa.int32()), pa.array([False] * len(ids) + [True] * len(first)),
                 pa.array([*ids, *(ids[k] for k in first)], pa.int64()), pa.array([*texts, *(texts[k] for k in first)], pa.binary())],
                ["part", "ahead", "doc_id", "packed"],
            )

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each row of a range with the one after it."""
        held = None
        for batch in batches:
            for ahead, doc_id, packed in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                text = zstandard.decompress(packed).decode()
                classes = char_classes(text)
                phases = walk(classes)
                row = (doc_id, text, classes, phases, sample(classes, phases))
                if held:
                    yield held, row
                if ahead:
                    return
                held = row
        if held:
            yield held, held

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (doc_id, text, classes, phases, bits), (_, after, after_classes, _, after_bits) in pairs(batches):
            cut, tail = len(text) - len(text) // 4, len(text) // 4
            edited = np.concatenate([classes[:cut], after_classes[:tail]])
            rest = walk(after_classes[:tail], int(phases[cut - 1]) if cut else 0)
            new = sample(edited, np.concatenate([phases[:cut], rest]))
            digest = hashlib.sha256((text[:cut] + after[:tail]).encode()).hexdigest()
            rows.append((doc_id, len(text), digest, _hex(bits), _hex(new), likeness(bits, new), likeness(bits, after_bits)))
            if len(rows) == 1_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    dealt = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        deal, "part int, ahead boolean, doc_id long, packed binary"
    )
    ordered = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "ahead", "doc_id", "packed")
    return ordered.mapInArrow(compare, schema)


def band_shape(prints: int, threshold: float, recall: float = 0.95) -> tuple[int, int]:
    """Bits of a band and number of bands for so many distinct fingerprints.

    A band takes three bits more than it takes to number the fingerprints, so a band's value
    is shared by chance about once in eight. Two texts whose likeness is ``threshold`` share
    one of the bands with a chance of ``recall``; nearer texts do with a higher one.
    """
    width = max(16, prints.bit_length() + 3)
    shared = min(0.9, ((1 + threshold) / 2) ** width)
    return width, math.ceil(math.log(1 - recall) / math.log1p(-shared))


def banded(prints: DataFrame, width: int, count: int) -> DataFrame:
    """doc and band: one row for each of ``count`` samples of ``width`` bits of each fingerprint."""
    rng = np.random.default_rng(width)
    picks = np.stack([rng.choice(SAMPLES, width, replace=False) for _ in range(count)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                docs, hexes = (column.slice(at, 2_000) for column in batch.columns)
                packed = np.frombuffer(bytes.fromhex("".join(hexes.to_pylist())), np.uint8)
                bits = np.unpackbits(packed.reshape(len(docs), -1), axis=1)
                values = np.stack([bits[:, pick] @ (1 << np.arange(width)) for pick in picks], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(docs.to_numpy(), count)), pa.array((values * count + np.arange(count)).ravel())],
                    ["doc", "band"],
                )

    return prints.select("doc", "fingerprint").mapInArrow(run, "doc long, band long")


def near_links(words: np.ndarray, starts: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one band whose links join all that near pairs of that band would join.

    ``words`` holds a fingerprint a row, as integers; ``starts`` the first row of each band
    and the number of rows. Small bands give each near pair. In larger ones a search that
    spreads from row to row compares each row with all that it has not reached yet.
    """
    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 1 - 2 * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) / SAMPLES >= threshold

    sizes = np.diff(starts)
    ends = np.repeat(np.where(sizes <= SMALL, starts[1:], 0), sizes)
    for step in range(1, SMALL):
        left = np.flatnonzero(np.arange(len(words)) + step < ends)
        left = left[near(words[left], words[left + step])]
        yield left, left + step
    for k in np.flatnonzero(sizes > SMALL):
        rest, reached = np.arange(starts[k], starts[k + 1]), []
        others = words[rest]
        while len(rest):
            if not reached:
                reached, rest, others = [rest[0]], rest[1:], others[1:]
            row = reached.pop()
            found = near(others, words[row])
            if found.any():
                yield np.full(found.sum(), row), rest[found]
                reached += rest[found].tolist()
                rest, others = rest[~found], others[~found]


def near_classes(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """fingerprint and class_id of every distinct fingerprint in ``prints``.

    Fingerprints that share a band are linked at a likeness of ``threshold`` or more, also
    where many unlike ones share it; class_id is the smallest doc_id that links reach.
    """
    distinct = materialise(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc")).where("doc IS NOT NULL"), "prints"
    )
    bands = banded(distinct, *band_shape(distinct.count(), threshold))
    shared = materialise(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "bands")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of whole bands; a band that a batch may cut waits for the next batch."""
        held: list[pa.RecordBatch] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if not batch.num_rows or held[0].column(0)[0] == batch.column(0)[-1]:
                    held = [b for b in held if b.num_rows]
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            band, docs = table.column(0).to_numpy(), table.column(1).to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1], [True]]))
            held = []
            if batch is not None:
                held, starts = table.slice(starts[-2]).to_batches(), starts[:-1]
            words = np.frombuffer(b"".join(table.column(2).slice(0, starts[-1]).to_pylist()), np.uint64)
            for a, b in near_links(words.reshape(-1, SAMPLES // 64), starts, threshold):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], ["a", "b"])

    members = bands.join(shared, "band").join(distinct, "doc").select("band", "doc", F.unhex("fingerprint").alias("bits"))
    links = members.repartition("band").sortWithinPartitions("band", "doc").mapInArrow(run, "a long, b long")
    roots = connected_components(links)
    return distinct.join(roots, distinct.doc == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "doc").alias("class_id")
    )


def document_prints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints, likenesses and near-text classes of all documents."""
    prints = materialise(edited_prints(spark.read.parquet(f"{base_dir}/documents.parquet")), "edited")
    return prints.join(near_classes(prints), "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "class_id"
    )
