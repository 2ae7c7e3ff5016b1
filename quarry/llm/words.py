"""Words of Arrow text columns as numpy hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


SLICE_BYTES = 8 << 20
# Words are hashed in stretches of so many bytes, and longer ones than LONG on their own.
STRETCH, LONG = 1 << 20, 256
_ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_UP, _DOWN = (np.cumprod(np.full(STRETCH + 1, base, np.uint64)) for base in (_ODD, pow(_ODD, -1, 2**64)))


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to about ``SLICE_BYTES`` of column ``text``, which bounds what a step holds."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)
        bounds = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=-1, append=1 << 60))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def coded_words(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words; then for each word which of those it is, its 64-bit hash and its row.

    Empty words are left out.
    """
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    flat = lists.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    if real.true_count < len(flat):
        flat, row = flat.filter(real), row[real.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    codes = coded.indices.to_numpy()
    return coded.dictionary, codes, known[codes], row


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of an array of words, none of them empty.

    A short word's hash is a polynomial in its bytes, each stood for by a random number: the
    difference of two running sums, shifted back to the word's start. This needs no table of
    distinct words. Long words could be built to collide in it and are hashed one by one.
    """
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    hashes, at = np.zeros(len(words), np.uint64), 0
    while at < len(words):
        end = int(np.searchsorted(ends, ends[at] + STRETCH, "right")) - 1
        if end > at:
            part = data[ends[at]:ends[end]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTES[part] * _UP[:len(part)], out=sums[1:])
            cuts = ends[at:end + 1] - ends[at]
            hashes[at:end] = (sums[cuts[1:]] - sums[cuts[:-1]]) * _DOWN[cuts[:-1]]
        at = max(end, at + 1)
    for k in np.flatnonzero(np.diff(ends) > LONG):
        hashes[k] = xxhash.xxh64_intdigest(data[ends[k]:ends[k + 1]])
    return hashes


def hashed_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts; then for each its 64-bit hash and its row. Null texts have none."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    flat = lists.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    if real.true_count < len(flat):
        flat, row = flat.filter(real), row[real.to_numpy(zero_copy_only=False)]
    return flat, word_hashes(flat), row
