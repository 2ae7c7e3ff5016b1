"""SentencePiece encoding with seeded merge-dropout, and its lossless decoding.

Encoding merges neighbouring pieces from an agenda, best score first. With dropout each
candidate merge is skipped when a hash keyed by seed, document, the word's position in it and
the step says so. A word that occurs again is therefore cut anew, one seed always gives one
segmentation of a document, other seeds give others, and all of them decode to the same text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.chunks import chunk_lists, worker_table
from quarry.llm.words import slices

SPACE = "▁"
# Stands for a text's own U+2581 while merging; no piece holds a line break.
_OWN = "\n" + SPACE


class Merger:
    """Merge-type encoding of chunks: words with the white space before them.

    Calling it encodes one chunk. ``column`` gives the same ids for many chunks at once. Each
    chunk has a key that decides which steps of its merging are skipped; without one, the
    chunk itself is the key.
    """

    # ``column`` merges chunks of up to so many characters together, the rest one by one. Such
    # a chunk takes at most three steps for each character after the first, a bit of 64 each.
    TOGETHER = 21
    # So many of them at a time.
    ROWS = 16_384
    _NEVER = 1 << 62

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        vocab = SentencePieceProcessor(model_proto=model)
        self.pieces = {
            vocab.id_to_piece(i): (-vocab.get_score(i), i) for i in range(vocab.vocab_size())
            if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i) or vocab.is_unused(i))
        }
        self.bytes = [vocab.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.limit, self.seed = int(dropout * (1 << 32)), seed

        # Ids of characters (-1: spelled in several bytes), of pairs of pieces that merge, and
        # the agenda's order of what they merge to.
        self.none = vocab.vocab_size()
        self.characters = np.full(0x110000, -1, np.int32)
        self.characters[:128] = self.bytes[:128]
        joined = {}
        for piece, (_, i) in self.pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for cut in range(1, len(piece)):
                halves = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if all(halves):
                    joined[halves[0][1] * (self.none + 1) + halves[1][1]] = i
        self.characters[ord(" ")], self.characters[ord(SPACE)] = self.characters[ord(SPACE)], -1
        self.pairs = np.array(sorted(joined), np.int64)
        self.merged = np.array([joined[p] for p in self.pairs.tolist()], np.int64)
        scores = np.zeros(self.none)
        for score, i in self.pieces.values():
            scores[i] = score
        self.turn = np.unique(scores, return_inverse=True)[1].astype(np.int64) * self.TOGETHER

    def skipped(self, keys: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        """Whether dropout skips these steps of the chunks with these keys."""
        mixed = keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(steps, np.uint64)
        mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return mixed >> np.uint64(32) < self.limit

    def column(self, chunks: pa.Array, keys: np.ndarray | None = None) -> pa.ListArray:
        """Ids of every chunk of an Arrow column.

        Equal chunks that skip the same steps are merged once. A chunk is first tried without
        skips, then with those among the steps that the trial took, until a trial has met all
        skips on its way.
        """
        if keys is None:
            keys = np.array([xxhash.xxh64_intdigest(t, self.seed) for t in chunks.to_pylist()], np.uint64)
        coded = chunks.dictionary_encode()
        texts, word = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")]
        sizes = pc.utf8_length(coded.dictionary).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        strange = np.diff(np.concatenate([[0], np.cumsum(symbols < 0)])[np.concatenate([[0], ends])]) > 0
        long = sizes > self.TOGETHER
        groups = np.where(strange | long, -1, sizes)

        def merged(words: np.ndarray, skips: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
            """Ids of these distinct chunks, and a mask of the steps that each took."""
            lone = np.flatnonzero(groups[words] < 0)
            lists = [self._single(texts[words[k]], [int(skips[k]) >> step & 1 for step in range(64)] if skips[k] else None) for k in lone]
            order, counts = [lone], [np.array([len(ids) for ids in lists], np.int64)]
            values, took = [np.array([i for ids in lists for i in ids], np.int32)], np.full(len(words), 2**64 - 1, np.uint64)
            for size in np.unique(groups[words][groups[words] >= 0]):
                all_rows = np.flatnonzero(groups[words] == size)
                for at in range(0, len(all_rows), self.ROWS):
                    rows = all_rows[at:at + self.ROWS]
                    parts, steps = self._merge(symbols[(ends[words[rows]] - size)[:, None] + np.arange(size)], skips[rows])
                    took[rows] = (np.uint64(1) << steps) - np.uint64(1)
                    order.append(rows)
                    counts.append((parts >= 0).sum(axis=1))
                    values.append(parts[parts >= 0].astype(np.int32))
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            return pa.ListArray.from_arrays(bounds, np.concatenate(values)).take(pa.array(np.argsort(np.concatenate(order)))), took

        lists, took = merged(np.arange(len(texts)), np.zeros(len(texts), np.uint64))
        if not self.limit:
            return lists.take(coded.indices)
        found, results, total = word.copy(), [lists], len(lists)
        alone = np.flatnonzero(long[word])
        if len(alone):
            results.append(pa.array([self(texts[word[k]], keys[k]) for k in alone], lists.type))
            found[alone], total = total + np.arange(len(alone)), total + len(alone)
        skips, rows = np.zeros(len(word), np.uint64), np.flatnonzero(~long[word])
        last = 3 * (sizes[word[rows]] - 1)
        for step in range(3 * (self.TOGETHER - 1)):
            rows, last = rows[last > step], last[last > step]
            skips[rows] |= self.skipped(keys[rows], step).astype(np.uint64) << np.uint64(step)
        met = took[word]
        waiting = np.flatnonzero(skips & met)
        met = met[waiting]
        while len(waiting):
            kinds, kind = np.unique(skips[waiting] & met, return_inverse=True)
            pairs, pair = np.unique(word[waiting] * len(kinds) + kind, return_inverse=True)
            lists, took = merged(pairs // len(kinds), kinds[pairs % len(kinds)])
            results.append(lists)
            found[waiting], total = total + pair, total + len(lists)
            more = skips[waiting] & took[pair] & ~met != 0
            waiting, met = waiting[more], took[pair][more]
        return pa.concat_arrays(results).take(pa.array(found))

    def _merge(self, symbols: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length, a row each; -1 stands where a part joined the one before.

        In each step every word takes the first candidate of its own agenda, and skips it if
        that step's bit is set in ``skips``. Also gives the number of steps of each word.
        """
        rows, size = symbols.shape
        edge = rows * size
        parts = np.append(symbols.ravel(), self.none).astype(np.int64)
        column = np.tile(np.arange(size), rows)
        after = np.append(np.where(column < size - 1, np.arange(1, edge + 1), edge), edge)
        before = np.append(np.where(column > 0, np.arange(-1, edge - 1), edge), edge)
        piece, due = np.zeros(edge + 1, np.int64), np.full(edge + 1, self._NEVER)

        def consider(left: np.ndarray) -> None:
            pair = parts[left] * (self.none + 1) + parts[after[left]]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            piece[left] = self.merged[found]
            due[left] = np.where(self.pairs[found] == pair, self.turn[piece[left]] + left % max(size, 1), self._NEVER)

        consider(np.arange(edge))
        agenda, words = due[:edge].reshape(rows, size), np.arange(rows if size > 1 else 0)
        step, steps = 0, np.zeros(rows, np.uint64)
        while len(words):
            first = agenda[words].min(axis=1)
            words, first = words[first < self._NEVER], first[first < self._NEVER]
            place = first % self.TOGETHER
            at = words * size + place
            due[at] = self._NEVER
            at = at[skips[words] >> np.uint64(step) & np.uint64(1) == 0]
            step += 1
            steps[words] = step
            right = after[at]
            parts[at], parts[right], due[right] = piece[at], -1, self._NEVER
            after[at] = after[right]
            before[after[at]] = at
            consider(at)
            left = before[at]
            consider(left[left < edge])
        return parts[:edge].reshape(rows, size), steps

    def __call__(self, chunk: str, key: int | None = None) -> list[int]:
        if not self.limit:
            return self._single(chunk, None)
        key = np.uint64(xxhash.xxh64_intdigest(chunk, self.seed) if key is None else key)
        return self._single(chunk, self.skipped(np.full(3 * len(chunk), key), np.arange(3 * len(chunk))).tolist())

    def _single(self, chunk: str, skips: list | None) -> list[int]:
        get = self.pieces.get
        # A text's own U+2581 is spelled in bytes, so that decoding tells it from a space.
        parts: list = (
            [_OWN if c == SPACE else SPACE if c == " " else c for c in chunk] if SPACE in chunk
            else [*chunk.replace(" ", SPACE)]
        )
        last = len(parts)
        after, before = [*range(1, last + 1)], [*range(-1, last - 1)]
        agenda = []
        for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)):
            found = get(a + b)
            if found:
                agenda.append((found[0], k, a + b))
        heapify(agenda)
        step = -1
        while agenda:
            _, k, piece = heappop(agenda)
            part, right = parts[k], after[k]
            if part is None or right == last or part + parts[right] != piece:
                continue
            step += 1
            if skips and skips[step]:
                continue
            parts[k], parts[right] = piece, None
            right = after[k] = after[right]
            if right < last:
                before[right] = k
                found = get(piece + parts[right])
                if found:
                    heappush(agenda, (found[0], k, piece + parts[right]))
            left = before[k]
            if left >= 0:
                found = get(parts[left] + piece)
                if found:
                    heappush(agenda, (found[0], left, parts[left] + piece))
        ids: list[int] = []
        for part in parts:
            if part is not None:
                found = get(part)
                if found:
                    ids.append(found[1])
                else:
                    ids += [self.bytes[b] for b in (SPACE if part == _OWN else part).encode()]
        return ids


def piece_bytes(model: bytes) -> pa.Array:
    """What each id stands for in a decoded text."""
    vocab = SentencePieceProcessor(model_proto=model)
    return pa.array([
        bytes([int(vocab.id_to_piece(i)[1:-1], 16)]) if vocab.is_byte(i)
        else b"" if vocab.is_control(i) else vocab.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(vocab.vocab_size())
    ], pa.binary())


def decode(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Texts of lists of ids, without the space that encoding puts first."""
    spelled = pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.flatten()))
    return pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)


def spaced_chunks(texts: pa.Array) -> pa.ListArray:
    """Chunks of texts with the space that encoding puts first. No piece spans their bounds."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    return chunk_lists(spaced, fold=False, ends="([^ ])([ \\n])", slow=lambda text: [text])


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Piece ids of every whole text, decoded again: doc_id, n_tokens, ids, lossless.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``dropout`` is the
    share of skipped merges; 0 gives the library's own segmentation. Every occurrence of a
    word draws its own skips, by a hash of doc_id and its position. A null or empty text has
    no ids. ``lossless`` says whether the ids decode to the text. Repeated rows give
    repeated rows.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key = uuid.uuid4().hex

    def tables() -> tuple[Merger, pa.Array]:
        return Merger(shared.value, dropout, seed), piece_bytes(shared.value)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, pieces = worker_table(key, tables)
        for batch in slices(batches, text=2):
            texts = batch.column(2).fill_null("")
            chunks = spaced_chunks(texts)
            counts = pc.list_value_length(chunks).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(counts)])
            place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
            drawn = np.repeat(batch.column(1).to_numpy().view(np.uint64), counts)
            lists = merger.column(chunks.flatten(), (drawn ^ place.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93))
            ends = lists.offsets.to_numpy()[bounds]
            ids = pa.ListArray.from_arrays(pa.array(ends), lists.flatten())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), ids, pc.equal(decode(ids, pieces), texts)],
                ["doc_id", "n_tokens", "ids", "lossless"],
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids array<int>, lossless boolean"
    return docs.select("doc_id", F.xxhash64(F.lit(seed), "doc_id"), "text").mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Dropout segmentation of every document under the vocabulary of 32k pieces."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return encode_pieces(docs, os.path.join(folder, "piece_bpe_32k.model"))
