"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with the bytes that followed
them. A byte is coded in its longest known context; where it never followed, an escape is
coded and the context is shortened. The statistics stay frozen while texts are scored, so a
byte's exact code length depends on the four bytes before it alone: the lengths of a batch
are worked out once per distinct run of five bytes. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.toxicity import held_out
from quarry.llm.words import slices

DEPTH = 4
_PAD = "\x00" * DEPTH


def letters(texts: pa.Array) -> pa.Array:
    """Lower-case letters with single spaces for all between them, and one before the first; null is empty."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+", " ")
    bare = pc.utf8_trim(spaced, " ")
    return pc.if_else(pc.match_substring_regex(bare, r"\pL"), pc.binary_join_element_wise(" ", bare, ""), "")


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the four before it as one number, and the bounds of the texts among them."""
    padded = pc.binary_join_element_wise(_PAD, texts, "").cast(pa.large_binary())
    ends = np.frombuffer(padded.buffers()[1], np.int64)[padded.offset:][:len(padded) + 1]
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    runs = np.zeros(len(data), np.uint64)
    for back in range(DEPTH + 1):
        runs[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    real = np.ones(len(data), bool)
    real[(ends[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return runs[real], ends - DEPTH * np.arange(len(ends))


class ContextTree:
    """Code lengths in bits of bytes after their contexts, and of escapes, for one language."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        """``runs`` are distinct numbers as ``byte_runs`` gives them, with their counts."""
        self.levels = []
        for size in range(DEPTH, -1, -1):
            keys, which = np.unique(runs & np.uint64((1 << 8 * (size + 1)) - 1), return_inverse=True)
            seen = np.bincount(which, counts, len(keys))
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            kinds = np.bincount(owner, minlength=len(contexts))
            total = np.bincount(owner, seen, len(contexts)) + kinds
            self.levels.append((
                size, keys, np.log2(total[owner] / seen).astype(np.float32), contexts, np.log2(total / kinds).astype(np.float32)
            ))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each run after the others."""
        total, left = np.zeros(len(runs), np.float32), np.arange(len(runs))
        for size, keys, lengths, contexts, escapes in self.levels:
            wanted = runs[left] & np.uint64((1 << 8 * (size + 1)) - 1)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[at] == wanted
            total[left[found]] += lengths[at[found]]
            left, above = left[~found], wanted[~found] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, above), len(contexts) - 1)
            total[left] += np.where(contexts[at] == above, escapes[at], 0)
        total[left] += 8
        return total


def fit(docs: DataFrame, sample: int = 2_000, nodes: int = 1_000_000) -> dict[str, ContextTree]:
    """Context trees of each value of ``lang``, learnt from ``text``; ``doc_id`` helps to choose.

    About ``sample`` documents of each language count, chosen by a hash, each with its whole
    text; rows without a language or a letter don't count. Of all languages' runs of five
    bytes the ``nodes`` most frequent are kept, which bounds the model.
    """
    known = docs.where("lang IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("hash"))
    sizes = known.groupBy(F.col("lang").alias("of")).count()
    place = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    chosen = known.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(place * F.col("count") < sample)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            texts = letters(batch.column(1))
            for lang in pc.unique(batch.column(0)):
                runs, counts = np.unique(byte_runs(texts.filter(pc.equal(batch.column(0), lang)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(runs)), pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "times"])

    runs = chosen.select("lang", "text").mapInArrow(counted, "lang string, run long, times long")
    top = runs.groupBy("lang", "run").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "lang", "run").limit(nodes)
    rows = top.toPandas()
    return {
        lang: ContextTree(part.run.to_numpy(np.uint64), part.times.to_numpy(np.float64))
        for lang, part in rows.groupby("lang", sort=True)
    }


def identify(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """doc_id, lang_pred and score of every row, by its whole text.

    ``score`` is the share of the predicted language when all start out equally likely. Of
    equal languages the first by name wins. A text that is null or has no letter is ``und``
    with score 0, and so is every text if there are no trees. Other columns are ignored;
    repeated rows give repeated rows.
    """
    names = [*trees, "und"]
    shared = docs.sparkSession.sparkContext.broadcast(list(trees.values()))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            runs, bounds = byte_runs(letters(batch.column(1)))
            coded = pa.array(runs).dictionary_encode()
            distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            order = np.argsort(distinct)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            some = np.flatnonzero(np.diff(bounds))
            if shared.value and len(some):
                lengths = np.empty((len(shared.value), len(some)))
                for k, tree in enumerate(shared.value):
                    bits = np.empty(len(distinct), np.float64)
                    bits[order] = tree.bits(distinct[order])
                    lengths[k] = np.add.reduceat(bits[which], bounds[some])
                best[some] = lengths.argmin(axis=0)
                score[some] = 1 / np.exp2(np.maximum(lengths.min(axis=0) - lengths, -1_000)).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names).take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    trees = fit(docs.where(~held_out()))
    return identify(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
