"""Toxicity scores from FTRL-proximal logistic regression on hashed word n-grams.

Features are a text's words, word pairs and pairs that skip one word, hashed into a fixed
number of slots, each present or absent. Training keeps per-coordinate rates; its L1 term
leaves most weights at zero, so the weights that scoring broadcasts are few and bounded by
the number of slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import coded_words, slices

SLOT_BITS = 20
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every n-gram occurrence, for an Arrow column of texts; null is empty."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pN]+", " ")
    _, _, words, row = coded_words(pc.utf8_split_whitespace(spaced))
    rows, grams = [row], [words]
    for skip, factor in ((1, _PAIR), (2, _SKIP)):
        same = row[skip:] == row[:-skip]
        rows.append(row[skip:][same])
        grams.append((words[:-skip][same] * factor) ^ (words[skip:][same] * (factor ^ np.uint64(0xFF0))))
    mixed = np.concatenate(grams) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate(rows), (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def train_ftrl(
    slots: list[np.ndarray], labels: list[int], alpha: float = 1.0, beta: float = 1.0,
    l1: float = 5.0, l2: float = 0.1, passes: int = 4,
) -> tuple[np.ndarray, float]:
    """Weights and bias of logistic regression on the slots present in each text.

    The last slot stands for the bias, which takes no L1 penalty.
    """
    z, n = np.zeros((1 << SLOT_BITS) + 1), np.zeros((1 << SLOT_BITS) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0

    def weights(at) -> np.ndarray:
        raw = z[at]
        pull = np.sign(raw) * np.maximum(np.abs(raw) - penalty[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(slots)):
            at = np.append(slots[k], len(z) - 1)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    final = weights(np.arange(len(z)))
    return final[:-1].astype(np.float32), float(final[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = 16_384) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on at most ``sample`` labelled documents: slots with a weight, those weights, the bias.

    ``labels`` needs ``doc_id`` and ``toxic``; rows with a null in either don't count, nor
    does any but one row of a doc_id. The sample is chosen by a hash of doc_id. Without
    labelled documents there are no weights, and every score is one half.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1):
            row, slot = features(batch.column(1))
            pairs = np.unique(row.astype(np.int64) << SLOT_BITS | slot)
            bounds = np.searchsorted(pairs >> SLOT_BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
            flat = pa.array((pairs & (1 << SLOT_BITS) - 1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, flat)], ["toxic", "slots"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, marks = [], []
        for batch in batches:
            held += [np.asarray(x.values) for x in batch.column(1)]
            marks += batch.column(0).to_pylist()
        weights, bias = train_ftrl(held, marks)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*at, -1], pa.int32()), pa.array([*weights[at], bias], pa.float64())], ["slot", "weight"]
        )

    ready = texts.select("toxic", "text").mapInArrow(slots, "toxic int, slots array<int>")
    model = ready.repartition(1).sortWithinPartitions("slots", "toxic").mapInArrow(trained, "slot int, weight double").toPandas()
    bias = float(model.weight[model.slot < 0].sum())
    model = model[model.slot >= 0]
    return model.slot.to_numpy(np.int32), model.weight.to_numpy(np.float32), bias


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    row, slot = features(texts)
    hit = np.flatnonzero(weights[slot])
    present = np.unique(row[hit].astype(np.int64) << SLOT_BITS | slot[hit])
    total = np.bincount(present >> SLOT_BITS, weights[present & (1 << SLOT_BITS) - 1], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))


def _dense(model: tuple[np.ndarray, np.ndarray, float]) -> tuple[np.ndarray, float]:
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[model[0]] = model[1]
    return weights, model[2]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` up) of every row's whole text.

    Only ``text`` enters a score; other columns are ignored. A null text scores as an empty
    one, by the bias alone. Repeated rows give repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = _dense(shared.value)
        for batch in slices(batches, text=1):
            scores = pa.array(_scores(batch.column(1), weights, bias))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    rows = docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = _dense(shared.value)
        for batch in slices(batches, text=place):
            yield batch.filter(pa.array(_scores(batch.column(place), weights, bias) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that aren't held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
