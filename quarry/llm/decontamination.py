"""Test items that occur inside documents, by MinHash containment search over item sizes.

A document contains an item when it holds at least ``threshold`` of the item's distinct word
shingles. Items are partitioned by size class. Each class has its own MinHash sketch length:
so many of an item's smallest shingle hashes that a document containing the item must hold
one of them. Looking the sketches up among all shingle hashes of every document therefore
loses no pair, however long the document; candidates are verified on the shingles
themselves. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import materialise

# Sketches of up to this many rows (16 bytes each) are broadcast; more are shuffled.
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, width: Column | int, hashed: bool) -> Column:
    """All ``width``-word shingles of an array column, as hashes or as text."""
    one = "xxhash64(slice({w}, i, {n}))" if hashed else "array_join(slice({w}, i, {n}), ' ')"
    some = F.expr(
        f"transform(sequence(1, size({words}) - {width} + 1), i -> {one.format(w=words, n=width)})"
    )
    none = F.array().cast("array<bigint>" if hashed else "array<string>")
    return F.when(F.size(words) >= F.expr(str(width)), some).otherwise(none)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item that it contains: doc_id, copy, item_id, shared, shingles, containment.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. An item of fewer than ``width`` words is one shingle of all of them;
    an item without words occurs nowhere. Case and punctuation don't count. Repeated
    rows count once; ``copy``, a hash of the text, tells different rows of one doc_id apart.
    Repeated item ids give the best of their containments. Null ids stay as one id.
    """
    sized = items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0).withColumn(
        "width", F.least(F.size("words"), F.lit(width))
    )
    wanted = materialise(
        sized.select(
            "item_id", "width", F.array_distinct(_shingles("words", "width", hashed=True)).alias("hashes"),
            F.array_distinct(_shingles("words", "width", hashed=False)).alias("texts"),
        ), "items",
    )
    # Of a class up to `largest` shingles, a containing document misses fewer than the sketch holds.
    largest = F.expr("shiftleft(1L, cast(floor(log2(size(hashes))) as int) + 1) - 1")
    missed = F.floor(F.lit(1 - threshold) * largest + 1e-9)
    sketches = wanted.select(
        "item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), (missed + 1).cast("int"))).alias("hash")
    ).distinct()
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    widths = [row.width for row in wanted.select("width").distinct().collect()] or [width]

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    found = materialise(
        texts.select("doc_id", "copy", _words("text").alias("words"))
        .select("doc_id", "copy", F.explode(F.concat(*[_shingles("words", w, hashed=True) for w in widths])).alias("hash"))
        .join(sketches, "hash").select(F.col("doc_id").alias("id"), F.col("copy").alias("same"), "item_id").distinct(),
        "candidates",
    )
    pairs = texts.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("same")))
    checked = (
        pairs.select("doc_id", "copy", F.col("item_id").alias("item"), _words("text").alias("words"))
        .join(wanted, F.col("item").eqNullSafe(F.col("item_id")))
        .select("doc_id", "copy", "item_id", F.size("texts").alias("shingles"),
                F.size(F.array_intersect("texts", _shingles("words", "width", hashed=False))).alias("shared"))
    )
    return (
        checked.where(F.col("shared") >= F.lit(threshold) * F.col("shingles") - 1e-9)
        .groupBy("doc_id", "copy", "item_id")
        .agg(F.max_by("shared", F.col("shared") / F.col("shingles")).alias("shared"),
             F.max_by("shingles", F.col("shared") / F.col("shingles")).alias("shingles"))
        .withColumn("containment", F.col("shared") / F.col("shingles"))
    )


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without those that contain any of ``items``; all columns stay."""
    leaks = contained_items(docs, items, width, threshold).select(
        F.col("doc_id").alias("id"), F.col("copy").alias("same")
    ).distinct()
    leaks = materialise(leaks, "leaks")
    # The caller's columns travel as one, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("copy"))
    return rows.join(
        leaks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("same")), "left_anti"
    ).select("row.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items contained in documents, over all of both tables."""
    docs, items = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contained_items(docs, items)
