"""A Merkle manifest of a dataset: one root that proves every row.

The rows of each part form a tree of their own, in order of their key; the tops of all parts
form the tree that ends in the root. Every 16 consecutive nodes have one parent. Only every
second level is written. A proof needs the levels between too: they are computed again, for
one aligned subtree of 256 written nodes at a time, and dropped once its proofs are out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows
from quarry.session import new_work_dir

FAN, LEVELS = 16, 2
SPAN = FAN**LEVELS
SIBLINGS = "array<struct<left:string,right:string>>"


def row_hash(*fields: str | Column) -> Column:
    """SHA-256 (hex) of the fields' text, each after its byte count, so that no two rows share an input."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def interior(nodes: list[str], size: int) -> list[list[str]]:
    """``nodes`` and the levels above them, up to the next written one or the tree's top.

    ``nodes`` are an aligned subtree of a level that has ``size`` nodes in the whole tree.
    """
    levels = [nodes]
    while len(levels) <= LEVELS and size > 1:
        nodes, size = levels[-1], -(-size // FAN)
        levels.append([sha256("".join(nodes[k:k + FAN]).encode()).hexdigest() for k in range(0, len(nodes), FAN)])
    return levels


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per aligned subtree: tree, up (its place in the next written level), size, members in order."""
    fields = [c for c in level.columns if c not in ("tree", "size", "at")]
    return level.groupBy("tree", F.expr(f"at div {SPAN}").alias("up")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", *fields))).alias("members")
    )


def _raised(level: DataFrame) -> DataFrame:
    """The next written level: tree, at, size, node. A tree that has ended keeps its top."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes = batch.column(3).to_pylist(), batch.column(2)
            top = [interior(n, size)[-1][0] for n, size in zip(nodes, sizes.to_pylist(), strict=True)]
            left = pa.array([-(-size // SPAN) for size in sizes.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], left, pa.array(top, pa.string())], names)

    names = ["tree", "at", "size", "node"]
    return _subtrees(level).select("tree", "up", "size", "members.node").mapInArrow(
        tops, "tree long, at long, size long, node string"
    )


def _write_tree(level: DataFrame, path: str) -> DataFrame:
    """Write every second level of all trees, the lowest included; gives the last, which has one node a tree."""
    number = 0
    while True:
        level.write.parquet(f"{path}-{number}")
        level = level.sparkSession.read.schema(level.schema).parquet(f"{path}-{number}")
        if (level.agg(F.max("size")).first()[0] or 0) <= 1:
            return level
        level, number = _raised(level), number + 1


def write_manifest(rows: DataFrame, path: str, part: str, key: str, node: Column, *others: Column) -> None:
    """Write the manifest of ``rows`` into the new folder ``path``.

    ``node`` is a row's hash, such as ``row_hash`` gives. Parts are ordered by their value,
    null first, and the rows of a part by ``key``, null first, then by their hash; repeated
    rows are leaves of their own. ``others`` are small named columns to keep with the leaves.
    An empty table writes an empty manifest.
    """
    leaves = rows.select(F.col(part).alias("part"), F.col(key).alias("key"), node.alias("node"), F.struct(
        F.lit(True).alias("row"), *others).alias("others"))
    order = [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("node")]
    placed = number_rows(leaves, order, "place")
    parts = placed.groupBy(F.col("part").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    level = placed.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("at"), "part", "key", "node", "others"
    )
    tops = _write_tree(level, f"{path}/rows")
    named = number_rows(tops.select(F.col("tree").alias("of"), "node"), ["of"], "place")
    _write_tree(named.select(
        F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("size"),
        (F.col("place") - 1).alias("at"), "node", "of",
    ), f"{path}/parts")


def _proved(level: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of ``level`` with ``siblings`` from their own level up to the root.

    ``above`` holds the proof of each subtree's top: tree, up, siblings and subroot.
    """
    groups = _subtrees(level).join(above, ["tree", "up"])
    fields = [f for f in groups.schema["members"].dataType.elementType if f.name != "at"]

    def proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree, size, members, above, subroot = (column[row] for column in batch.columns)
                members, above = members.values, above.as_py()
                levels = interior(members.field("node").to_pylist(), size.as_py())[:-1]
                sides: tuple[list, list] = [], []
                for at in range(len(members)):
                    for nodes in levels:
                        first = at - at % FAN
                        sides[0].append("".join(nodes[first:at]))
                        sides[1].append("".join(nodes[at + 1:first + FAN]))
                        at //= FAN
                    for side, name in zip(sides, ("left", "right"), strict=True):
                        side += [step[name] for step in above]
                depth = len(levels) + len(above)
                siblings = pa.ListArray.from_arrays(
                    np.arange(0, depth * len(members) + 1, depth, np.int32) if depth else np.zeros(len(members) + 1, np.int32),
                    pa.StructArray.from_arrays([pa.array(s, pa.string()) for s in sides], ["left", "right"]),
                )
                alike = [pa.repeat(value, len(members)) for value in (tree, subroot)]
                kept = [members.field(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [alike[0], members.field("at"), *kept, alike[1], siblings],
                    ["tree", "at", *(f.name for f in fields), "subroot", "siblings"],
                )

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return groups.select("tree", "size", "members", "siblings", "subroot").mapInArrow(
        proofs, f"tree long, at long, {types}, subroot string, siblings {SIBLINGS}"
    )


def _descend(spark: SparkSession, path: str, above: DataFrame) -> DataFrame:
    """Proofs of the lowest level, from those of the tops, through each written level."""
    size, number = spark.read.parquet(f"{path}-0").agg(F.max("size")).first()[0] or 0, 0
    while size > SPAN**number:
        number += 1
    proved = None
    for number in range(max(number, 1) - 1, -1, -1):
        proved = _proved(spark.read.parquet(f"{path}-{number}"), above)
        above = proved.select("tree", F.col("at").alias("up"), "siblings", "subroot")
    return proved


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a manifest with its proof.

    Columns part, key, node, the struct ``others``, subroot (the top of the row's part), root,
    and ``siblings``: for each level from the row's own to the root, the other nodes of its
    run, joined, to the left and to the right of the row's side. Joined to that side's hash
    and hashed in turn they give the root (``fold``).
    """
    none = F.array().cast(SIBLINGS)
    start = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("up"),
                                  none.alias("siblings"), F.lit(None).cast("string").alias("subroot"))
    parts = _descend(spark, f"{path}/parts", start)
    first = parts.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("up"), "siblings",
                         F.col("node").alias("subroot"))
    root = first.select(fold(F.col("subroot"), F.col("siblings"))).first()
    return _descend(spark, f"{path}/rows", first).select(
        "part", "key", "node", "others", "subroot", F.lit(root and root[0]).alias("root"), "siblings"
    )


def fold(node: Column, siblings: Column) -> Column:
    """The root that a row's hash gives with the siblings of its proof."""
    return F.aggregate(siblings, node, lambda h, s: F.sha2(F.concat(s.left, h, s.right), 256))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents, and whether each proof still holds after a change to some.

    A fifth of the documents, by the checksum of their id, are checked with their text in
    lower-case ASCII. Where that alters the text, the proof must fail.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    fields = ("doc_id", "source", "lang", "n_chars")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_hash(*fields, F.translate("text", upper, lower)))
    path = new_work_dir(spark, "manifest")
    write_manifest(docs, path, "source", "doc_id", row_hash(*fields, "text"), changed.alias("changed"))
    proofs = read_proofs(spark, path).withColumn(
        "folded_root", fold(F.coalesce("others.changed", "node"), F.col("siblings")))
    steps = F.transform("siblings", lambda s: F.concat(s.left, s.right))
    return proofs.select(
        F.col("key").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
