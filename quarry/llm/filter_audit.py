"""How quality filters interact: what each removes, for every order in which they could run.

Documents count once per part and per set of filters that they fail. For each part those
counts become a decision diagram: one level per filter, a branch for passing and one for
failing, equal subgraphs shared, and each node weighted with the documents below it. Swapping
adjacent levels walks through all orders, and along the branch where everything passes each
level shows what its filter removes and keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import materialise


class Node(NamedTuple):
    """A set of documents, split by the filter of the node's level; leaves aren't split."""

    passed: Node | None
    failed: Node | None
    weight: tuple[int, ...]


class Diagram:
    """Count-weighted decision diagram over sets of failed filters."""

    def __init__(self, filters: int, counts: dict[int, tuple[int, ...]]):
        """``counts`` maps a mask, with bit k set where filter k fails, to weights that add up."""
        self.order, self.nodes = list(range(filters)), {}
        none = (0,) * len(next(iter(counts.values())))
        level = [self._node(None, None, counts.get(mask, none)) for mask in range(1 << filters)]
        while len(level) > 1:  # the last filter splits at the lowest level
            half = len(level) // 2
            level = [self._node(level[k], level[k + half]) for k in range(half)]
        self.root = level[0]

    def _node(self, passed: Node | None, failed: Node | None, weight: tuple[int, ...] | None = None) -> Node:
        """The one node with these branches."""
        key = (id(passed), id(failed), weight)
        if key not in self.nodes:
            weight = weight or tuple(a + b for a, b in zip(passed.weight, failed.weight, strict=True))
            self.nodes[key] = Node(passed, failed, weight)
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""
        seen: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if id(node) not in seen:
                a, b = node.passed, node.failed
                seen[id(node)] = (
                    self._node(swapped(a, depth - 1), swapped(b, depth - 1)) if depth
                    else self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed))
                )
            return seen[id(node)]

        self.root = swapped(self.root, level)
        self.order[level:level + 2] = self.order[level:level + 2][::-1]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...], int]]:
        """For each filter in order: its number, weights kept and removed, and how many fail it only."""
        node = self.root
        for name in self.order:
            only = node.failed
            while only.passed:
                only = only.passed
            yield name, node.passed.weight, node.failed.weight, only.weight[0]
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that every order of ``n`` things comes up once."""
    if n < 2:
        return
    inner, first = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if first else range(n - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + first
        first = not first


def every_order(filters: int, counts: dict[int, tuple[int, ...]]) -> Iterator[tuple]:
    """Per order and step: order, step, filter, kept, removed, redundant, fails only this, its sum over all orders."""
    diagram = Diagram(filters, counts)
    found = [(tuple(diagram.order), list(diagram.steps()))]
    for place in adjacent_swaps(filters):
        diagram.swap(place)
        found.append((tuple(diagram.order), list(diagram.steps())))
    fails, total = [0] * filters, [0] * filters
    for _, steps in found:
        fails[steps[0][0]] = steps[0][2][0]  # the first filter removes all that fail it
        for name, _, removed, _ in steps:
            total[name] += removed[0]
    for order, steps in found:
        for step, (name, kept, removed, only) in enumerate(steps, 1):
            yield order, step, name, kept, removed, fails[name] - removed[0], only, total[name]


def filter_orders(rows: DataFrame, part: str, filters: dict[str, str], losses: list[str]) -> DataFrame:
    """What each filter does in every order, per value of column ``part``.

    ``filters`` names each filter with one letter and the boolean column that is true where a
    row fails it; null counts as passing. ``losses`` are boolean columns. Rows: ``part``,
    filter_order (letters, first filter first), step (from 1), and counts for that step:
    kept (rows left), removed, redundant (fail this filter, removed earlier), unique_fails
    (fail this filter only), shapley (removed by this filter, summed over all orders), and
    ``<loss>_lost`` (removed rows where that column is true). An empty table gives no rows.
    The number of orders grows with the factorial of the filters.
    """
    letters, flags = list(filters), [F.coalesce(F.col(c), F.lit(False)).cast("int") for c in filters.values()]
    mask = sum((F.shiftleft(flag, k) for k, flag in enumerate(flags)), F.lit(0))
    sets = rows.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(
        F.array(F.count("*"), *(F.count_if(F.col(c)) for c in losses)).alias("weights"))
    parts = sets.groupBy("part").agg(F.collect_list("mask").alias("masks"), F.collect_list("weights").alias("weights"))
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{c}_lost" for c in losses)]

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, masks, weights in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:]), strict=True):
                found = list(every_order(len(letters), dict(zip(masks, map(tuple, weights), strict=True))))
                counts = np.array([
                    (kept[0], removed[0], redundant, only, total, *removed[1:])
                    for _, _, _, kept, removed, redundant, only, total in found
                ], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(value, len(found)), pa.array(["".join(letters[k] for k in order) for order, *_ in found]),
                     pa.array([step for _, step, *_ in found], pa.int32()), *(pa.array(c) for c in counts.T.copy())],
                    ["part", "filter_order", "step", *numbers],
                )

    kind = dict(rows.dtypes)[part]
    return parts.mapInArrow(orders, f"part {kind}, filter_order string, step int, " + ", ".join(f"`{n}` long" for n in numbers))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which filters each document fails: doc_id, part (its lang, '' for null), short, repetitive,
    shouting, markup, copy, and from the labels good and toxic.

    A null text is empty. A copy has the text of a document with a smaller doc_id; rows
    without a doc_id are no copies and have no labels. Of several labels of a doc_id any counts.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    marks = materialise(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words")).select(
            "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
            (F.size("words") < 100).alias("short"),
            (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("repetitive"),
            (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 10 * F.length("text")).alias("shouting"),
            F.col("text").rlike("[#$%&*|]").alias("markup"),
        ), "filter-marks")
    known = marks.where("doc_id IS NOT NULL")
    firsts = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = known.join(firsts, ["doc_id", "digest"], "left").join(marked, "doc_id", "left")
    return judged.withColumn("copy", F.col("first").isNull()).drop("first", "digest").unionByName(
        marks.where("doc_id IS NULL").drop("digest").withColumns(
            {"copy": F.lit(False), "good": F.lit(None).cast("boolean"), "toxic": F.lit(None).cast("boolean")}))


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five quality filters over all documents, in all their orders, per language."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    filters = {"A": "short", "B": "repetitive", "C": "shouting", "D": "markup", "E": "copy"}
    return filter_orders(failed_filters(docs, labels), "part", filters, ["good", "toxic"])
