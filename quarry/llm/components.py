"""Connected components of links whose number grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, root.

    ``links`` holds pairs ``a``, ``b`` of comparable ids; repeats and self-links are fine.
    Nodes hang themselves under their smallest neighbour, alternately from above and from
    below, until every component is a star around its smallest node. Each round is written
    to the shared work folder. The number of rounds grows with the logarithm of the nodes;
    a round holds no more links than the one before.
    """
    links = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if found == state:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                links.select("lo", "lo").distinct()
            )
        state = found
        # Larger neighbours of each node move under its smallest neighbour.
        both = links.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(links.select("lo", "hi"))
        least = both.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("top"), F.count("*").alias("links"))
        raised = _looked_up(links.select(F.col("lo").alias("n"), "hi"), least, found[0]).select("hi", F.col("top").alias("lo"))
        # Smaller neighbours of each node, itself included, move under the smallest of them.
        raised = materialise(raised, "raised")
        floor = raised.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("top"), F.count("*").alias("links"))
        moved = _looked_up(raised.select(F.col("hi").alias("n"), "lo"), floor, found[0]).select(
            F.explode(F.array("n", "lo")).alias("hi"), F.col("top").alias("lo"))
        links = materialise(moved.where("hi <> lo").distinct(), "links")


def _looked_up(rows: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """``rows`` with the ``top`` of their node ``n``, without gathering the rows of a hub in one task.

    Nodes with more than a thousandth of the ``total`` links are hubs. As a link has two ends
    there are at most 2,000 of them, which are sent to where the rows are.
    """
    nodes = materialise(nodes, "nodes")
    hubs = F.broadcast(nodes.where(F.col("links") * 1000 > total))
    others = rows.join(hubs.select("n"), "n", "left_anti").join(nodes.where(F.col("links") * 1000 <= total), "n")
    return rows.join(hubs, "n").union(others).drop("links")
