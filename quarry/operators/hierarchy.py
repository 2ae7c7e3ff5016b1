"""Parent-link hierarchies: chain ends, depths and subtree sizes, ancestor closure, loops.

``chain_ends`` follows all chains at once by doubling steps and holds one row per node, so it
suits chains of any length. The ancestor closure also says which nodes lie on each chain, at
the price of one row per node and ancestor; it suits catalogues, whose chains are short. It is built by repeated squaring: each round joins the (node, ancestor) pairs
with themselves, which doubles the chain length covered, so a chain of length d needs
about log2(d) rounds. Every round is checkpointed to the session's checkpoint folder to
cut lineage, and its row count decides whether another round is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, written


def valid_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, parent) links whose parent is itself a node; other links end a chain."""
    ids = nodes.select(F.col("node").alias("parent")).distinct()
    return edges.filter(F.col("parent").isNotNull()).join(ids, "parent", "left_semi").select("node", "parent").distinct()


def ancestor_pairs(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every (node, ancestor) pair reachable through one or more parent links.

    A node on a loop is its own ancestor. Stops when a round adds no pair.
    """
    checkpoint_root(edges.sparkSession)
    closure = edges.select("node", F.col("parent").alias("ancestor")).distinct().checkpoint()
    size = closure.count()
    for _ in range(max_rounds):
        a, b = closure.alias("a"), closure.alias("b")
        step = a.join(b, F.col("a.ancestor") == F.col("b.node")).select(F.col("a.node"), F.col("b.ancestor"))
        grown = closure.unionByName(step).distinct().checkpoint()
        grown_size = grown.count()
        if grown_size == size:
            return grown
        closure, size = grown, grown_size
    raise RuntimeError("hierarchy closure did not converge")


def chain_summary(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per node: ``top`` (where following parents stops) and ``depth`` (links followed),
    both NULL when the chain revisits a node; plus the ancestor pairs used.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``parent``.
    """
    links = valid_edges(nodes, edges)
    pairs = ancestor_pairs(links)
    on_loop = pairs.filter(F.col("node") == F.col("ancestor")).select(F.col("node").alias("ancestor")).distinct()
    looping = (pairs.join(on_loop, "ancestor", "left_semi").select("node")
               .unionByName(on_loop.select(F.col("ancestor").alias("node"))).distinct()
               .withColumn("_loops", F.lit(True)))
    ends = nodes.select("node").distinct().join(links, "node", "left_anti")
    tops = (pairs.join(ends.select(F.col("node").alias("ancestor")), "ancestor", "left_semi")
            .select("node", F.col("ancestor").alias("top"))
            .unionByName(ends.select("node", F.col("node").alias("top"))))
    depths = pairs.groupBy("node").agg(F.count(F.lit(1)).alias("_depth"))
    summary = (nodes.select("node").distinct().join(tops, "node", "left").join(depths, "node", "left")
               .join(looping, "node", "left")
               .select("node",
                       F.when(F.col("_loops").isNull(), F.col("top")).alias("top"),
                       F.when(F.col("_loops").isNull(), F.coalesce("_depth", F.lit(0))).cast("int").alias("depth")))
    return summary, pairs


def descendant_counts(pairs: DataFrame) -> DataFrame:
    """(ancestor, descendants): nodes other than the ancestor whose chain passes through it."""
    return (pairs.filter(F.col("node") != F.col("ancestor"))
            .groupBy("ancestor").agg(F.count(F.lit(1)).alias("descendants")))


def chain_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: ``top`` (where following parents stops), ``depth`` (links followed), both NULL
    when the chain revisits a node, and ``below``, the other nodes whose chain passes through it.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``parent``.
    """
    links = valid_edges(nodes, edges).groupBy("node").agg(F.min("parent").alias("parent"))
    nodes = nodes.select("node").distinct()
    ends, looping = _doubled(nodes, links)
    if looping.isEmpty():
        return ends.select("node", "top", "depth", (F.col("size") - 1).alias("below"))
    # The pointers left over lead to nodes on loops, and reach each of those. Cut there, the rest is a forest.
    on_loop = written(looping.select(F.col("jump").alias("node")).distinct(), "loops")
    forest, _ = _doubled(nodes, links.join(on_loop, "node", "left_anti"))
    forest = forest.join(_loop_names(on_loop, links), "node", "left").join(
        on_loop.select(F.col("node").alias("top"), F.lit(True).alias("loops")), "top", "left")
    whole = forest.where("loop IS NOT NULL").groupBy("loop").agg(F.sum("size").alias("whole"))
    chained = F.col("loops").isNull()
    return forest.join(whole, "loop", "left").select(
        "node", F.when(chained, F.col("top")).alias("top"), F.when(chained, F.col("depth")).alias("depth"),
        (F.coalesce("whole", "size") - 1).alias("below"))


def _doubled(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ends of all chains and subtree sizes, and the pointers that never reach an end.

    In round k each node points 2^k links up, if its chain is that long, and knows the nodes
    less than 2^k links below it. A round doubles both; a chain that is longer than there are
    nodes loops.
    """
    state = written(nodes.join(links, "node", "left").select(
        "node", F.col("parent").alias("jump"), F.when(F.col("parent").isNull(), F.col("node")).alias("top"),
        F.when(F.col("parent").isNull(), 0).alias("depth"), F.lit(1).cast("long").alias("size")), "chains")
    reach, total = 1, state.count()
    while reach <= total and not state.where("jump IS NOT NULL").isEmpty():
        moving = state.where("jump IS NOT NULL")
        gained = moving.groupBy(F.col("jump").alias("node")).agg(F.sum("size").alias("gained"))
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("next"), F.col("top").alias("end"),
                             F.col("depth").alias("rest"))
        moved = moving.join(ahead, "jump").select(
            "node", F.col("next").alias("jump"), F.col("end").alias("top"), (F.col("rest") + reach).alias("depth"), "size")
        grown = state.where("jump IS NULL").select(*moved.columns).unionByName(moved).join(gained, "node", "left")
        state = written(grown.select("node", "jump", "top", F.col("depth").cast("int").alias("depth"),
                                     (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")), "chains")
        reach *= 2
    return state, state.where("jump IS NOT NULL")


def _loop_names(on_loop: DataFrame, links: DataFrame) -> DataFrame:
    """Each node on a loop with the smallest node of that loop as its ``loop``, again by doubling."""
    state = written(on_loop.join(links, "node").select(
        "node", F.col("parent").alias("jump"), F.least("node", "parent").alias("loop")), "loops")
    reach, total = 1, state.count()
    while reach < total:
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("next"), F.col("loop").alias("other"))
        state = written(state.join(ahead, "jump").select(
            "node", F.col("next").alias("jump"), F.least("loop", "other").alias("loop")), "loops")
        reach *= 2
    return state.select("node", "loop")
