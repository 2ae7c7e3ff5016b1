"""Chain ends by doubling, against walking every chain."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.hierarchy import chain_ends


def walked(parents):
    """Per node: where its chain stops and after how many links (None if it loops), and who passes through it."""
    found, through = {}, {node: set() for node in parents}
    for node in parents:
        seen, at = [node], parents[node]
        while at in parents and at not in seen:
            seen.append(at)
            at = parents[at]
        found[node] = (None, None) if at in parents else (seen[-1], len(seen) - 1)
        for other in seen[1:]:
            through[other].add(node)
    return {node: (*found[node], len(through[node])) for node in parents}


@pytest.mark.parametrize("seed", range(3))
def test_random_links_with_loops(spark, seed):
    rng = np.random.default_rng(seed)
    # Some parents are no nodes, some are missing, some nodes are their own parent.
    parents = {k: None if rng.random() < 0.15 else int(rng.integers(0, 45)) for k in range(40)}
    if seed == 2:
        parents = {k: None if p is None or p >= k else p for k, p in parents.items()}
    links = spark.createDataFrame(list(parents.items()), "node long, parent long")
    assert {r.node: (r.top, r.depth, r.below) for r in chain_ends(links, links).collect()} == walked(parents)


def test_a_long_chain(spark):
    links = spark.range(100_000).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    ends = chain_ends(links, links)
    assert ends.where("top <> 0 OR depth <> node OR below <> 99999 - node OR top IS NULL").isEmpty() and ends.count() == 100_000


def test_no_nodes(spark):
    assert chain_ends(*[spark.createDataFrame([], "node long, parent long")] * 2).isEmpty()
