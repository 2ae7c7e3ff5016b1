"""Connected components against a plain union of sets."""

import numpy as np
import pytest

from quarry.llm.components import connected_components


def components(links):
    root = {n: n for link in links for n in link}
    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in root}


@pytest.mark.parametrize("shape", ["random", "hub", "chain"])
def test_every_node_finds_the_smallest_it_reaches(spark, shape):
    rng = np.random.default_rng(2)
    links = {
        "random": [tuple(map(int, rng.integers(0, 4_000, 2))) for _ in range(2_500)],
        "hub": [(500, k) for k in range(400, 3_000)] + [(k, k + 10_000) for k in range(2_900, 4_000)] * 2,
        "chain": [(k * 37 % 1_009, (k + 1) * 37 % 1_009) for k in range(700)],
    }[shape]
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    want = components([link for link in links if link[0] != link[1]])
    assert len(found) == len(want) and {r.node: r.root for r in found} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
