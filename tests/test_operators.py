"""Relational operators and hierarchy closure against small Python models."""

import random

import pytest

from quarry.operators.hierarchy import chain_summary
from quarry.operators.ranking import first_by_order, group_argmax_ties, top_k_with_ties
from quarry.operators.relational import except_distinct, natural_join, relational_division


def test_natural_join_null_keys(spark):
    a = spark.createDataFrame([(1, "a"), (None, "n")], "id int, x string")
    b = spark.createDataFrame([(1, "b"), (None, "m")], "id int, y string")
    assert sorted(tuple(r) for r in natural_join(a, b).collect()) == [(1, "a", "b")]
    got = sorted(natural_join(a, b, null_safe=True).collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in got] == [(1, "a", "b"), (None, "n", "m")]


def test_relational_division(spark):
    dividend = spark.createDataFrame([("A", 1), ("A", 2), ("A", 2), ("B", 1), ("C", 3)], "k string, v int")
    divisor = spark.createDataFrame([(1,), (2,), (2,)], "v int")
    assert sorted(r.k for r in relational_division(dividend, divisor, ["k"], ["v"]).collect()) == ["A"]
    empty = spark.createDataFrame([], "v int")
    assert sorted(r.k for r in relational_division(dividend, empty, ["k"], ["v"]).collect()) == ["A", "B", "C"]


def test_top_k_keeps_ties(spark):
    rows = [(i, None if v is None else float(v)) for i, v in enumerate([9, 9, 8, 7, 7, 7, 6, 5, 4, 3, 3, 2, None])]
    df = spark.createDataFrame(rows, "id int, v double")
    got = sorted(r.id for r in top_k_with_ties(df, "v", 10).collect())
    assert got == list(range(11))
    assert sorted(r.id for r in top_k_with_ties(df, "v", 4).collect()) == [0, 1, 2, 3, 4, 5]


def test_group_argmax_ties(spark):
    df = spark.createDataFrame([("u", 1, 5), ("u", 2, 5), ("u", 3, 4), ("w", 1, None), ("w", 2, 1)], "g string, y int, n int")
    got = sorted((r.g, r.y) for r in group_argmax_ties(df, ["g"], "n").collect())
    assert got == [("u", 1), ("u", 2), ("w", 2)]


def test_first_by_order(spark):
    df = spark.createDataFrame([("x", 2, "b"), ("x", 1, "a"), ("y", 5, "c")], "k string, o int, v string")
    assert sorted(tuple(r) for r in first_by_order(df, ["k"], "o", ["v"]).collect()) == [("x", "a"), ("y", "c")]


def test_except_distinct_collapses_duplicates(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    b = spark.createDataFrame([(2, "x")], "c int, d string")
    assert [tuple(r) for r in except_distinct(a, b).collect()] == [(1, None)]


def _model(parents):
    out = {}
    for node in parents:
        seen, cur, steps = {node}, node, 0
        while parents.get(cur) is not None and parents[cur] in parents:
            cur = parents[cur]
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            steps += 1
        else:
            out[node] = (cur, steps)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_chain_summary_matches_walk(spark, seed):
    rng = random.Random(seed)
    parents = {i: (rng.randrange(0, 40) if rng.random() < 0.8 else None) for i in range(40)}
    parents[3] = 999  # a parent that is not a node ends the chain
    nodes = spark.createDataFrame([(k,) for k in parents], "node long")
    edges = spark.createDataFrame(list(parents.items()), "node long, parent long")
    summary, _ = chain_summary(nodes, edges)
    got = {r.node: (r.top, r.depth) for r in summary.collect()}
    assert got == _model(parents)
