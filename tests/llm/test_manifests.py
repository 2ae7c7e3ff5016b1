"""Manifests against a plain tree that keeps every level, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle
from quarry.session import new_work_dir

# Parts of one row, of one run, and of more rows than one subtree holds; nulls, repeats, a long text.
ROWS = (
    [(k, "big", f"Text {k} é") for k in range(270)] + [(1_000 + k, None, "A B") for k in range(17)]
    + [(5, "one", None), (6, "", ""), (None, "mixed", "x"), (7, "mixed", "Y"), (7, "mixed", "Y"), (7, "mixed", "z")]
    + [(8, "long", "word " * 50_000)]
)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(nodes):
    """Top, and for each node the other members of its run, level by level."""
    where, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(where):
            first = at - at % 16
            paths[k].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])))
            where[k] = at // 16
        nodes = [digest(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def proofs_of(spark, rows):
    names = ("tree", "at", "size", "node", "part", "key", "others", "siblings")
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    docs = docs.withColumns({c: F.lit("clash") for c in names})
    path = new_work_dir(spark, "manifest")
    merkle.write_manifest(docs, path, "source", "doc_id", merkle.row_hash("doc_id", "source", "text"), F.col("text").alias("text"))
    return merkle.read_proofs(spark, path)


def test_proofs_equal_those_of_the_whole_tree(spark):
    parts = {}
    for row in sorted(ROWS, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r))):
        parts.setdefault(row[1], []).append(row)
    trees = {part: tree([leaf(*row) for row in rows]) for part, rows in parts.items()}
    root, above = tree([top for top, _ in trees.values()])
    want = []
    for (part, (top, paths)), upper in zip(trees.items(), above, strict=True):
        want += [(str(r), leaf(*r), top, root, path + upper) for r, path in zip(parts[part], paths, strict=True)]
    found = proofs_of(spark, ROWS)
    got = [
        (str((r.key, r.part, r.others.text)), r.node, r.subroot, r.root, [tuple(s) for s in r.siblings])
        for r in found.collect()
    ]
    assert sorted(got) == sorted(want)
    assert found.where(merkle.fold(F.col("node"), F.col("siblings")) != F.col("root")).isEmpty()
    assert found.where(merkle.fold(F.lit(digest("other")), F.col("siblings")) == F.col("root")).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, "a", "x")]])
def test_manifests_of_no_row_and_of_one(spark, rows):
    found = [(r.node, r.subroot, r.root, r.siblings) for r in proofs_of(spark, rows).collect()]
    assert found == [(leaf(*row), leaf(*row), leaf(*row), []) for row in rows]
