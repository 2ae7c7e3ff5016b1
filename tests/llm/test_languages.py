"""Language identification: exact code lengths against a plain coder, and held-out accuracy."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import languages

# Made-up words of two made-up languages.
SYLLABLES = {"north": "ka ru ñe to mi".split(), "south": "sho bel ün ar ig".split()}


def prose(lang, seed, words=30):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def code_length(train, text):
    """Bits of ``text``, byte by byte: the longest known context, escapes, then all bytes alike."""
    after = {}
    for known in train:
        data = b"\0" * 4 + f" {known}".encode()
        for at in range(4, len(data)):
            for size in range(5):
                after.setdefault(data[at - size:at], Counter())[data[at]] += 1
    bits, data = 0.0, b"\0" * 4 + f" {text}".encode()
    for at in range(4, len(data)):
        for size in range(4, -1, -1):
            seen = after.get(data[at - size:at], Counter())
            total = seen.total() + len(seen)
            if seen[data[at]]:
                bits += log2(total / seen[data[at]])
                break
            bits += log2(total / len(seen)) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_coder():
    train, texts = [prose("north", k) for k in range(3)], [prose("north", 9), prose("south", 9), "q", "kakaka zz"]
    runs, counts = np.unique(languages.byte_runs(languages.letters(pa.array(train)))[0], return_counts=True)
    tree = languages.ContextTree(runs, counts)
    found, bounds = languages.byte_runs(languages.letters(pa.array(texts)))
    lengths = [tree.bits(found[a:b]).sum() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert lengths == pytest.approx([code_length(train, text) for text in texts], rel=1e-5)


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(k, lang, prose(lang, k)) for lang in SYLLABLES for k in range(40)]
    rows += [(90, None, prose("south", 90)), (91, "none", None), (92, "none", "12 34"), (None, "north", prose("north", 91))]
    return languages.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3))


def test_held_out_texts_get_their_language(spark, trees):
    assert set(trees) == set(SYLLABLES)
    langs = {k: ("north", "south")[k % 2] for k in range(1_000, 1_200)}
    docs = spark.createDataFrame([(k, prose(lang, k, words=4)) for k, lang in langs.items()], "doc_id long, text string")
    found = languages.identify(docs, trees).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in found) >= 0.98 * len(langs)


def test_odd_texts(spark, trees):
    long = prose("north", 7, words=60_000)
    texts = [None, "", " \t", "123 !?", "KA RU 5", long, long.upper(), prose("south", 5), prose("south", 5), "\x00ka"]
    docs = spark.createDataFrame([(k if k != 8 else None, t) for k, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("lang", "score", "lang_pred", "hash")})
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.identify(docs, trees).collect()}
    assert [got[k] for k in range(4)] == [("und", 0.0)] * 4
    assert [got[k][0] for k in (4, 5, 6, 7, None, 9)] == ["north"] * 3 + ["south"] * 2 + ["north"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[7] == got[None]


def test_nothing_to_learn_from_and_nothing_to_judge(spark, trees):
    docs = spark.createDataFrame([(1, "de", "ein Wort")], "doc_id long, lang string, text string")
    assert languages.fit(docs.limit(0)) == {}
    assert [tuple(r) for r in languages.identify(docs, {}).collect()] == [(1, "und", 0.0)]
    assert languages.identify(docs.limit(0), trees).isEmpty()
