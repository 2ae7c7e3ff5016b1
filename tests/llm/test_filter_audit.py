"""Filter orders against running the filters one after another, on rows made up here."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from quarry.llm import filter_audit

VARIED = " ".join(f"w{k}" for k in range(120))
DOCS = [
    (1, "en", VARIED), (2, "en", VARIED), (2, "en", VARIED), (3, "de", VARIED), (4, "en", "the " * 150), (5, "en", "SHOUT $5"),
    (6, None, None), (7, "", ""), (8, "de", VARIED.upper()), (9, "de", VARIED + " |"), (None, "de", VARIED), (None, "fr", None),
    (10, "en", " \x0b a\x1cb \t"), (11, "de", "x" * 300_000), (11, "de", "y"), (12, "en", "É" * 9 + "A"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (4, 1, None), (5, None, 1), (None, 1, 1), (99, 1, 1), (8, 1, 0), (8, 1, 0)]


def fails(doc):
    doc_id, _, text = doc
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = [d for d in DOCS if None not in (doc_id, d[0]) and d[0] < doc_id and (d[2] or "") == text]
    tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             bool(re.search("[#$%&*|]", text)), bool(smaller))
    return {letter for letter, failed in zip("ABCDE", tests, strict=True) if failed}


def test_every_order_equals_running_the_filters(spark):
    want = {}
    good, toxic = ({row[0] for row in LABELS if row[0] and row[k] == 1} for k in (1, 2))
    for part in {d[1] or "" for d in DOCS}:
        docs = [(fails(d), d[0] in good, d[0] in toxic) for d in DOCS if (d[1] or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                removed_in_all[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone), sum(d[0] == {letter} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
        for (of, order, step), counts in want.items():
            if of == part:
                counts.append(removed_in_all[order[step - 1]])
    docs = spark.createDataFrame(DOCS, "doc_id long, lang string, text string").repartition(3)
    docs = docs.withColumns({c: F.lit("clash") for c in ("part", "words", "digest", "first", "good", "copy", "mask")})
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").withColumn("text", F.lit("clash"))
    flags = filter_audit.failed_filters(docs, labels)
    names = dict(zip("ABCDE", ("short", "repetitive", "shouting", "markup", "copy"), strict=True))
    found = filter_audit.filter_orders(flags, "part", names, ["good", "toxic"]).collect()
    got = {(r.part, r.filter_order, r.step): [
        r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found}
    assert len(found) == len(got) == len(want)
    assert got == want


def test_no_rows_give_no_orders(spark):
    flags = filter_audit.failed_filters(
        spark.createDataFrame([], "doc_id long, lang string, text string"),
        spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.filter_orders(flags, "part", {"A": "short"}, []).isEmpty()


def test_null_flags_pass_and_null_parts_stay(spark):
    rows = spark.createDataFrame([(None, None, True), (None, True, False)], "part string, a boolean, b boolean")
    found = filter_audit.filter_orders(rows, "part", {"A": "a", "B": "b"}, []).where("filter_order = 'BA'").collect()
    assert sorted((r.part, r.step, r.kept, r.removed) for r in found) == [(None, 1, 1, 1), (None, 2, 0, 1)]


def test_adjacent_swaps_reach_every_order():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for place in filter_audit.adjacent_swaps(n):
            order[place:place + 2] = order[place:place + 2][::-1]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))
