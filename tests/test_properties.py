"""Property tests with generated inputs: literal parsing, relational division, top-k with ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.literals import parse_literal_list
from quarry.operators.ranking import top_k_with_ties
from quarry.operators.relational import relational_division

# Text mixing quotes, backslashes, keyword-like words, commas, controls and non-ASCII letters.
TEXT = st.lists(st.sampled_from(list("ab ,'\"\\:[]{}") + ["None", "True", "False", "\xa0", "é", "Ω", "\n", "\t", "\x01"]),
                max_size=8).map("".join)
VALUE = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), TEXT)
RECORD = st.fixed_dictionaries({"name": VALUE}, optional={"id": st.integers(0, 999), "other": VALUE})
CELLS = st.lists(st.lists(RECORD, max_size=4), min_size=1, max_size=8)

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _expected(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@SETTINGS
@given(CELLS)
def test_literal_cells_round_trip(spark, cells):
    texts = [repr(c) for c in cells]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_literal_list("t", "name").alias("p")).collect()
    for cell, row in zip(cells, rows):
        got = [r["name"] for r in row.p]
        want = [None if d["name"] is None or isinstance(d["name"], bool) else _expected(d["name"]) for d in cell]
        # Keyword constants read as NULL; a text value starting with U+0001 reads as NULL too.
        want = [None if isinstance(w, str) and w.startswith("\x01") else w for w in want]
        assert got == want, repr(cell)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), max_size=25),
       st.lists(st.integers(0, 3), max_size=3))
def test_relational_division_matches_model(spark, pairs, required):
    dividend = spark.createDataFrame(pairs or [(0, 0)], "k int, v int")
    if not pairs:
        dividend = dividend.limit(0)
    divisor = spark.createDataFrame([(v,) for v in required], "v int")
    got = sorted(r.k for r in relational_division(dividend, divisor, ["k"], ["v"]).collect())
    keys = {k for k, _ in pairs}
    want = sorted(k for k in keys if set(required) <= {v for kk, v in pairs if kk == k})
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=30), st.integers(1, 8))
def test_top_k_with_ties_matches_rank(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] or [(0, None)], "id int, v int")
    got = sorted(r.id for r in top_k_with_ties(df, "v", k).collect())
    present = sorted((v for v in values if v is not None), reverse=True)
    cut = present[k - 1] if len(present) >= k else (present[-1] if present else None)
    want = sorted(i for i, v in enumerate(values) if v is not None and cut is not None and v >= cut)
    assert got == want
