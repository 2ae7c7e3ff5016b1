"""Edge cases of the column expressions."""

import ast
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.labels import concat_label, date_reformat, starts_with_text, timestamp_iso, two_digit_year, year_prefix
from quarry.functions.literals import first_record_field, parse_literal_list, sorted_field_text, split_tokens
from quarry.functions.numeric import integer_percent, rounded_ratio


def test_rounded_ratio_half_up(spark):
    df = spark.createDataFrame([(29, 200), (7, 8), (1, 3), (0, 5), (5, 0), (100, 100)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert [None if g is None else float(g) for g in got] == [0.15, 0.88, 0.33, 0.0, None, 1.0]


def test_average_of_100_fits_five_digits(spark):
    df = spark.createDataFrame([(300, 3)], "s long, n long")
    assert float(df.select(rounded_ratio("s", "n", 2, 5)).first()[0]) == 100.0


def test_integer_percent_truncates(spark):
    df = spark.createDataFrame([(299, 1000), (300, 1000), (709, 1000), (710, 1000)], "p long, t long")
    assert [r[0] for r in df.select(integer_percent("p", "t")).collect()] == [29, 30, 70, 71]


# Literal cells made up for the test: keyword constants, apostrophes, a no-break space escape,
# a truncated list, a function call and a non-list.
CELLS = [
    "[{'character': \"O'Neil\", 'profile_path': None}, {'character': 'Guard, older', 'adult': True}]",
    "[{'name': 'caf\\xa0bar', 'id': 1}, {'name': 'None of them', 'flag': False}]",
    "[{'name': 'it\\'s', 'other': \"say \\\"hi\\\"\"}]",
    "[]",
    "[{'id': 529, 'name': 'Romance'}, {'id': 550, 'name': '",
    "__import__('os').system('true')",
    "{'name': 'not a list'}",
    None,
]


def _model(text, field):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, list) or not all(isinstance(d, dict) for d in value):
        return None
    return [d.get(field) for d in value]


def test_literal_cells_parse_like_python_without_running(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "t string")
    rows = df.select(parse_literal_list("t", "name", "character").alias("p")).collect()
    for text, row in zip(CELLS, rows):
        for field in ("name", "character"):
            got = None if row.p is None else [r[field] for r in row.p]
            assert got == _model(text, field), text


def test_sorted_field_text_by_code_point(spark):
    df = spark.createDataFrame([("[{'name': 'b'}, {'name': 'B'}, {'name': 'a'}]",), ("[]",)], "t string")
    got = [r[0] for r in df.select(sorted_field_text(parse_literal_list("t", "name"), "name")).collect()]
    assert got == ["B,a,b", None]


def test_split_tokens_untrimmed(spark):
    df = spark.createDataFrame([("Isles, North,B",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(split_tokens("t")).collect()]
    assert got == [["Isles", " North", "B"], [], [""]]


def test_first_record_field(spark):
    df = spark.createDataFrame([("[{'name': 'English'}, {'name': 'French'}]",), ("[]",)], "t string")
    got = [r[0] for r in df.select(first_record_field(parse_literal_list("t", "name"), "name")).collect()]
    assert got == ["English", None]


def test_dates_reformatted_and_unparsed_null(spark):
    df = spark.createDataFrame([("1999-12-31",), ("1/2/2000",), ("unknown",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(date_reformat("d")).collect()]
    assert got == ["31/12/1999", "02/01/2000", None, None, None]


def test_labels(spark):
    df = spark.createDataFrame([("2012Q1", 2003, "COMP", None, 3130001)], "d string, y int, c string, n string, u long")
    r = df.select(year_prefix("d"), two_digit_year("y"), concat_label(F.col("c"), " ", F.col("c")),
                  concat_label(F.col("c"), " ", F.col("n")), starts_with_text("u", "313")).first()
    assert tuple(r) == (2012, "03", "COMP COMP", None, True)


def test_timestamp_iso(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(timestamp_iso("t")).first()[0] == "2024-01-02T03:04:05Z"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=20))
def test_rounded_ratio_matches_decimal(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2, 18)).collect()]
    want = [(Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want


def test_utc_helpers_ignore_session_time_zone(spark):
    from quarry.functions.labels import utc_day, utc_midnight_after
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc), dt.date(2020, 5, 1))],
                                   "t timestamp, d date")
        r = df.select(timestamp_iso("t").alias("iso"), utc_day("t").alias("day"),
                      timestamp_iso(utc_midnight_after("d", 90)).alias("deadline")).first()
        assert (r.iso, r.day, r.deadline) == ("2024-01-02T03:04:05Z", dt.date(2024, 1, 2), "2020-07-30T00:00:00Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
