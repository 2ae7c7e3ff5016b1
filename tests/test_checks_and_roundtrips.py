"""Exact round trips, verdicts of result checks, and sketch tolerances for the indicator values."""

import math
import os
from collections import Counter

from quarry.compare import diff_rows
from quarry.operators.quality import result_diff, scalar_check
from quarry.plans import building_blocks as blocks
from quarry.plans.academic import checking
from quarry.plans.films.prepare import joined_films
from quarry.plans.indicators.collections import define_collections
from quarry.streaming import films as film_streams
from tests import film_model
from tests.conftest import data_root


def _base(name):
    return os.path.join(data_root(), name)


def test_csv_round_trip_is_exact(spark):
    base = _base("odd")
    back = blocks.csv_scan(spark, base).collect()
    original = joined_films(spark, base).collect()
    # Empty text and NULL are the same value in CSV.
    expected = [tuple(None if v == "" else v for v in r) for r in original]
    missing, extra = diff_rows([tuple(r) for r in back], expected)
    assert not missing and not extra


def test_tsv_round_trip_keeps_nulls_and_zeros(spark, tmp_path):
    from quarry.sources.files import tsv_bulk_load, tsv_write
    # Rows made up for the test: leading zeros, NULLs, a literal \N text, tabs and line breaks.
    rows = [("0007", None, 1), ("\\N", "a\tb", None), ("x\ny", "back\\slash", 0)]
    df = spark.createDataFrame(rows, "code string, note string, n int")
    tsv_write(df, str(tmp_path / "t"))
    got = sorted(tuple(r) for r in tsv_bulk_load(spark, str(tmp_path / "t"), df.schema).collect())
    assert Counter(got) == Counter(rows)


def test_result_diff_verdicts(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    same = spark.createDataFrame([(2, None), (1, "x")], "c int, d string")
    more = spark.createDataFrame([(1, "x")], "c int, d string")
    other = spark.createDataFrame([(1, "x"), (3, "z"), (2, None), (4, "w")], "c int, d string")
    mixed = spark.createDataFrame([(1, "x"), (9, "q")], "c int, d string")
    verdict = lambda r, e: result_diff(r, e).first()["result"]
    assert verdict(a, same) == "correct"
    assert verdict(a, more) == "too many result tuples"
    assert verdict(a, other) == "missing result tuples"
    assert verdict(a, mixed) == "incorrect result tuples"
    assert scalar_check(spark.createDataFrame([(None,)], "v int"), None).first()["result"] == "correct"
    assert scalar_check(spark.createDataFrame([(3,)], "v int"), 4).first()["result"] == "incorrect result"


def test_conform_report_covers_declared_columns(spark):
    rows = checking.conform_to_schema(spark, _base("odd")).collect()
    assert len(rows) == 75
    assert all(r.cast_failures == 0 and not r.filled_default for r in rows)


def test_genre_stream_matches_model(spark, tmp_path):
    base = _base("sf0.01")
    import pandas as pd
    movies = pd.read_parquet(f"{base}/movies.parquet")
    expected = Counter(t for g in movies["genres"] for t in film_model.tokens(g))
    got = film_streams.film_genre_counts_stream(spark, base, out_dir=str(tmp_path / "out")).collect()
    assert {r.genre: r.mentions for r in got} == dict(expected)


def test_suite_against_expected_tsv_files(spark, tmp_path):
    from quarry.sources.files import tsv_write
    base = _base("sf0.01")
    expected = str(tmp_path / "expected")
    checking.write_expected(spark, base, expected)
    assert {r.result for r in checking.academic_report_suite(spark, base, expected).collect()} == {"correct"}
    # Replace one expected file with made-up rows that the report does not return.
    fake = spark.createDataFrame([(1, 2, "Nowhere")], "year int, num bigint, unit string")
    tsv_write(fake, f"{expected}/unit_peak_intl_year.tsv")
    got = {r.test: r.result for r in checking.academic_report_suite(spark, base, expected).collect()}
    assert got["unit_peak_intl_year"] == "incorrect result tuples"
    assert all(v == "correct" for k, v in got.items() if k != "unit_peak_intl_year")


def test_several_rows_are_never_a_correct_scalar(spark):
    assert scalar_check(spark.createDataFrame([(5,), (7,)], "v int"), 5).first()["result"] == "incorrect result"


def test_tsv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from quarry.sources.files import tsv_bulk_load, tsv_write
    rows = [("", "a\tb"), (None, "")]
    df = spark.createDataFrame(rows, "x string, y string")
    tsv_write(df, str(tmp_path / "t"))
    assert {tuple(r) for r in tsv_bulk_load(spark, str(tmp_path / "t"), df.schema).collect()} == set(rows)


def test_suite_reports_a_missing_input(spark, tmp_path):
    got = checking.academic_report_suite(spark, _base("sf0.001"), str(tmp_path / "nothing"))
    assert {r["result"] for r in got.collect()} == {"missing input"}


def test_empty_requirement_admits_every_code_with_a_course(spark):
    from quarry.plans.academic import records
    base = _base("sf0.01")
    got = records.subject_offering_coverage(spark, base, first_year=1900, last_year=1901)
    courses, subjects = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("courses", "subjects"))
    codes = courses.join(subjects, courses.subject == subjects.id).select("code").distinct()
    assert got.count() == codes.count()
