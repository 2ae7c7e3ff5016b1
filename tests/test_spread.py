"""Large tables are dealt out to as many tasks as they have rows for, on enrolments made up here."""

import pytest

from quarry.plans.academic import common, records
from quarry.sources import tables
from quarry.sources.schemas import TABLES


@pytest.fixture
def base(spark, tmp_path, monkeypatch):
    """95 enrolments of 19 students in five courses, for tasks of ten rows."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    rows = [(s, c, 40 + s, None, None, None) for s in range(19) for c in range(5)]
    spark.createDataFrame(rows, TABLES["course_enrolments"]).write.parquet(f"{tmp_path}/course_enrolments.parquet")
    courses = [(c, 1, 1 + c % 2, None, [], []) for c in range(5)]
    spark.createDataFrame(courses, TABLES["courses"]).write.parquet(f"{tmp_path}/courses.parquet")
    return str(tmp_path)


def test_enrolments_by_student(spark, base):
    rows = common.enrolments_by_student(spark, base, common.course_terms(spark, base))
    assert rows.rdd.getNumPartitions() == 10 and rows.count() == 95


def test_student_standing_all_terms(spark, base):
    rows = records.student_standing_all_terms(spark, base)
    assert rows.rdd.getNumPartitions() == 10
    assert {tuple(r) for r in rows.collect()} == {
        (s, t, n, n * (s >= 10), 1 if s >= 10 else 3) for s in range(19) for t, n in ((1, 3), (2, 2))}


def test_student_term_averages(spark, base):
    rows = records.student_term_averages(spark, base)
    assert rows.rdd.getNumPartitions() == 10
    assert {tuple(r) for r in rows.collect()} == {
        (s, t, n, 40 + s, n * (s >= 10)) for s in range(19) for t, n in ((1, 3), (2, 2))}
