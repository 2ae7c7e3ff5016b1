"""Enrolment facts, degree progress and timetable clashes on rows made up here."""

import datetime as dt

import pytest

from quarry.plans.academic.facts import degree_progress, enrolment_facts, timetable_clashes
from quarry.sources.schemas import TABLES


def meets(*times):
    return [(k, None, None, None, None, None, *time) for k, time in enumerate(times)]


ROWS = {
    "semesters": [(1, 1, 2010, "S1", "a", "a", dt.date(2010, 2, 1), None), (2, 2, 2010, "S2", "b", "b", dt.date(2010, 7, 1), None),
                  (3, 3, 2010, "T2", "c", "c", dt.date(2010, 7, 1), None)],
    "programs": [(7, "7", "P", 12, None, None, None, None), (8, "8", "Q", None, None, None, None, None)],
    "subjects": [(10, "AB10", "x", None, 6, 5, None, None, None, None), (11, "AB11", "y", None, 6, None, None, None, None, None),
                 (12, "AB12", "z", None, None, None, None, None, None, None)],
    "people": [(1, None, None, "g", "s", "n", "e", None, None, "intl", None, None)],
    "courses": [
        (100, 10, 1, None, [], meets((1, 9, 11), (1, 10, 12), (None, 9, 10))), (101, 11, 1, None, [], meets((1, 11, 13), (2, 9, 10))),
        (102, 12, 1, None, [], meets((1, 12, 14), (2, 9, 9), (3, None, 9))), (103, 10, 2, None, [], meets((1, 9, 17))),
        (104, 99, 9, None, [], []),
    ],
    "course_enrolments": [
        (1, 100, 50, "PS", None, None), (1, 101, 80, "DN", None, None), (1, 101, 80, "DN", None, None), (1, 102, 90, "HD", None, None),
        (1, 103, 70, "CR", None, None), (2, 100, 49, "FL", None, None), (2, 101, None, None, None, None), (2, 104, 99, "HD", None, None),
        (2, 999, 99, "HD", None, None),
    ],
    "program_enrolments": [
        (20, 1, 1, 7, None, None, None, None, []), (21, 1, 2, 8, None, None, None, None, []), (22, 1, 3, 7, None, None, None, None, []),
        (23, 2, 2, 7, None, None, None, None, []), (24, 2, 9, 8, None, None, None, None, []), (25, 3, 1, 77, None, None, None, None, []),
    ],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_subjects_passed_twice_earn_their_units_once(spark, base):
    got = sorted(tuple(r) for r in degree_progress(spark, base).collect())
    assert got == [(1, 7, 12, 12, True), (1, 8, 12, None, None), (2, 7, 0, 12, False), (2, 8, 0, None, None)]


def test_facts_name_the_program_in_force_and_a_rerun_replaces_them(spark, base, tmp_path):
    for _ in range(2):
        facts = enrolment_facts(spark, base, str(tmp_path))
    got = {(r.student, r.course): tuple(r)[2:] for r in facts.collect()}
    assert facts.count() == len(got) == 8
    assert got[1, 100] == (50, "PS", 1, 2010, "S1", 10, "AB10", 6, 5, "intl", 20, 7)
    assert got[1, 103][-2:] == (22, 7)  # two programs start that day: the larger id
    assert got[2, 100] == (49, "FL", 1, 2010, "S1", 10, "AB10", 6, 5, None, None, None)
    assert got[2, 104] == (99, "HD", 9, None, None, 99, None, None, None, None, None, None)
    assert got[2, 999] == (99, "HD", *[None] * 10)


def test_classes_clash_in_whole_hours_that_both_take_up(spark, base):
    # 100 meets on day 1 at 9, 10, 11; 101 at 11, 12; 102 at 12, 13.
    got = sorted(tuple(r) for r in timetable_clashes(spark, base).collect())
    assert got == [(100, 101, 1, 1, 2), (101, 102, 1, 1, 1)]
