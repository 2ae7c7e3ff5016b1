"""Report edge cases on small extracts built by the tests (all names and ids are made up)."""

import datetime as dt
import os

import pytest

from quarry.plans.academic import reports
from quarry.sources.schemas import ACADEMIC_TABLES, TABLES

T = dt.datetime(2012, 1, 1, tzinfo=dt.timezone.utc)


def _extract(spark, folder, **rows):
    """Write one Parquet file per enrolment table; tables not given are empty."""
    for name in ACADEMIC_TABLES:
        spark.createDataFrame(rows.get(name, []), TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _semesters():
    out, sid = [], 1
    for year in range(2003, 2013):
        for term in ("S1", "S2"):
            out.append((sid, 1000 + sid, year, term, f"{year % 100:02d}{term.lower()}", f"Sem {year} {term}",
                        dt.date(year, 1 if term == "S1" else 7, 1), dt.date(year, 6 if term == "S1" else 12, 1)))
            sid += 1
    return out


def _person(pid, uid, name, stype):
    return (pid, uid, "F", "G", name, name, f"p{pid}@x", None, None, stype, None, None)


def _course(cid, subject, semester):
    return (cid, subject, semester, None, [], [])


def _enrol(student, course, mark):
    return (student, course, mark, None, None, T)


def test_top_k_keeps_tie_at_cut_and_average_of_100(spark, tmp_path):
    sem = _semesters()
    s2011 = next(s[0] for s in sem if s[2] == 2011 and s[3] == "S1")
    courses = [_course(c, 1, s2011) for c in (1, 2, 3)]
    people, enrol = [], []
    # Twelve students; two tie for tenth place; student 1 averages 100.
    marks = {1: 100, 2: 95, 3: 90, 4: 85, 5: 80, 6: 75, 7: 70, 8: 65, 9: 60, 10: 55, 11: 55, 12: 50}
    for sid, m in marks.items():
        people.append(_person(sid, 3130000 + sid, f"S{sid}", "local"))
        enrol += [_enrol(sid, c, m) for c in (1, 2, 3)]
    base = _extract(spark, str(tmp_path), semesters=sem, courses=courses, people=people, course_enrolments=enrol)
    got = reports.top_students_by_average(spark, base).collect()
    assert len(got) == 11
    assert max(float(r.avg_mark) for r in got) == 100.0


def test_academic_standing_cases(spark, tmp_path):
    sem = _semesters()
    s2011 = next(s[0] for s in sem if s[2] == 2011 and s[3] == "S1")
    courses = [_course(c, 1, s2011) for c in (1, 2, 3)]
    # passed/marked: 1/1, 0/1, 0/2, 1/2, 2/3 -> standing Good, Referral, Probation, Referral, Good.
    plan = {1: [60], 2: [40], 3: [40, 30], 4: [60, 40], 5: [60, 70, 20]}
    people = [_person(s, 3130000 + s, f"S{s}", "local") for s in plan] + [_person(9, 4140009, "Other", "local")]
    enrol = [_enrol(s, c + 1, m) for s, ms in plan.items() for c, m in enumerate(ms)] + [_enrol(9, 1, 90)]
    base = _extract(spark, str(tmp_path), semesters=sem, courses=courses, people=people, course_enrolments=enrol)
    got = {r.name: r.academic_standing for r in reports.academic_standing(spark, base).collect()}
    assert got == {"S1": "Good", "S2": "Referral", "S3": "Probation", "S4": "Referral", "S5": "Good"}


@pytest.mark.parametrize("intl,total,kept", [(299, 1000, False), (300, 1000, True), (709, 1000, True), (710, 1000, False)])
def test_intl_share_boundaries(spark, tmp_path, intl, total, kept):
    people = [_person(i, i, f"P{i}", "intl" if i < intl else "local") for i in range(total)]
    pe = [(i, i, 1, 7, None, None, None, None, []) for i in range(total)]
    programs = [(7, "0007", "Program Seven", 0, None, None, None, None)]
    base = _extract(spark, str(tmp_path), people=people, program_enrolments=pe, programs=programs)
    got = [tuple(r) for r in reports.programs_by_intl_share(spark, base).collect()]
    assert got == ([("0007", "Program Seven")] if kept else [])


def test_highest_min_mark_needs_more_than_twenty(spark, tmp_path):
    sem = _semesters()
    subjects = [(1, "AAAA1000", "Alpha", None, 6, None, None, "UG", None, None)]
    courses = [_course(1, 1, 1), _course(2, 1, 2)]
    enrol = [_enrol(s, 1, 90) for s in range(20)] + [_enrol(s, 2, 60) for s in range(21)]
    base = _extract(spark, str(tmp_path), semesters=sem, subjects=subjects, courses=courses, course_enrolments=enrol)
    got = [tuple(r) for r in reports.courses_highest_min_mark(spark, base).collect()]
    assert got == [("AAAA1000", "Alpha", sem[1][4])]


def test_popular_subject_with_one_small_course(spark, tmp_path):
    subjects = [(1, "BIGG1000", "Big", None, 6, None, None, "UG", None, None)]
    courses = [_course(c, 1, 1) for c in range(21)]
    enrol = [_enrol(s, c, 50) for c in range(20) for s in range(20)] + [_enrol(0, 20, 50)]
    base = _extract(spark, str(tmp_path), subjects=subjects, courses=courses, course_enrolments=enrol)
    assert [r.subject for r in reports.popular_subjects(spark, base).collect()] == ["BIGG1000 Big"]


def test_pass_rate_cases(spark, tmp_path):
    sem = _semesters()
    subjects = [(1, "COMP9001", "Prog", None, 6, None, None, "PG", None, None),
                (2, "COMP9002", "Gap", None, 6, None, None, "PG", None, None)]
    courses = [_course(100 + s[0], 1, s[0]) for s in sem] + [_course(300, 1, sem[0][0])]
    courses += [_course(200 + s[0], 2, s[0]) for s in sem[1:]]
    enrol = [_enrol(1, 100 + sem[0][0], 40), _enrol(2, 100 + sem[0][0], 45),   # no pass: 0.00
             _enrol(1, 300, 80), _enrol(2, 300, 30),                            # second course, 0.50 is higher
             _enrol(3, 100 + sem[1][0], None)]                                  # no marks: course skipped
    base = _extract(spark, str(tmp_path), semesters=sem, subjects=subjects, courses=courses, course_enrolments=enrol)
    got = {(r.code, r.year): (r.s1_ps_rate, r.s2_ps_rate) for r in reports.subject_pass_rates(spark, base).collect()}
    assert set(c for c, _ in got) == {"COMP9001"}
    assert got[("COMP9001", "03")] == (pytest.approx(0.5), None)


def test_ambiguous_student_name_fails(spark, tmp_path):
    people = [_person(1, 31, "Same Name", "local"), _person(2, 32, "Same Name", "intl"), _person(3, 33, "Solo", "local")]
    base = _extract(spark, str(tmp_path), people=people)
    with pytest.raises(Exception):
        reports.staff_who_taught_student(spark, base, "Same Name").collect()
    assert reports.staff_who_taught_student(spark, base, "Nobody").collect() == []


def test_rooms_and_co_enrolled_students_by_known_rows(spark, tmp_path):
    sem = _semesters()
    s1, s2 = (next(s[0] for s in sem if s[2] == 2012 and s[3] == term) for term in ("S1", "S2"))
    subjects = [(k, code, code, code, 6, None, None, "UG", None, None) for k, code in ((1, "COMP9311"), (2, "COMP9021"))]

    def room(k, kind):
        return (k, k, f"R{k}", f"Room {k}", kind, "LAB", 1, 9, 11)

    courses = [
        (1, 1, s1, None, [], [room(1, "Laboratory"), room(1, "Laboratory"), room(2, "Theatre")]),
        (2, 2, s1, None, [], [room(3, "Laboratory")]),
        (3, 1, s2, None, [], [room(4, "Laboratory")]),
    ]
    people = [_person(k, 3130000 + k, f"S{k}", kind) for k, kind in ((1, "intl"), (2, "local"), (3, "intl"), (4, "intl"))]
    # Student 1 takes both subjects in one semester, 2 too but is local, 3 in different semesters, 4 only one.
    enrol = [_enrol(*pair, 50) for pair in ((1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (3, 2), (4, 1))]
    base = _extract(spark, str(tmp_path), semesters=sem, subjects=subjects, courses=courses, people=people, course_enrolments=enrol)
    assert [tuple(r) for r in reports.rooms_used_by_subject(spark, base, year=2012).collect()] == [("R1", "Room 1")]
    assert [tuple(r) for r in reports.students_co_enrolled(spark, base).collect()] == [(3130001, "S1")]
