"""Course difficulty against a dense solution of the same equations, on marks made up here."""

import numpy as np
import pytest

from quarry.plans.academic import difficulty
from quarry.plans.academic.difficulty import course_difficulty
from quarry.session import written
from quarry.sources.schemas import COURSE_ENROLMENTS


def expected(marks):
    students, courses = (sorted({m[k] for m in marks}) for k in (0, 1))
    x = np.zeros((len(marks), len(students) + len(courses)))
    for row, (s, c, _) in enumerate(marks):
        x[row, students.index(s)] = x[row, len(students) + courses.index(c)] = 1
    y = np.array([m[2] for m in marks], float)
    solved = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ (y - y.mean()))
    return dict(zip(courses, solved[len(students):] + y.mean()))


def run(spark, path, marks):
    rows = [(s, c, m, None, None, None) for s, c, m in marks]
    spark.createDataFrame(rows, COURSE_ENROLMENTS).write.parquet(f"{path}/course_enrolments.parquet")
    return {r.course: r for r in course_difficulty(spark, str(path)).collect()}


def test_expected_marks_solve_the_regression(spark, tmp_path):
    rng = np.random.default_rng(4)
    marks = [(s, int(c), int(rng.integers(0, 101))) for s in range(40) for c in rng.choice(12, 1 + s % 5, replace=False)]
    got = run(spark, tmp_path, [*marks, marks[0], (1, 50, None), (2, 51, 101), (3, 52, -1)])
    want = expected(marks)
    assert got.keys() == want.keys()
    for course, row in got.items():
        own = [m for _, c, m in marks if c == course]
        assert row.marks == len(own) and row.mean_mark == pytest.approx(np.mean(own))
        assert row.expected_mark == pytest.approx(want[course], abs=1e-6)


def test_equal_marks_and_no_marks(spark, tmp_path):
    assert {r.expected_mark for r in run(spark, tmp_path / "same", [(1, 1, 60), (2, 1, 60), (2, 2, 60)]).values()} == {60.0}
    assert run(spark, tmp_path / "none", [(1, 1, None)]) == {}


def test_marks_are_dealt_out_once(spark, tmp_path, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().toString())
        return written(df, label)

    monkeypatch.setattr(difficulty, "written", noted)
    rng = np.random.default_rng(5)
    marks = [(s, int(c), int(rng.integers(0, 101))) for s in range(40) for c in rng.choice(12, 4, replace=False)]
    got = run(spark, tmp_path, marks)
    assert {c: row.expected_mark for c, row in got.items()} == pytest.approx(expected(marks), abs=1e-6)
    assert len(plans) > 4 and sum("partitioning(student" in plan for plan in plans) == 1
