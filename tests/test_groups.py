"""Completed subject groups on rows made up here."""

from quarry.plans.academic.groups import load_object_groups, subject_group_completion
from quarry.sources.schemas import COURSE_ENROLMENTS, COURSES, OBJECT_GROUPS


def test_groups_have_their_own_required_subjects(spark, tmp_path):
    groups = [
        (1, "all", "subject", "and", "enumerated", None, None, [10, 11, 10, None]), (2, "any", "subject", "or", "enumerated", 1, None, [10, 11]),
        (3, "nobody", "subject", "and", "enumerated", None, None, [10, 99]), (4, None, "subject", None, "enumerated", None, None, [10]),
        (5, "empty", "subject", "and", "enumerated", None, None, [None]), (6, "stream", "stream", "or", "enumerated", None, None, [10]),
        (7, "pattern", "subject", "or", "pattern", None, "1#", []), (8, "or nobody", "subject", "or", "enumerated", None, None, [98, 99]),
    ]
    stored = [f for f in OBJECT_GROUPS.fields if f.name != "negated"]
    spark.createDataFrame(groups, type(OBJECT_GROUPS)(stored)).write.parquet(f"{tmp_path}/object_groups.parquet")
    courses = [(100, 10, 1, None, [], []), (101, 11, 1, None, [], []), (102, 10, 2, None, [], [])]
    spark.createDataFrame(courses, COURSES).write.parquet(f"{tmp_path}/courses.parquet")
    marks = [(1, 100, 50), (1, 101, 90), (1, 101, 90), (2, 100, 70), (2, 102, 80), (2, 101, 49), (3, 101, None), (4, 999, 99)]
    rows = [(s, c, m, None, None, None) for s, c, m in marks]
    spark.createDataFrame(rows, COURSE_ENROLMENTS).write.parquet(f"{tmp_path}/course_enrolments.parquet")
    got = sorted(tuple(r) for r in subject_group_completion(spark, str(tmp_path)).collect())
    assert got == [(1, "all", "and", False, 2, 1), (2, "any", "or", False, 2, 2), (3, "nobody", "and", False, 2, 0),
                   (4, None, None, False, 1, None), (8, "or nobody", "or", False, 2, 0)]
    for _ in range(2):  # a rerun replaces the table
        loaded = load_object_groups(spark, str(tmp_path), f"{tmp_path}/loaded")
    assert loaded.schema == OBJECT_GROUPS and loaded.where("negated = false").count() == len(groups)
