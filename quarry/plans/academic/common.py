"""Shared building blocks for the enrolment jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import distinct_enrolments, read_dimension, read_table, spread


def semester_ids(spark: SparkSession, base: str, year: int, term: str) -> DataFrame:
    """Ids of the semesters with this year and term (a small, fixed catalogue)."""
    sem = read_dimension(spark, base, "semesters")
    return sem.filter((F.col("year") == year) & (F.col("term") == term)).select(F.col("id").alias("semester"))


def course_terms(spark: SparkSession, base: str) -> DataFrame:
    """course -> (subject, semester) for every course row."""
    return read_table(spark, base, "courses").select(
        F.col("id").alias("course"), "subject", "semester")


def enrolments_in_courses(spark: SparkSession, base: str, *columns: str,
                          semesters: DataFrame | None = None) -> DataFrame:
    """De-duplicated enrolments joined to their course's subject and semester.

    With ``semesters`` only enrolments in their courses count; the others go before the
    de-duplication shuffles anything.

    Enrolments naming no course drop out. courses grows with the data, so the join is
    left to the planner (sort-merge, or broadcast when runtime statistics allow it).
    """
    courses = course_terms(spark, base)
    if semesters is not None:
        courses = courses.join(semesters, "semester", "left_semi")
    enr = distinct_enrolments(spark, base, *columns, courses=None if semesters is None else courses)
    return enr.join(courses, "course")


def enrolments_by_student(spark: SparkSession, base: str, courses: DataFrame, *columns: str) -> DataFrame:
    """Enrolments joined to ``courses`` (column ``course`` and others), each student's rows in one task.

    Repeats are kept. Only the courses are held in memory for the join, so neither a large
    table nor a course with a large share of it needs more; grouping by student, with or
    without more columns, shuffles nothing again.
    """
    enrolments = read_table(spark, base, "course_enrolments")
    joined = enrolments.select("student", "course", *columns).join(courses.hint("shuffle_hash"), "course")
    return spread(joined, enrolments.count(), "student")


def term_marks(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated marks (mark >= 0) in existing courses with their semester, by student."""
    terms = course_terms(spark, base).select("course", "semester")
    rows = enrolments_by_student(spark, base, terms, "mark")
    return rows.dropDuplicates(["student", "course"]).filter(F.col("mark") >= 0)


def mark_counts(enrolments: DataFrame, pass_mark: int = 50) -> DataFrame:
    """Per course: enrolled, marked and passed, over rows distinct in (student, course)."""
    return enrolments.groupBy("course").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count_if(F.col("mark") >= 0).alias("marked"),
        F.count_if(F.col("mark") >= pass_mark).alias("passed"))


def existing_course_counts(spark: SparkSession, base: str, pass_mark: int = 50) -> DataFrame:
    """``mark_counts`` of every existing course with enrolments.

    Enrolments are counted before the join with courses, so a course that holds a large
    share of them meets it as one row.
    """
    counts = mark_counts(distinct_enrolments(spark, base, "mark"), pass_mark)
    return counts.join(course_terms(spark, base).select("course"), "course", "left_semi")


def students_with_type(spark: SparkSession, base: str) -> DataFrame:
    """student id -> stype for people rows."""
    return read_table(spark, base, "people").select(F.col("id").alias("student"), "stype")


def is_intl(stype: Column) -> Column:
    return F.coalesce(stype == F.lit("intl"), F.lit(False))


def standing_rule(all_marks: Column, passes: Column) -> Column:
    """Standing from counts of marked and passed courses.

    2 for a single course not passed, 3 for several courses none passed, 1 when the
    integer pass percentage is above 50, else 2.
    """
    from quarry.functions.numeric import integer_percent
    return (F.when((all_marks == 1) & (passes == 0), F.lit(2))
            .when((all_marks > 1) & (passes == 0), F.lit(3))
            .when(integer_percent(passes, all_marks) > 50, F.lit(1))
            .otherwise(F.lit(2)))


# Labels of the three standing levels.
STANDING_LABELS = [(1, "Good"), (2, "Referral"), (3, "Probation")]


def standing_labels(spark: SparkSession) -> DataFrame:
    return F.broadcast(spark.createDataFrame(STANDING_LABELS, "standing int, academic_standing string"))
