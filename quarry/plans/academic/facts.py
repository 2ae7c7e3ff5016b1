"""What analysts ask of all enrolments at once: facts, progress towards degrees, timetable clashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir
from quarry.sources.tables import distinct_enrolments, read_dimension, read_table, read_typed, write_table


def degree_progress(spark: SparkSession, base: str, pass_mark: int = 50) -> DataFrame:
    """Units earned by every student beside the units that each of their programs requires.

    A subject counts once, whenever and in whatever program it was passed. ``completed`` is
    NULL for a program that states no units.
    """
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "uoc")
    offered = read_table(spark, base, "courses").select(F.col("id").alias("course"), "subject").join(subjects, "subject")
    marks = read_table(spark, base, "course_enrolments").where(F.col("mark") >= pass_mark).select("student", "course")
    earned = (marks.join(offered, "course").groupBy("student", "subject").agg(F.max("uoc").alias("uoc"))
              .groupBy("student").agg(F.sum("uoc").alias("earned")))
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), F.col("uoc").alias("required"))
    enrolled = read_table(spark, base, "program_enrolments").select("student", "program").distinct().join(programs, "program")
    total = F.coalesce("earned", F.lit(0)).cast("long")
    return enrolled.join(earned, "student", "left").select(
        "student", "program", total.alias("earned"), "required", (total >= F.col("required")).alias("completed"))


def programs_by_start(spark: SparkSession, base: str) -> DataFrame:
    """Per student, the program enrolments as an array of (starting, id, program).

    Of those that start on one day only the one with the largest id is kept, so an array is
    never longer than the list of semesters.
    """
    starts = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "starting")
    terms = read_table(spark, base, "program_enrolments").select("student", "semester", "id", "program").join(starts, "semester")
    latest = terms.groupBy("student", "starting").agg(F.max(F.struct("starting", "id", "program")).alias("term"))
    return latest.groupBy("student").agg(F.collect_list("term").alias("terms"))


def build_enrolment_facts(spark: SparkSession, base: str) -> DataFrame:
    """Every course enrolment with its semester, subject, student type and the program in force.

    That program is the student's latest one that started no later than the course's semester.
    What an enrolment names but the tables lack is NULL.
    """
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester_id"), "year", "term", "starting")
    subjects = read_dimension(spark, base, "subjects").select(
        F.col("id").alias("subject_id"), "code", "uoc", F.col("offeredby").alias("unit"))
    courses = (
        read_table(spark, base, "courses").select(F.col("id").alias("course"), "semester", "subject")
        .join(semesters, F.col("semester") == F.col("semester_id"), "left")
        .join(subjects, F.col("subject") == F.col("subject_id"), "left"))
    people = read_table(spark, base, "people").select(F.col("id").alias("student"), "stype")
    started = F.filter("terms", lambda t: t["starting"] <= F.col("starting"))
    facts = (
        distinct_enrolments(spark, base, "mark", "grade").join(courses, "course", "left")
        .join(people, "student", "left").join(programs_by_start(spark, base), "student", "left")
        .withColumn("in_force", F.array_max(started)))
    return facts.select("student", "course", "mark", "grade", "semester", "year", "term", "subject", "code", "uoc", "unit", "stype",
                        F.col("in_force.id").alias("program_enrolment"), F.col("in_force.program").alias("program"))


def enrolment_facts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table, replacing an earlier one, and scan it back."""
    facts = build_enrolment_facts(spark, base)
    path = f"{out_dir or new_work_dir(spark, 'facts')}/enrolment_facts"
    write_table(facts, path, "overwrite")
    return read_typed(spark, path, facts.schema)


def timetable_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of courses with classes in the same hours of a week, and how many students take both.

    Courses meet through their students, so only pairs that someone takes are compared. A class
    takes up every whole hour from its start until before its end.
    """
    classes = F.filter("classes", lambda c: (c["endtime"] > c["starttime"]) & c["dayofwk"].isNotNull())
    hours = F.transform(classes, lambda c: F.transform(
        F.sequence(c["starttime"], c["endtime"] - 1), lambda hour: F.struct(c["dayofwk"].alias("day"), hour.alias("hour"))))
    courses = read_table(spark, base, "courses").select(
        F.col("id").alias("course"), "semester", F.array_distinct(F.flatten(hours)).alias("hours")).where(F.size("hours") > 0)
    enrolled = read_table(spark, base, "course_enrolments").select("student", "course")
    taken = enrolled.join(courses.select("course", "semester"), "course").distinct()
    a, b = (taken.select("student", "semester", F.col("course").alias(f"course_{side}")) for side in "ab")
    pairs = (a.join(b, ["student", "semester"]).where("course_a < course_b")
             .groupBy("course_a", "course_b", "semester").agg(F.count(F.lit(1)).alias("students")))
    for side in "ab":
        pairs = pairs.join(courses.select(F.col("course").alias(f"course_{side}"), F.col("hours").alias(f"hours_{side}")), f"course_{side}")
    shared = F.size(F.array_intersect("hours_a", "hours_b")).cast("long")
    return pairs.select("course_a", "course_b", "semester", shared.alias("hours"), "students").where("hours > 0")
