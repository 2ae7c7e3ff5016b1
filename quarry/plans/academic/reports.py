"""The twelve academic reports, each a parameterised DataFrame plan.

Thresholds, codes and names that identify a cohort are parameters with the usual
defaults. Fixed catalogue tables (semesters, orgunits, programs, subjects) are
broadcast; tables that grow with the enrolment history are joined by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import concat_label, starts_with_text, two_digit_year
from quarry.functions.numeric import integer_percent, rounded_ratio
from quarry.operators.ranking import global_argmax_ties, group_argmax_ties, top_k_with_ties
from quarry.operators.relational import relational_division, scalar_value
from quarry.plans.academic.common import (
    course_terms, enrolments_in_courses, is_intl, semester_ids, standing_labels,
    standing_rule, students_with_type,
)
from quarry.sources.tables import distinct_enrolments, read_dimension, read_table


def rooms_used_by_subject(spark: SparkSession, base: str, code: str = "COMP9311", year: int = 2013,
                          term: str = "S1", room_type: str = "Laboratory") -> DataFrame:
    """Distinct rooms of one type timetabled for one subject code's courses in one semester."""
    subjects = read_dimension(spark, base, "subjects").filter(F.col("code") == code).select(F.col("id").alias("subject"))
    courses = (read_table(spark, base, "courses").select("subject", "semester", "classes")
               .join(subjects, "subject", "left_semi")
               .join(semester_ids(spark, base, year, term), "semester", "left_semi"))
    classes = courses.select(F.explode("classes").alias("c")).filter(F.col("c.room_type") == room_type)
    return classes.select(F.col("c.room_uid").alias("uid"), F.col("c.room_longname").alias("longname")).distinct()


def staff_who_taught_student(spark: SparkSession, base: str, name: str = "Nejo Lotam") -> DataFrame:
    """Every staff member on any course taken by the one student with this exact name.

    No such student gives no rows; two students with the name fail the query (the
    student id is a scalar subquery, which rejects more than one row).
    """
    people = read_table(spark, base, "people")
    student = people.filter((F.col("name") == name) & F.col("stype").isNotNull()).select("id")
    enrolled = (read_table(spark, base, "course_enrolments").select("student", "course")
                .filter(F.col("student") == scalar_value(student)))
    staff = (read_table(spark, base, "courses").select(F.col("id").alias("course"), "staff")
             .join(enrolled, "course", "left_semi")
             .select(F.explode("staff.staff").alias("id")).distinct())
    return people.join(staff, "id", "left_semi").select(F.col("uid"), "name")


def students_co_enrolled(spark: SparkSession, base: str, first_code: str = "COMP9311",
                         second_code: str = "COMP9021", stype: str = "intl") -> DataFrame:
    """Students of one type who took both subject codes in the same semester."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    wanted = subjects.filter(F.col("code").isin(first_code, second_code))
    courses = course_terms(spark, base).join(wanted, "subject")
    taken = read_table(spark, base, "course_enrolments").select("student", "course").join(courses, "course")
    first = taken.filter(F.col("code") == first_code).select("student", "semester")
    second = taken.filter(F.col("code") == second_code).select("student", "semester")
    both = first.join(second, ["student", "semester"], "left_semi").select(F.col("student").alias("id"))
    people = read_table(spark, base, "people").filter(F.col("stype") == stype)
    return people.join(both, "id", "left_semi").select("uid", "name").distinct()


def program_student_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per program id: distinct students enrolled and distinct international ones."""
    pairs = read_table(spark, base, "program_enrolments").select("program", "student").distinct()
    typed = pairs.join(students_with_type(spark, base), "student", "left")
    return typed.groupBy("program").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(is_intl(F.col("stype"))).alias("intl"))


def programs_by_intl_share(spark: SparkSession, base: str, low: int = 30, high: int = 70) -> DataFrame:
    """Programs whose all-time share of international students lies in [low, high] percent.

    The share is an integer percentage (70.9% passes, 29.9% fails) and at least one
    international student is required.
    """
    counts = program_student_counts(spark, base)
    pct = integer_percent("intl", "students")
    kept = counts.filter((F.col("intl") >= 1) & (pct >= low) & (pct <= high))
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), "code", "name")
    return kept.join(programs, "program").select("code", "name").distinct()


def courses_highest_min_mark(spark: SparkSession, base: str, min_marks: int = 20) -> DataFrame:
    """Among courses with more than ``min_marks`` marks, those with the highest lowest mark."""
    marks = (distinct_enrolments(spark, base, "mark").filter(F.col("mark").isNotNull())
             .groupBy("course").agg(F.count(F.lit(1)).alias("n"), F.min("mark").alias("low")))
    best = global_argmax_ties(marks.filter(F.col("n") > min_marks), "low")
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code", "name")
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), F.col("name").alias("semester_name"))
    return (best.join(course_terms(spark, base), "course").join(subjects, "subject").join(semesters, "semester")
            .select("code", "name", F.col("semester_name").alias("semester")))


def enrolment_headcounts(spark: SparkSession, base: str, year: int = 2010, term: str = "S1",
                         stream: str = "Chemistry", unit: str = "Faculty of Engineering",
                         program_code: str = "3978") -> DataFrame:
    """Three distinct-student counts for one semester, always as one row.

    num1: local students with an enrolment listing the named stream; num2: international
    students in programs offered by the unit with that long name; num3: any students in
    the program with that code.
    """
    pe = (read_table(spark, base, "program_enrolments").select("student", "semester", "program", "streams")
          .join(semester_ids(spark, base, year, term), "semester", "left_semi"))
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), "code", "offeredby")
    units = read_dimension(spark, base, "orgunits").select(F.col("id").alias("offeredby"), F.col("longname").alias("unit"))
    rows = (pe.join(students_with_type(spark, base), "student", "left")
            .join(programs, "program", "left").join(units, "offeredby", "left"))
    in_stream = F.exists("streams", lambda s: s["name"] == stream)
    return rows.agg(
        F.count_distinct(F.when((F.col("stype") == "local") & in_stream, F.col("student"))).alias("num1"),
        F.count_distinct(F.when((F.col("stype") == "intl") & (F.col("unit") == unit), F.col("student"))).alias("num2"),
        F.count_distinct(F.when(F.col("code") == program_code, F.col("student"))).alias("num3"),
    )


def teaching_subject_counts(spark: SparkSession, base: str) -> DataFrame:
    """staff id -> distinct subjects taught, over courses whose subject exists."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"))
    taught = (read_table(spark, base, "courses").select("subject", "staff")
              .join(subjects, "subject", "left_semi")
              .select("subject", F.explode("staff.staff").alias("staff")))
    return taught.groupBy("staff").agg(F.count_distinct("subject").alias("num_subjects"))


def deans_with_teaching(spark: SparkSession, base: str, role: str = "Dean", unit_type: str = "Faculty") -> DataFrame:
    """Primary deans of faculties who taught, with deanship start and distinct subjects taught.

    Ended affiliations count. One row per distinct (staff, starting, unit long name).
    """
    units = (read_dimension(spark, base, "orgunits").filter(F.col("utype") == unit_type)
             .select(F.col("id").alias("orgunit"), F.col("longname").alias("school")))
    deans = (read_table(spark, base, "affiliations")
             .filter((F.col("isprimary") == F.lit(True)) & (F.col("role") == role))
             .join(units, "orgunit").select("staff", "starting", "school").distinct())
    people = read_table(spark, base, "people").select(F.col("id").alias("staff"), "name", "email")
    return (deans.join(teaching_subject_counts(spark, base), "staff").join(people, "staff")
            .select("name", "school", "email", "starting", "num_subjects"))


def course_headcounts(spark: SparkSession, base: str) -> DataFrame:
    """course -> distinct students enrolled (with or without a person row)."""
    return (read_table(spark, base, "course_enrolments").select("course", "student").distinct()
            .groupBy("course").agg(F.count(F.lit(1)).alias("students")))


def popular_subjects(spark: SparkSession, base: str, min_students: int = 20, min_courses: int = 20) -> DataFrame:
    """Subjects with at least ``min_courses`` courses of at least ``min_students`` students each."""
    big = course_headcounts(spark, base).filter(F.col("students") >= min_students)
    per_subject = (course_terms(spark, base).join(big, "course")
                   .groupBy("subject").agg(F.count(F.lit(1)).alias("big_courses"))
                   .filter(F.col("big_courses") >= min_courses))
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code", "name")
    return per_subject.join(subjects, "subject").select(concat_label(F.col("code"), " ", F.col("name")).alias("subject"))


def intl_students_by_unit_year(spark: SparkSession, base: str) -> DataFrame:
    """(unit, year, student) for international students enrolled in a unit's program that year."""
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "year")
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), F.col("offeredby").alias("unit"))
    intl = students_with_type(spark, base).filter(F.col("stype") == "intl").select("student")
    pe = read_table(spark, base, "program_enrolments").select("student", "semester", "program")
    return (pe.join(semesters, "semester").join(programs, "program")
            .join(intl, "student", "left_semi")
            .select("unit", "year", "student").distinct())


def unit_peak_intl_year(spark: SparkSession, base: str) -> DataFrame:
    """Per organisational unit, the years its programs had the most international students."""
    counts = (intl_students_by_unit_year(spark, base).filter(F.col("unit").isNotNull())
              .groupBy("unit", "year").agg(F.count(F.lit(1)).alias("num")))
    peaks = group_argmax_ties(counts, ["unit"], "num")
    units = read_dimension(spark, base, "orgunits").select(F.col("id").alias("unit"), F.col("longname").alias("unit_name"))
    return peaks.join(units, "unit").select("year", "num", F.col("unit_name").alias("unit"))


def top_students_by_average(spark: SparkSession, base: str, year: int = 2011, term: str = "S1",
                            min_marks: int = 3, k: int = 10) -> DataFrame:
    """Students with at least ``min_marks`` marks in a semester whose rounded average is top-k, ties kept."""
    rows = enrolments_in_courses(
        spark, base, "mark", semesters=semester_ids(spark, base, year, term)).filter(F.col("mark") >= 0)
    averages = (rows.groupBy("student").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("total"))
                .filter(F.col("n") >= min_marks)
                .select("student", rounded_ratio("total", "n", 2, 5).alias("avg_mark")))
    best = top_k_with_ties(averages, "avg_mark", k)
    people = read_table(spark, base, "people").select(F.col("id").alias("student"), "uid", "name")
    return best.join(people, "student").select("uid", "name", "avg_mark")


def academic_standing(spark: SparkSession, base: str, year: int = 2011, term: str = "S1",
                      prefix: str = "313", pass_mark: int = 50) -> DataFrame:
    """Standing of a cohort (uid prefix) in one semester from how many courses they passed."""
    rows = enrolments_in_courses(
        spark, base, "mark", semesters=semester_ids(spark, base, year, term)).filter(F.col("mark") >= 0)
    cohort = (read_table(spark, base, "people").filter(starts_with_text("uid", prefix))
              .select(F.col("id").alias("student"), "uid", "name"))
    counts = (rows.join(cohort.select("student"), "student", "left_semi")
              .groupBy("student").agg(F.count(F.lit(1)).alias("all_marks"),
                                      F.count_if(F.col("mark") >= pass_mark).alias("passes")))
    ranked = counts.select("student", standing_rule(F.col("all_marks"), F.col("passes")).alias("standing"))
    return (ranked.join(cohort, "student").join(standing_labels(spark), "standing")
            .select("uid", "name", "academic_standing"))


def main_term_courses(spark: SparkSession, base: str, terms=("S1", "S2")) -> DataFrame:
    """Courses in main-term semesters with their subject code and name, year and term."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code", "name")
    semesters = (read_dimension(spark, base, "semesters").filter(F.col("term").isin(*terms))
                 .select(F.col("id").alias("semester"), "year", "term"))
    return course_terms(spark, base).join(semesters, "semester").join(subjects, "subject")


def codes_offered_every_term(spark: SparkSession, base: str, prefix: str, first_year: int,
                             last_year: int, terms=("S1", "S2")) -> DataFrame:
    """Subject codes with the prefix whose courses cover every listed term of the year range."""
    required = (read_dimension(spark, base, "semesters")
                .filter(F.col("year").between(first_year, last_year) & F.col("term").isin(*terms))
                .select("year", "term").distinct())
    # Codes with courses only in other terms are candidates too: an empty requirement admits them.
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "year", "term")
    offered = (course_terms(spark, base).join(subjects.filter(F.col("code").startswith(prefix)), "subject")
               .join(semesters, "semester", "left"))
    return relational_division(offered, required, ["code"], ["year", "term"])


def subject_pass_rates(spark: SparkSession, base: str, prefix: str = "COMP90", first_year: int = 2003,
                       last_year: int = 2012, pass_mark: int = 50) -> DataFrame:
    """Per qualifying code, subject name and two-digit year: best S1 and S2 course pass rates."""
    codes = codes_offered_every_term(spark, base, prefix, first_year, last_year)
    courses = main_term_courses(spark, base).join(codes, "code", "left_semi")
    wanted = courses.select("course").distinct()
    marks = (distinct_enrolments(spark, base, "mark", courses=wanted).filter(F.col("mark") >= 0)
             .groupBy("course").agg(F.count(F.lit(1)).alias("n"),
                                     F.count_if(F.col("mark") >= pass_mark).alias("p")))
    rates = (courses.join(marks, "course")
             .select("code", "name", two_digit_year("year").alias("year"), "term",
                     rounded_ratio("p", "n").alias("rate")))
    return rates.groupBy("code", "name", "year").agg(
        F.max(F.when(F.col("term") == "S1", F.col("rate"))).alias("s1_ps_rate"),
        F.max(F.when(F.col("term") == "S2", F.col("rate"))).alias("s2_ps_rate"))
