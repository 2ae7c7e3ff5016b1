"""Per-course, per-student and per-semester views of the enrolment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.labels import utc_midnight_after
from quarry.functions.numeric import integer_percent, rounded_ratio
from quarry.plans.academic.common import (
    course_terms, enrolments_by_student, enrolments_in_courses, existing_course_counts, is_intl, standing_rule,
    students_with_type, term_marks,
)
from quarry.plans.academic.reports import codes_offered_every_term, main_term_courses, program_student_counts
from quarry.sources.tables import read_dimension, read_table


def course_pass_rates(spark: SparkSession, base: str, pass_mark: int = 50) -> DataFrame:
    """Per existing course: distinct students, marked and passed rows, and the pass rate."""
    return existing_course_counts(spark, base, pass_mark).withColumn("pass_rate", rounded_ratio("passed", "marked"))


def student_term_averages(spark: SparkSession, base: str, pass_mark: int = 50) -> DataFrame:
    """Per student and semester: marks, average mark rounded half up, and passes."""
    return (term_marks(spark, base).groupBy("student", "semester")
            .agg(F.count(F.lit(1)).alias("marks"), F.sum("mark").alias("_total"),
                 F.count_if(F.col("mark") >= pass_mark).alias("passed"))
            .select("student", "semester", "marks", rounded_ratio("_total", "marks", 2, 5).alias("avg_mark"), "passed"))


def subject_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """How often each grade was awarded per subject code, with its share of the code's rows."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    counts = (enrolments_in_courses(spark, base, "grade").join(subjects, "subject")
              .groupBy("code", "grade").agg(F.count(F.lit(1)).alias("awarded")))
    # One row per (code, grade): the per-code window runs over a handful of rows.
    total = F.sum("awarded").over(Window.partitionBy("code"))
    return counts.withColumn("share", F.col("awarded") / total)


def program_intl_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per program: distinct students, distinct international students and their integer percent."""
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), "code", "name")
    return (program_student_counts(spark, base).join(programs, "program")
            .select("program", "code", "name", "students", "intl",
                    integer_percent("intl", "students").cast("int").alias("intl_pct")))


def program_enrolments_by_unit_year(spark: SparkSession, base: str) -> DataFrame:
    """(unit, year, student, stype) for every program enrolment with its semester's year."""
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "year")
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), F.col("offeredby").alias("unit"))
    pe = read_table(spark, base, "program_enrolments").select("student", "semester", "program")
    return (pe.join(semesters, "semester").join(programs, "program")
            .select("unit", "year", "student").distinct()
            .join(students_with_type(spark, base), "student", "left"))


def unit_intl_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Per offering unit and year: distinct international students and distinct students."""
    rows = program_enrolments_by_unit_year(spark, base)
    return rows.groupBy("unit", "year").agg(
        F.count_if(is_intl(F.col("stype"))).alias("intl"), F.count(F.lit(1)).alias("students"))


def course_staff_roster(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct (course, staff, role) in the courses' staff lists."""
    courses = read_table(spark, base, "courses").select(F.col("id").alias("course"), "subject", "semester", "staff")
    return (courses.select("course", "subject", "semester", F.explode("staff").alias("s"))
            .select("course", F.col("s.staff").alias("staff"), F.col("s.role").alias("role"), "subject", "semester")
            .dropDuplicates(["course", "staff", "role"]))


def staff_teaching_load(spark: SparkSession, base: str) -> DataFrame:
    """Per staff member with a person row: distinct courses, subjects and semesters taught."""
    pairs = (read_table(spark, base, "courses").select(F.col("id").alias("course"), "subject", "semester",
                                                        F.explode("staff.staff").alias("staff"))
             .dropDuplicates(["course", "staff"]))
    load = pairs.groupBy("staff").agg(
        F.count(F.lit(1)).alias("courses"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("semester").alias("semesters"))
    people = read_table(spark, base, "people").select(F.col("id").alias("staff"), "name")
    return load.join(people, "staff").select("staff", "name", "courses", "subjects", "semesters")


def class_timetable(spark: SparkSession, base: str) -> DataFrame:
    """One row per timetabled class element, with its course's semester and subject."""
    courses = read_table(spark, base, "courses").select(F.col("id").alias("course"), "subject", "semester", "classes")
    return courses.select("course", "semester", "subject", F.explode("classes").alias("c")).select(
        "course", F.col("c.class_id").alias("class_id"), "semester", "subject",
        *[F.col(f"c.{f}").alias(f) for f in ("room_id", "room_uid", "room_longname", "room_type",
                                               "ctype", "dayofwk", "starttime", "endtime")])


def room_weekly_hours(spark: SparkSession, base: str) -> DataFrame:
    """Per room and semester: number of weekly classes and timetabled hours."""
    classes = (class_timetable(spark, base)
               .filter(F.col("room_id").isNotNull() & F.col("starttime").isNotNull() & F.col("endtime").isNotNull()))
    return classes.groupBy("room_id", "semester").agg(
        F.min("room_uid").alias("room_uid"), F.min("room_type").alias("room_type"),
        F.count(F.lit(1)).alias("classes"),
        F.sum(F.col("endtime") - F.col("starttime")).cast("long").alias("hours"))


def semester_headcounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students per semester and student type, from course and program enrolments."""
    from_courses = (read_table(spark, base, "course_enrolments").select("student", "course")
                    .join(course_terms(spark, base), "course").select("student", "semester"))
    from_programs = read_table(spark, base, "program_enrolments").select("student", "semester")
    enrolled = from_courses.unionByName(from_programs).distinct()
    return (enrolled.join(students_with_type(spark, base), "student", "left")
            .groupBy("semester", "stype").agg(F.count(F.lit(1)).alias("students")))


def subject_offering_coverage(spark: SparkSession, base: str, prefix: str = "", first_year: int = 2003,
                              last_year: int = 2012) -> DataFrame:
    """Codes offered in every main term of a year range (relational division), with offerings."""
    codes = codes_offered_every_term(spark, base, prefix, first_year, last_year)
    offered = main_term_courses(spark, base).select("code", "year", "term").distinct()
    return (codes.join(offered.withColumn("offering", F.lit(1)), "code", "left")
            .groupBy("code").agg(F.count("offering").alias("offerings")))


def student_transcripts(spark: SparkSession, base: str) -> DataFrame:
    """Each student's courses as a JSON list ordered by semester start, subject code, course id.

    The list is gathered per student, a group bounded by one student's study record.
    """
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    semesters = read_dimension(spark, base, "semesters").select(
        F.col("id").alias("semester"), F.col("name").alias("semester_name"), "starting")
    rows = (enrolments_in_courses(spark, base, "mark", "grade")
            .join(subjects, "subject", "left").join(semesters, "semester", "left"))
    entry = F.struct(F.col("starting").alias("_start"), F.col("code").alias("_code"), F.col("course").alias("_course"),
                     F.col("semester_name"), F.col("code"), F.col("mark"), F.col("grade"))
    gathered = rows.groupBy("student").agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
    entries = F.transform("_rows", lambda r: F.struct(r["semester_name"].alias("semester"), r["code"].alias("code"),
                                                       r["mark"].alias("mark"), r["grade"].alias("grade")))
    return gathered.select("student", F.size("_rows").cast("long").alias("courses"),
                           F.to_json(entries, {"ignoreNullFields": "false"}).alias("entries"))


def late_mark_entries(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Per semester: enrolments in existing courses, those entered over ``days`` after the
    semester ended, and the latest such entry."""
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "ending")
    rows = enrolments_in_courses(spark, base, "recorded_at").join(semesters, "semester", "left")
    deadline = utc_midnight_after("ending", days)
    late = F.coalesce(F.col("recorded_at") > deadline, F.lit(False))
    return rows.groupBy("semester").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late"),
        F.max(F.when(late, F.col("recorded_at"))).alias("latest"))


def student_standing_all_terms(spark: SparkSession, base: str, pass_mark: int = 50) -> DataFrame:
    """Standing of every student in every semester by the pass-count rule."""
    counts = term_marks(spark, base).groupBy("student", "semester").agg(
        F.count(F.lit(1)).alias("all_marks"), F.count_if(F.col("mark") >= pass_mark).alias("passes"))
    return counts.withColumn("standing", standing_rule(F.col("all_marks"), F.col("passes")))


def stream_headcounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students per semester and exact stream name, split local and international."""
    pe = read_table(spark, base, "program_enrolments").select("student", "semester", F.explode("streams.name").alias("stream"))
    placed = pe.distinct().join(students_with_type(spark, base), "student", "left")
    return placed.groupBy("semester", "stream").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.coalesce(F.col("stype") == "local", F.lit(False))).alias("local"),
        F.count_if(is_intl(F.col("stype"))).alias("intl"))


def duplicate_student_names(spark: SparkSession, base: str) -> DataFrame:
    """Exact names held by two or more students."""
    return (read_table(spark, base, "people").filter(F.col("stype").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("students")).filter(F.col("students") >= 2))


def subject_pair_co_enrolment(spark: SparkSession, base: str, min_together: int = 20) -> DataFrame:
    """Pairs of subject codes taken together by a student in one semester, with support.

    Codes below the support threshold on their own cannot be in a frequent pair, so they
    are removed first; pairs are then formed inside each (student, semester) basket. A
    basket holds distinct codes only, so its pairs are bounded by the square of the fixed
    subject catalogue whatever the data volume, and in practice by one student's course
    load in a term.
    """
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    baskets = (read_table(spark, base, "course_enrolments").select("student", "course")
               .join(course_terms(spark, base), "course").join(subjects, "subject")
               .select("student", "semester", "code").distinct())
    frequent = (baskets.groupBy("code").agg(F.count(F.lit(1)).alias("_support"))
                .filter(F.col("_support") >= min_together).select("code"))
    kept = baskets.join(frequent, "code", "left_semi")
    a = kept.select("student", "semester", F.col("code").alias("code_a"))
    b = kept.select("student", "semester", F.col("code").alias("code_b"))
    return (a.join(b, ["student", "semester"]).filter(F.col("code_a") < F.col("code_b"))
            .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("together"))
            .filter(F.col("together") >= min_together))


def program_stream_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per program and semester, the share of enrolments in each exact stream name.

    Every enrolment also counts once under no stream, which gives the total without a
    second pass over the enrolments.
    """
    names = F.array_distinct(F.filter(F.coalesce("streams.name", F.array().cast("array<string>")), F.isnotnull))
    counts = (read_table(spark, base, "program_enrolments")
              .select("program", "semester", F.explode(F.array_append(names, F.lit(None).cast("string"))).alias("stream"))
              .groupBy("program", "semester", "stream").agg(F.count(F.lit(1)).alias("enrolments")))
    total = F.max(F.when(F.col("stream").isNull(), F.col("enrolments"))).over(Window.partitionBy("program", "semester"))
    return (counts.withColumn("total", total).filter(F.col("stream").isNotNull())
            .withColumn("share", F.col("enrolments") / F.col("total")))


def room_double_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Hours of the week in which a room holds two or more classes of one semester.

    A class takes every whole hour from its start up to, not including, its end.
    """
    hours = (class_timetable(spark, base)
             .filter(F.col("room_id").isNotNull() & F.col("dayofwk").isNotNull() & (F.col("starttime") < F.col("endtime")))
             .select("room_id", "semester", "dayofwk", "course",
                     F.explode(F.sequence("starttime", F.col("endtime") - 1)).alias("hour")))
    return (hours.groupBy("room_id", "semester", "dayofwk", "hour")
            .agg(F.count(F.lit(1)).alias("classes"), F.count_distinct("course").alias("courses"))
            .filter(F.col("classes") > 1))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the students who started in a year, how many were enrolled in courses each later year."""
    years = read_dimension(spark, base, "semesters").filter(F.col("year").isNotNull()).select(
        F.col("id").alias("semester"), "year")
    taught = course_terms(spark, base).join(years, "semester").select("course", "year")
    active = (enrolments_by_student(spark, base, taught).filter(F.col("student").isNotNull())
              .select("student", "year").distinct())
    cohort = F.min("year").over(Window.partitionBy("student"))
    counts = (active.withColumn("cohort", cohort).groupBy("cohort", (F.col("year") - F.col("cohort")).alias("years_after"))
              .agg(F.count(F.lit(1)).alias("students")))
    size = F.max(F.when(F.col("years_after") == 0, F.col("students"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("students") / F.col("cohort_size"))


def program_wam_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """Each program enrolment's stored average mark beside one recomputed from course results.

    The average weighs marks by units of credit, over all results of the student up to the
    enrolment's semester. Results and enrolments run through one window per student, a
    group bounded by one study record, so no result is joined to every later enrolment.
    """
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "starting")
    subjects = read_dimension(spark, base, "subjects").filter("uoc > 0").select(F.col("id").alias("subject"), "uoc")
    results = (enrolments_in_courses(spark, base, "mark").filter((F.col("mark") >= 0) & F.col("student").isNotNull())
               .join(subjects, "subject").join(semesters, "semester").filter(F.col("starting").isNotNull())
               .select("student", "starting", F.col("uoc").cast("long").alias("_uoc"),
                       (F.col("mark") * F.col("uoc")).cast("long").alias("_points")))
    enrolled = (read_table(spark, base, "program_enrolments").join(semesters, "semester", "left")
                .select("id", "student", "semester", F.col("wam").alias("stored_wam"), "starting", F.lit(True).alias("_kept")))
    so_far = Window.partitionBy("student").orderBy("starting").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (enrolled.unionByName(results, allowMissingColumns=True)
            .select("id", "student", "semester", "stored_wam", "_kept", F.count("_uoc").over(so_far).alias("results"),
                    (F.sum("_points").over(so_far) / F.sum("_uoc").over(so_far)).alias("wam"))
            .filter("_kept").drop("_kept"))
