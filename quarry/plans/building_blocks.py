"""Each reusable operator applied to the extract tables, as a small job of its own.

These jobs show and exercise one operator at a time on real data: sources and sinks,
projections and filters, joins, aggregations, ranking, set difference and column
functions. Larger jobs in ``academic``, ``films`` and ``indicators`` compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import labels
from quarry.functions.labels import parse_date, starts_with_text, timestamp_iso, two_digit_year, year_prefix
from quarry.functions.literals import first_record_field, parse_literal_list, sorted_field_text
from quarry.functions import numeric
from quarry.operators import ranking, relational, transforms
from quarry.plans.academic.common import (
    course_terms, enrolments_in_courses, existing_course_counts, semester_ids,
)
from quarry.plans.academic.reports import codes_offered_every_term
from quarry.plans.films.prepare import PREPARED_COLUMNS, joined_films
from quarry.plans.indicators import collections as coll
from quarry.session import new_work_dir
from quarry.sources import files, payloads
from quarry.sources.schemas import SEMESTERS
from quarry.sources.tables import read_dimension, read_table, read_typed, write_table


# Sources and sinks

def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """The joined film rows written as CSV, scanned back with their declared column types."""
    films = joined_films(spark, base)
    path = f"{new_work_dir(spark, 'csv')}/films_csv"
    files.csv_sink(films, path)
    return files.csv_scan(spark, path, films.schema)


def csv_sink(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the CSV files written for the joined films: a header, then quoted cells."""
    path = f"{new_work_dir(spark, 'csv')}/films_csv"
    files.csv_sink(joined_films(spark, base), path)
    return spark.read.text(path)


def typed_table_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Create a table only if absent, replace it, append to it, and scan it back typed."""
    path = f"{new_work_dir(spark, 'tables')}/semesters"
    semesters = read_table(spark, base, "semesters")
    write_table(semesters, path, "ignore")
    write_table(semesters, path, "ignore")
    write_table(semesters, path, "overwrite")
    write_table(semesters, path, "append")
    return read_typed(spark, path, SEMESTERS)


def named_views(spark: SparkSession, base: str) -> DataFrame:
    """Stacked temporary views with columns renamed by position, queried with SQL."""
    transforms.named_view(read_table(spark, base, "subjects").select("id", "code", "name"),
                          "subject_names", ["subject", "subject_code", "subject_name"])
    transforms.named_view(course_terms(spark, base), "course_terms")
    transforms.named_view(spark.table("course_terms").join(spark.table("subject_names"), "subject"),
                          "course_subjects", ["subject", "course", "semester", "code", "name"])
    return spark.sql("SELECT code, name, COUNT(*) AS courses FROM course_subjects GROUP BY code, name")


# Projections, filters and predicates

def keep_columns(spark: SparkSession, base: str) -> DataFrame:
    """The joined films reduced to the prepared columns, in source order."""
    return transforms.keep_columns(joined_films(spark, base), PREPARED_COLUMNS)


def set_key(spark: SparkSession, base: str) -> DataFrame:
    """Movies with the film key as the first column."""
    return transforms.set_key(read_table(spark, base, "movies").select("title", "budget", "id"), "id")


def drop_zero_rows(spark: SparkSession, base: str) -> DataFrame:
    """Movies without a zero budget; unknown budgets stay."""
    return transforms.drop_zero_rows(read_table(spark, base, "movies").select("id", "title", "budget"), "budget")


def drop_empty_values(spark: SparkSession, base: str) -> DataFrame:
    """Landed observations of 2012-2017 whose value is neither NULL nor 0."""
    scan = payloads.indicator_payload_scan(read_table(spark, base, "indicator_pages"))
    return transforms.drop_empty_values(scan, "value")


def relative_gain(spark: SparkSession, base: str) -> DataFrame:
    """Movies with (revenue - budget) / budget as the first column."""
    movies = read_table(spark, base, "movies").select("id", "title", "budget", "revenue")
    return transforms.relative_gain(movies, "success_impact", "revenue", "budget")


def predicate_filter(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment rows with a mark from 85 to 100 and a high grade, or the top evaluation."""
    e = read_table(spark, base, "course_enrolments")
    return e.filter((F.col("mark").between(85, 100) & F.col("grade").isin("HD", "DN")) | (F.col("stueval") == 6))


def prefix_filter(spark: SparkSession, base: str) -> DataFrame:
    """People whose institution number starts with 313, and subject codes starting COMP."""
    people = read_table(spark, base, "people").filter(starts_with_text("uid", "313")).select(
        F.col("uid").cast("string").alias("value"), F.lit("people.uid").alias("source"))
    subjects = read_table(spark, base, "subjects").filter(F.col("code").startswith("COMP")).select(
        F.col("code").alias("value"), F.lit("subjects.code").alias("source"))
    return people.unionByName(subjects)


def case_classify(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment rows labelled by mark band; the first matching condition wins."""
    mark = F.col("mark")
    band = (F.when(mark.isNull(), "unmarked").when((mark < 0) | (mark > 100), "invalid")
            .when(mark >= 85, "high distinction").when(mark >= 50, "pass").otherwise("fail"))
    return read_table(spark, base, "course_enrolments").select("student", "course", "mark", band.alias("band"))


def distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (subject, semester) offerings among the courses."""
    return read_table(spark, base, "courses").select("subject", "semester").distinct()


# Joins and subqueries

def natural_join(spark: SparkSession, base: str) -> DataFrame:
    """Movies joined to credits on every shared column (the film key)."""
    return relational.natural_join(read_table(spark, base, "movies").select("id", "title"),
                                   read_table(spark, base, "credits").select("id", "crew"))


def inner_join(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment rows with their subject code and semester name (four-table join)."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), F.col("name").alias("term_name"))
    return (read_table(spark, base, "course_enrolments").select("student", "course", "mark")
            .join(course_terms(spark, base), "course").join(subjects, "subject").join(semesters, "semester")
            .select("student", "course", "code", "term_name", "mark"))


def _passes(spark: SparkSession, base: str) -> DataFrame:
    return existing_course_counts(spark, base).filter(F.col("passed") > 0).select("course", F.col("passed").alias("passes"))


def left_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """Every course with its pass count; courses nobody passed keep a NULL count."""
    return course_terms(spark, base).join(_passes(spark, base), "course", "left")


def right_outer_join(spark: SparkSession, base: str) -> DataFrame:
    """Passed courses per student, keeping students who passed nothing (NULL count)."""
    passed = (enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 50)
              .groupBy("student").agg(F.count(F.lit(1)).alias("passed")))
    students = read_table(spark, base, "people").filter(F.col("stype").isNotNull()).select(F.col("id").alias("student"))
    return passed.join(students, "student", "right")


def cross_join_scalars(spark: SparkSession, base: str) -> DataFrame:
    """People, courses and enrolment rows counted side by side in one row."""
    people = read_table(spark, base, "people").agg(F.count(F.lit(1)).alias("people"))
    courses = relational.scalar_value(read_table(spark, base, "courses").agg(F.count(F.lit(1))))
    rows = relational.scalar_value(read_table(spark, base, "course_enrolments").agg(F.count(F.lit(1))))
    return people.select("people", courses.alias("courses"), rows.alias("enrolment_rows"))


def semi_join_in(spark: SparkSession, base: str, year: int = 2011, term: str = "S1") -> DataFrame:
    """People enrolled in any course of one semester (membership in a subquery)."""
    courses = course_terms(spark, base).join(semester_ids(spark, base, year, term), "semester", "left_semi")
    enrolled = read_table(spark, base, "course_enrolments").join(courses, "course", "left_semi").select(F.col("student").alias("id"))
    return read_table(spark, base, "people").join(enrolled, "id", "left_semi").select("id", "name")


def semi_join_exists(spark: SparkSession, base: str) -> DataFrame:
    """Program enrolments whose student also has a course in that semester (two-key exists)."""
    taken = read_table(spark, base, "course_enrolments").select("student", "course").join(course_terms(spark, base), "course")
    return read_table(spark, base, "program_enrolments").select("id", "student", "semester", "program").join(
        taken.select("student", "semester"), ["student", "semester"], "left_semi")


def anti_join_not_exists(spark: SparkSession, base: str) -> DataFrame:
    """Subjects that no course offers."""
    return read_table(spark, base, "subjects").select("id", "code").join(
        course_terms(spark, base).select(F.col("subject").alias("id")), "id", "left_anti")


def relational_division(spark: SparkSession, base: str) -> DataFrame:
    """Subject codes with a course in every S1 and S2 semester of 2003-2012."""
    return codes_offered_every_term(spark, base, "", 2003, 2012)


def scalar_subquery_filter(spark: SparkSession, base: str) -> DataFrame:
    """Semesters of the latest year (comparison with a one-row subquery)."""
    semesters = read_table(spark, base, "semesters")
    return semesters.filter(F.col("year") == relational.scalar_value(semesters.agg(F.max("year"))))


# Aggregations

def group_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL marks per course."""
    return read_table(spark, base, "course_enrolments").groupBy("course").agg(F.count("mark").alias("marks"))


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct students per semester."""
    return (read_table(spark, base, "course_enrolments").select("student", "course").join(course_terms(spark, base), "course")
            .groupBy("semester").agg(F.count_distinct("student").alias("students")))


def group_min_max(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest mark per course (NULL marks ignored)."""
    return read_table(spark, base, "course_enrolments").groupBy("course").agg(
        F.min("mark").alias("low"), F.max("mark").alias("high"))


def group_avg_rounded(spark: SparkSession, base: str) -> DataFrame:
    """Mean mark per subject, rounded half up to two places from integer sums."""
    rows = enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 0)
    return (rows.groupBy("subject").agg(F.sum("mark").alias("_s"), F.count(F.lit(1)).alias("marks"))
            .select("subject", "marks", numeric.rounded_ratio("_s", "marks", 2, 5).alias("avg_mark")))


def having_filter(spark: SparkSession, base: str, min_marks: int = 3, min_students: int = 100) -> DataFrame:
    """Semesters with at least ``min_students`` students holding ``min_marks`` marks (two stacked HAVINGs)."""
    per_student = (enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 0)
                   .groupBy("semester", "student").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_marks))
    return per_student.groupBy("semester").agg(F.count(F.lit(1)).alias("students")).filter(F.col("students") >= min_students)


def conditional_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Enrolment rows per subject and year, pivoted into one column per main term."""
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "year", "term")
    rows = enrolments_in_courses(spark, base).join(semesters, "semester")
    return rows.groupBy("subject", "year").pivot("term", ["S1", "S2"]).agg(F.count(F.lit(1)))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Films per original language."""
    return transforms.value_counts(read_table(spark, base, "movies"), "original_language")


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Each grade's share of all graded enrolment rows, in percent to one decimal."""
    return transforms.category_share(transforms.value_counts(read_table(spark, base, "course_enrolments"), "grade"))


def column_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, non-NULL count, min, max and mean of the marks."""
    return transforms.column_summary(read_table(spark, base, "course_enrolments"), "mark")


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    """Movie popularity scaled to 0-100 over all movies."""
    movies = read_table(spark, base, "movies").select("id", "popularity")
    return transforms.minmax_scale(movies, "popularity", "scaled_popularity")


def nest_records(spark: SparkSession, base: str) -> DataFrame:
    """Each course's staff as an ordered JSON list of {staff, role}."""
    roster = read_table(spark, base, "courses").select(F.col("id").alias("course"), F.explode("staff").alias("s")).select(
        "course", F.col("s.staff").alias("staff"), F.col("s.role").alias("role"))
    return transforms.nest_records(roster, ["course"], ["staff", "role"], ["staff", "role"], "staff_list")


# Ranking, sorting and top-k

def _course_sizes(spark: SparkSession, base: str) -> DataFrame:
    return (read_table(spark, base, "course_enrolments").select("course", "student").distinct()
            .groupBy("course").agg(F.count(F.lit(1)).alias("students")).join(course_terms(spark, base), "course"))


def group_argmax_ties(spark: SparkSession, base: str) -> DataFrame:
    """Per subject, the course(s) with the most students; ties stay."""
    return ranking.group_argmax_ties(_course_sizes(spark, base), ["subject"], "students")


def global_argmax_ties(spark: SparkSession, base: str) -> DataFrame:
    """The course(s) with the most students overall; ties stay."""
    return ranking.global_argmax_ties(_course_sizes(spark, base), "students")


def top_k_with_ties(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Courses whose student count is among the ten largest, ties at the cut kept."""
    return ranking.top_k_with_ties(_course_sizes(spark, base), "students", k)


def first_match(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch, country and year, the first landed observation in page order."""
    rows = payloads.observation_rows(read_table(spark, base, "indicator_pages"))
    ordered = rows.withColumn("_order", F.struct("page", "pos"))
    return ranking.first_by_order(ordered, ["fetch_id", "country", "year"], "_order", ["date", "value"])


def sort_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Movies newest release first, unknown dates last, then by id."""
    movies = read_table(spark, base, "movies").select("id", "title", "release_date")
    return movies.orderBy(parse_date("release_date").desc_nulls_last(), F.col("id"))


def sort_by_spec(spark: SparkSession, base: str, order_by: str = "-indicator,id") -> DataFrame:
    """Collections listed by a validated sort specification."""
    return coll.list_collections(coll.define_collections(spark, base).catalog, order_by)


def top_bottom_n(spark: SparkSession, base: str, q: str = "-5") -> DataFrame:
    """The five smallest 2015 values of the first collection."""
    return coll.year_ranking(*coll.read_collection(spark, base, 1), 1, 2015, q)


def top_k_frequent(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten most frequent given names, most frequent first."""
    return transforms.top_k_frequent(read_table(spark, base, "people"), "given", k)


def head_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ten people by id."""
    return read_table(spark, base, "people").orderBy("id").limit(n)


# Set operations

def except_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Students with no course enrolment (set difference of distinct ids)."""
    students = read_table(spark, base, "people").filter(F.col("stype").isNotNull()).select("id")
    enrolled = read_table(spark, base, "course_enrolments").select("student")
    return relational.except_distinct(students, enrolled)


# Column functions

def parse_nested_column(spark: SparkSession, base: str) -> DataFrame:
    """Movie genres parsed from Python-literal text into records, shown as JSON."""
    movies = read_table(spark, base, "movies")
    return movies.select("id", F.to_json(parse_literal_list("genres", "id", "name")).alias("genres"))


def pluck_sorted_join(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's genre names sorted by code point and joined with ','."""
    movies = read_table(spark, base, "movies").withColumn("_g", parse_literal_list("genres", "name"))
    return movies.select("id", sorted_field_text("_g", "name").alias("genres"))


def split_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per genre token of each movie's joined genre names."""
    return transforms.split_rows(pluck_sorted_join(spark, base), "genres")


def first_element_field(spark: SparkSession, base: str) -> DataFrame:
    """Each movie's first spoken language."""
    movies = read_table(spark, base, "movies").withColumn("_l", parse_literal_list("spoken_languages", "name"))
    return movies.select("id", first_record_field("_l", "name").alias("language"))


def struct_field_extract(spark: SparkSession, base: str) -> DataFrame:
    """Nested observation fields flattened and renamed, every year kept."""
    return payloads.observation_rows(read_table(spark, base, "indicator_pages"))


def concat_label(spark: SparkSession, base: str) -> DataFrame:
    """Labels built by concatenation: 'code name' per subject and 'yearterm' per semester."""
    subjects = read_table(spark, base, "subjects").select(labels.concat_label(F.col("code"), " ", F.col("name")).alias("label"))
    semesters = read_table(spark, base, "semesters").select(
        labels.concat_label(F.col("year").cast("string"), F.col("term")).alias("label"))
    return subjects.unionByName(semesters)


def year_substring(spark: SparkSession, base: str) -> DataFrame:
    """Observation years from date text (2012Q1 is 2012) and their two-digit form."""
    rows = payloads.observation_rows(read_table(spark, base, "indicator_pages")).select("date").distinct()
    return rows.select("date", year_prefix("date").alias("year"), two_digit_year(year_prefix("date")).alias("yy"))


def cast_int16(spark: SparkSession, base: str) -> DataFrame:
    """Scaled movie popularity narrowed to smallint by truncation."""
    scaled = minmax_scale(spark, base)
    return scaled.select("id", transforms.cast_int16(F.col("scaled_popularity")).alias("popularity"))


def integer_percent(spark: SparkSession, base: str) -> DataFrame:
    """Per course, passes as an integer percentage of marked rows."""
    counts = existing_course_counts(spark, base).filter(F.col("marked") > 0).select("course", "marked", "passed")
    return counts.withColumn("pass_pct", numeric.integer_percent("passed", "marked"))


def rounded_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per course, the pass ratio rounded half up to two places."""
    return integer_percent(spark, base).withColumn("pass_rate", numeric.rounded_ratio("passed", "marked"))


def date_reformat(spark: SparkSession, base: str) -> DataFrame:
    """Movie release dates printed as dd/MM/yyyy (unparsed dates NULL)."""
    return read_table(spark, base, "movies").select("id", "release_date", labels.date_reformat("release_date").alias("printed"))


def timestamp_format(spark: SparkSession, base: str) -> DataFrame:
    """Landing times of the indicator pages printed as ISO text in UTC."""
    return read_table(spark, base, "indicator_pages").select("fetch_id", "page", timestamp_iso("fetched_at").alias("fetched_at"))
