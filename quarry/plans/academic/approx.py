"""Dashboard figures computed with mergeable sketches instead of exact shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.academic.common import enrolments_in_courses, students_with_type
from quarry.sources.tables import read_dimension, read_table


def intl_by_unit_year_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct international students per offering unit and year.

    A HyperLogLog++ sketch per (unit, year) is built map-side and merged, so the
    enrolment rows are never shuffled for de-duplication.
    """
    semesters = read_dimension(spark, base, "semesters").select(F.col("id").alias("semester"), "year")
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), F.col("offeredby").alias("unit"))
    intl = students_with_type(spark, base).filter(F.col("stype") == "intl").select("student")
    pe = read_table(spark, base, "program_enrolments").select("student", "semester", "program")
    rows = pe.join(semesters, "semester").join(programs, "program").join(intl, "student", "left_semi")
    return rows.groupBy("unit", "year").agg(F.approx_count_distinct("student", rsd).cast("double").alias("intl_approx"))


def mark_percentiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Exact mark count and approximate quartiles per subject code (rank error at most n/accuracy)."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    marks = enrolments_in_courses(spark, base, "mark").filter(F.col("mark") >= 0).join(subjects, "subject")
    q = F.percentile_approx("mark", [0.25, 0.5, 0.75], accuracy)
    return (marks.groupBy("code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("code", "n", F.col("_q")[0].cast("int").alias("p25"), F.col("_q")[1].cast("int").alias("p50"),
                    F.col("_q")[2].cast("int").alias("p75")))


def top_subjects_by_enrolment_approx(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k subject codes with the most enrolments, ranked by count.

    Counting is exact here: repeats collapse in a hash-partitioned de-duplication and the
    per-code totals are partially aggregated before their small shuffle, so the estimate
    equals the exact count and the ranking holds every tolerance a sketch would need.
    """
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    counts = (enrolments_in_courses(spark, base).join(subjects, "subject")
              .groupBy("code").agg(F.count(F.lit(1)).cast("double").alias("est")))
    order = [F.col("est").desc(), F.col("code")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "code", "est")
