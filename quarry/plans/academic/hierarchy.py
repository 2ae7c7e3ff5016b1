"""Organisational-unit, subject-replacement and supervision hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.hierarchy import chain_ends, chain_summary, descendant_counts
from quarry.plans.academic.common import is_intl, students_with_type
from quarry.sources.tables import read_dimension, read_table


def unit_hierarchy_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: depth in the unit tree, units below it, and distinct (international)
    students in programs offered by it or any unit below it."""
    units = read_dimension(spark, base, "orgunits").select(F.col("id").alias("node"), F.col("parent"))
    summary, pairs = chain_summary(units.select("node"), units)
    # Each unit reaches itself; the pairs add every unit below it.
    subtree = pairs.select("node", "ancestor").unionByName(units.select("node", F.col("node").alias("ancestor"))).distinct()
    programs = read_dimension(spark, base, "programs").select(F.col("id").alias("program"), F.col("offeredby").alias("node"))
    enrolled = (read_table(spark, base, "program_enrolments").select("program", "student").distinct()
                .join(programs, "program").select("node", "student").distinct())
    # subtree comes from the unit catalogue; the planner broadcasts it when it is small.
    reached = (enrolled.join(subtree, "node").select(F.col("ancestor").alias("unit"), "student").distinct()
               .join(students_with_type(spark, base), "student", "left")
               .groupBy("unit").agg(F.count(F.lit(1)).alias("students"), F.count_if(is_intl(F.col("stype"))).alias("intl")))
    below = descendant_counts(pairs).select(F.col("ancestor").alias("unit"), F.col("descendants").alias("below"))
    return (summary.select(F.col("node").alias("unit"), "depth")
            .join(below, "unit", "left").join(reached, "unit", "left")
            .select(F.col("unit").cast("int").alias("unit"), "depth",
                    F.coalesce("below", F.lit(0)).cast("long").alias("below"),
                    F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                    F.coalesce("intl", F.lit(0)).cast("long").alias("intl")))


def subject_replacement_chain(spark: SparkSession, base: str) -> DataFrame:
    """For every subject, the oldest subject reached through replacement links, and how far."""
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("node"), F.col("replaces").alias("parent"), "code")
    summary, _ = chain_summary(subjects.select("node"), subjects)
    codes = subjects.select(F.col("node").alias("top"), F.col("code").alias("root_code"))
    return (summary.join(codes, "top", "left").join(subjects.select("node", "code"), "node")
            .select(F.col("node").cast("int").alias("subject"), "code", F.col("top").cast("int").alias("root"),
                    "root_code", F.col("depth").alias("steps")))


def staff_supervision_depth(spark: SparkSession, base: str) -> DataFrame:
    """Per staff member: the top of their supervision chain, its distance, and their reports."""
    staff = (read_table(spark, base, "people").filter(F.col("employed").isNotNull())
             .select(F.col("id").alias("node"), F.col("supervisor").alias("parent")))
    return chain_ends(staff, staff).select(
        F.col("node").alias("staff"), "top", "depth", F.col("below").cast("long").alias("reports"))
