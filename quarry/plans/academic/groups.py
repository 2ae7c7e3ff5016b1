"""Named groups of academic objects, and who completes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import matched_requirements
from quarry.plans.academic.checking import conformed_table
from quarry.session import new_work_dir
from quarry.sources.schemas import OBJECT_GROUPS
from quarry.sources.tables import read_table, read_typed, write_table


def load_object_groups(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Write all object groups with every declared column, omitted ones at their default, and scan them back."""
    write_table(conformed_table(spark, base, "object_groups"), path, "overwrite")
    return read_typed(spark, path, OBJECT_GROUPS)


def subject_group_completion(spark: SparkSession, base: str, pass_mark: int = 50, out_dir: str | None = None) -> DataFrame:
    """Per listed subject group, its subjects and the students who completed it.

    An ``and`` group takes a pass in every subject, an ``or`` group in any; a group with
    neither word has no count. Subjects that nobody can have passed count as members too.
    """
    groups = load_object_groups(spark, base, f"{out_dir or new_work_dir(spark, 'groups')}/object_groups")
    members = F.array_distinct(F.array_compact("members"))
    listed = groups.where("gtype = 'subject' AND gdefby = 'enumerated'").select(
        "id", "name", "glogic", "negated", members.alias("members")).where(F.size("members") > 0)
    required = listed.select("id", F.explode("members").alias("subject"))
    courses = read_table(spark, base, "courses").select(F.col("id").alias("course"), F.col("subject").cast("long").alias("subject"))
    wanted = courses.join(required.select("subject").distinct(), "subject", "left_semi")
    passed = read_table(spark, base, "course_enrolments").where(F.col("mark") >= pass_mark).join(wanted, "course")
    completed = (
        matched_requirements(passed, required, "student", "subject", "id")
        .join(listed.select("id", "glogic", F.size("members").alias("subjects")), "id")
        .where((F.col("glogic") == "or") | (F.col("matched") == F.col("subjects")))
        .groupBy("id").agg(F.count("student").alias("students")))
    return listed.join(completed, "id", "left").select(
        "id", "name", "glogic", "negated", F.size("members").cast("long").alias("subjects"),
        F.when(F.col("glogic").isin("and", "or"), F.coalesce("students", F.lit(0))).alias("students"))
