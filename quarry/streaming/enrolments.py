"""Course and daily figures kept current as enrolment results arrive.

Results can arrive years after their semester and must still count, so there is no
watermark: repeated deliveries are dropped by keyed de-duplication state, which holds
one entry per (student, course). On a cluster the RocksDB state store keeps that state
off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import utc_day
from quarry.functions.numeric import rounded_ratio
from quarry.plans.academic.common import course_terms, mark_counts
from quarry.session import new_work_dir
from quarry.streaming.common import publish_updates, stream_table


def enrolment_marks_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Per existing course: distinct students, marked and passed rows and pass rate, kept
    current from the enrolment stream; returns the latest published result.

    Every course is counted and those that exist are chosen on reading, so enrolments that
    land before their course count once it is there."""
    out = out_dir or new_work_dir(spark, "marks-stream")
    stream = stream_table(spark, base, "course_enrolments", max_files_per_trigger)
    latest = publish_updates(mark_counts(stream.dropDuplicates(["student", "course"])), out, ["course"],
                            "enrolment_marks")
    return latest.join(course_terms(spark, base), "course", "left_semi").select(
        "course", "enrolled", "marked", "passed", rounded_ratio("passed", "marked").alias("pass_rate"))


def daily_entries(enrolments: DataFrame) -> DataFrame:
    """Streaming entry, mark and distinct student counts per UTC day.

    Every row is counted twice over: as an entry, once for each (student, course), and as its
    student's presence, once for each (student, day). One de-duplication serves both, and what
    is published is a row for each day.
    """
    kinds = F.array(
        F.struct(F.lit(True).alias("entry"), "course", F.lit(None).cast("date").alias("present")),
        F.struct(F.lit(False).alias("entry"), F.lit(None).cast("long").alias("course"), F.col("day").alias("present")))
    return (enrolments.select("student", "course", "mark", utc_day("recorded_at").alias("day"))
            .select("student", "mark", "day", F.inline(kinds))
            .dropDuplicates(["entry", "student", "course", "present"])
            .groupBy("day").agg(F.count_if("entry").alias("entries"),
                                F.count_if(F.col("entry") & F.col("mark").isNotNull()).alias("marked"),
                                F.count_if(~F.col("entry")).alias("students")))


def daily_result_entries_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Results entered per UTC day: rows, marked rows and distinct students."""
    out = out_dir or new_work_dir(spark, "daily-stream")
    stream = stream_table(spark, base, "course_enrolments", max_files_per_trigger)
    return publish_updates(daily_entries(stream), out, ["day"], "daily_entries")
