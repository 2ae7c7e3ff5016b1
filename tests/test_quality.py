"""Constraint checks count seeded violations exactly; the clean load splits rows consistently."""

import datetime as dt
import os

from quarry.plans.academic import quality
from quarry.sources import tables
from quarry.sources.schemas import TABLES
from quarry.sources.tables import read_table
from tests.conftest import data_root


def _seeded_extract(spark, folder):
    """Copy the sf0.001 tables and add rows breaking known rules (made up for the test)."""
    base = os.path.join(data_root(), "sf0.001")
    for name in quality.ACADEMIC_TABLES:
        read_table(spark, base, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    bad = [
        (990001, 990002, 101, "hd", 0, dt.datetime(2020, 1, 1)),   # unknown student and course, bad mark/grade/stueval
        (990001, 990002, 101, "hd", 0, dt.datetime(2020, 1, 1)),   # an exact repeat of it
        (990003, None, None, None, None, dt.datetime(2020, 1, 1)),  # a null course: required, but no orphan
    ]
    spark.createDataFrame(bad, TABLES["course_enrolments"]).write.mode("append").parquet(
        os.path.join(folder, "course_enrolments.parquet"))
    return folder


def test_seeded_violations(spark, tmp_path):
    folder = _seeded_extract(spark, str(tmp_path))
    base = os.path.join(data_root(), "sf0.001")
    before = {r.rule: r.violations for r in quality.check_row_rules(spark, base).collect()}
    after = {r.rule: r.violations for r in quality.check_row_rules(spark, folder).collect()}
    assert after["course_enrolments.mark"] - before["course_enrolments.mark"] == 2
    assert after["course_enrolments.grade"] - before["course_enrolments.grade"] == 2
    assert after["course_enrolments.stueval"] - before["course_enrolments.stueval"] == 2
    nulls = {(r.table_name, r.column_name): r.null_rows for r in quality.check_not_null(spark, folder).collect()}
    assert nulls[("course_enrolments", "course")] == 1
    fks = {r.child: r.orphan_rows for r in quality.check_foreign_key(spark, folder).collect()}
    fks0 = {r.child: r.orphan_rows for r in quality.check_foreign_key(spark, base).collect()}
    assert fks["course_enrolments.course"] - fks0["course_enrolments.course"] == 2
    assert fks["course_enrolments.student"] - fks0["course_enrolments.student"] == 3
    keys = {r.table_name + ":" + r.key_columns: (r.repeated_keys, r.surplus_rows) for r in quality.check_unique(spark, folder).collect()}
    keys0 = {r.table_name + ":" + r.key_columns: (r.repeated_keys, r.surplus_rows) for r in quality.check_unique(spark, base).collect()}
    assert keys["course_enrolments:student,course"][0] - keys0["course_enrolments:student,course"][0] == 1


def test_clean_load_partitions_rows(spark, tmp_path):
    folder = _seeded_extract(spark, str(tmp_path / "in"))
    out = str(tmp_path / "out")
    summary = {r.table_name: r for r in quality.academic_tables_load(spark, folder, out).collect()}
    assert len(summary) == 9
    for name, r in summary.items():
        distinct = read_table(spark, folder, name).distinct().count()
        assert r.rows_kept + r.rows_quarantined == distinct
        assert spark.read.parquet(f"{out}/clean/{name}").count() == r.rows_kept
        assert spark.read.parquet(f"{out}/quarantine/{name}").count() == r.rows_quarantined
    bad = spark.read.parquet(f"{out}/quarantine/course_enrolments").filter("student = 990001").collect()
    assert len(bad) == 1 and "course_enrolments.mark" in bad[0].broken_rules
    # A rerun replaces the earlier output rather than adding to it.
    again = {r.table_name: r.rows_kept for r in quality.academic_tables_load(spark, folder, out).collect()}
    assert spark.read.parquet(f"{out}/clean/course_enrolments").count() == again["course_enrolments"]


def test_clean_load_deals_rows_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    rows = [(i, i, 2000, "S1", "n", "l", dt.date(2000, 1, 1), dt.date(2000, 6, 1)) for i in (1, 2, 3, 4, 5, 5)]
    checked = quality.quarantine_plan({"semesters": spark.createDataFrame(rows, TABLES["semesters"])}, "semesters")
    assert checked.rdd.getNumPartitions() == 4 and checked.count() == 5
