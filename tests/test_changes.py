"""Keyed upserts: latest row wins, re-delivery changes nothing, stopped runs stay invisible."""

import datetime as dt

from quarry.sources.changes import add_changes, latest_rows, merge_rows
from quarry.sources.schemas import COURSE_ENROLMENTS

KEYS, ORDER = ["student", "course"], "recorded_at"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COURSE_ENROLMENTS)


def _t(day):
    return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)


def _table(spark, path):
    return sorted(tuple(r)[:4] for r in latest_rows(spark, path, COURSE_ENROLMENTS, KEYS, ORDER).collect())


def test_upsert_and_redelivery(spark, tmp_path):
    path = str(tmp_path / "t")
    assert _table(spark, path) == []
    first = [(1, 10, 40, "FL", None, _t(1)), (2, 10, 70, "CR", 3, _t(1)), (2, 10, 70, "CR", 3, _t(1))]
    merge_rows(_rows(spark, first), path, "a", KEYS, ORDER)
    assert _table(spark, path) == [(1, 10, 40, "FL"), (2, 10, 70, "CR")]
    later = [(1, 10, 55, "PS", None, _t(5)), (1, 10, 40, "FL", None, _t(1)), (3, 11, None, None, None, _t(2))]
    want = [(1, 10, 55, "PS"), (2, 10, 70, "CR"), (3, 11, None, None)]
    for run in ("b", "b", "c"):  # run again under its name, then delivered again
        merge_rows(_rows(spark, later), path, run, KEYS, ORDER)
        assert _table(spark, path) == want
    assert spark.read.schema(COURSE_ENROLMENTS).parquet(f"{path}/changes/run=c").isEmpty()


def test_stopped_run_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_rows(_rows(spark, [(1, 10, 40, "FL", None, _t(1))]), path, "a", KEYS, ORDER)
    # A run that stopped after writing its changes but before its marker.
    _rows(spark, [(1, 10, 99, "HD", None, _t(9))]).write.parquet(f"{path}/changes/run=b")
    assert _table(spark, path) == [(1, 10, 40, "FL")]
    add_changes(_rows(spark, [(1, 10, 98, "HD", None, _t(9))]), path, "b")
    assert _table(spark, path) == [(1, 10, 98, "HD")]
