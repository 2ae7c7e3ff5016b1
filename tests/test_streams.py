"""Streaming jobs over files landed one by one, restarted, and re-delivered."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.compare import diff_rows
from quarry.plans.academic import records
from quarry.plans.films import charts
from quarry.plans.indicators import collections as coll
from quarry.sources.schemas import TABLES
from quarry.sources.tables import read_table
from quarry.streaming import collections as coll_stream
from quarry.streaming import enrolments, films
from tests.conftest import data_root


def _land(spark, base, name, folder, parts):
    """Split a table into ``parts`` files inside ``folder/<name>.parquet`` (a landing folder)."""
    df = read_table(spark, base, name)
    path = os.path.join(folder, f"{name}.parquet")
    df.repartition(parts).write.mode("overwrite").parquet(path)
    return path


def _same(a, b):
    missing, extra = diff_rows([tuple(r) for r in a], [tuple(r) for r in b])
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])


def _batches(out):
    return len([f for f in os.listdir(os.path.join(out, "checkpoint", "commits")) if not f.startswith(".")])


def test_marks_stream_takes_small_files_together(spark, tmp_path):
    base, landing, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, base, "course_enrolments", landing, 4)
    read_table(spark, base, "courses").write.parquet(os.path.join(landing, "courses.parquet"))
    got = enrolments.enrolment_marks_stream(spark, landing, out_dir=out).collect()
    assert _batches(out) == 1
    # As many batches as files give the same counts.
    _same(enrolments.enrolment_marks_stream(spark, landing, str(tmp_path / "each"), max_files_per_trigger=1).collect(), got)
    assert _batches(str(tmp_path / "each")) == 4


def test_marks_stream_equals_batch_and_survives_restart(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    landing = str(tmp_path / "landing")
    _land(spark, base, "course_enrolments", landing, 3)
    read_table(spark, base, "courses").write.parquet(os.path.join(landing, "courses.parquet"))
    out = str(tmp_path / "out")
    first = enrolments.enrolment_marks_stream(spark, landing, out_dir=out).collect()
    _same(first, records.course_pass_rates(spark, base).collect())
    # A restart over the same files, and then a re-delivery of rows already counted.
    _same(enrolments.enrolment_marks_stream(spark, landing, out_dir=out).collect(), first)
    read_table(spark, base, "course_enrolments").limit(500).write.mode("append").parquet(
        os.path.join(landing, "course_enrolments.parquet"))
    _same(enrolments.enrolment_marks_stream(spark, landing, out_dir=out).collect(), first)


def test_marks_stream_counts_enrolments_that_land_before_their_course(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, base, "course_enrolments", landing, 1)
    courses, path = read_table(spark, base, "courses"), os.path.join(landing, "courses.parquet")
    courses.filter("id % 2 = 0").write.parquet(path)
    early = enrolments.enrolment_marks_stream(spark, landing, out_dir=out).count()
    courses.filter("id % 2 <> 0").write.mode("append").parquet(path)
    late = enrolments.enrolment_marks_stream(spark, landing, out_dir=out).collect()
    assert early < len(late)
    _same(late, records.course_pass_rates(spark, base).collect())


def test_daily_entries_stream_restart(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.001")
    landing = str(tmp_path / "landing")
    _land(spark, base, "course_enrolments", landing, 2)
    out = str(tmp_path / "out")
    first = enrolments.daily_result_entries_stream(spark, landing, out_dir=out).collect()
    assert sum(r.entries for r in first) == read_table(spark, base, "course_enrolments").dropDuplicates(["student", "course"]).count()
    _same(enrolments.daily_result_entries_stream(spark, landing, out_dir=out).collect(), first)


def test_daily_entries_count_students_once_over_batches(spark, tmp_path):
    first, second = dt.datetime(2020, 1, 1, 9), dt.datetime(2020, 1, 2, 9)
    files = [[(1, 1, 50, first), (1, 2, None, first), (2, 1, 70, second)],  # made up for the test
             [(1, 3, 60, first), (1, 1, 50, first), (None, 1, 40, second), (3, 4, 80, None)]]
    for rows in files:
        spark.createDataFrame([(s, c, m, None, None, at) for s, c, m, at in rows], TABLES["course_enrolments"]).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "course_enrolments.parquet"))
    want = [(first.date(), 3, 2, 1), (second.date(), 2, 2, 2), (None, 1, 1, 1)]
    for name, most, batches in (("all", None, 1), ("each", 1, 2)):
        out = str(tmp_path / name)
        _same(enrolments.daily_result_entries_stream(spark, str(tmp_path), out, most).collect(), want)
        assert _batches(out) == batches


def test_genre_stream_counts_every_movie(spark, tmp_path):
    base = os.path.join(data_root(), "odd")
    landing = str(tmp_path / "landing")
    _land(spark, base, "movies", landing, 3)
    got = films.film_genre_counts_stream(spark, landing, out_dir=str(tmp_path / "out")).collect()
    movies = read_table(spark, base, "movies")
    expected = charts.mention_counts(movies, "genres", "genre", "mentions").collect()
    _same(got, expected)
    assert _batches(str(tmp_path / "out")) == 1


def test_collection_stream_equals_batch(spark, tmp_path):
    base = os.path.join(data_root(), "sf0.1")
    landing = str(tmp_path / "landing")
    pages = read_table(spark, base, "indicator_pages")
    path = os.path.join(landing, "indicator_pages.parquet")
    # Later pages land first, then the first pages from the latest fetch to the earliest, in three files.
    pages.filter("page > 1").coalesce(1).write.mode("append").parquet(path)
    firsts = pages.filter("page = 1").withColumn("_t", F.ntile(3).over(Window.orderBy(F.desc("fetched_at"), F.desc("fetch_id"))))
    for part in (1, 2, 3):
        firsts.filter(F.col("_t") == part).drop("_t").coalesce(1).write.mode("append").parquet(path)
    out = str(tmp_path / "out")
    got = coll_stream.collection_import_stream(spark, landing, out_dir=out).collect()
    _same(got, coll.plan_import(read_table(spark, base, "indicator_pages")).report.collect())
    again = coll_stream.collection_import_stream(spark, landing, out_dir=out).collect()
    _same(again, got)
