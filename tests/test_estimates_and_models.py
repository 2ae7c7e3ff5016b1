"""Sketch-based figures within their tolerances, and models against the majority class."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans.academic import approx, models, records
from quarry.plans.academic.common import enrolments_in_courses
from quarry.sources.tables import read_dimension
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_intl_approx_within_tolerance(spark, base):
    exact = {(r.unit, r.year): r.intl for r in records.unit_intl_by_year(spark, base).filter("intl > 0").collect()}
    got = {(r.unit, r.year): r.intl_approx for r in approx.intl_by_unit_year_approx(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_mark_quartiles_within_rank_tolerance(spark, base):
    subjects = read_dimension(spark, base, "subjects").select(F.col("id").alias("subject"), "code")
    marks = (enrolments_in_courses(spark, base, "mark").filter("mark >= 0").join(subjects, "subject")
             .groupBy("code").agg(F.sort_array(F.collect_list("mark")).alias("m")))
    exact = {r.code: r.m for r in marks.collect()}
    for r in approx.mark_percentiles_approx(spark, base).collect():
        values = exact[r.code]
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= slack + 1, (r.code, q)


def test_top_subjects_ranked(spark, base):
    rows = approx.top_subjects_by_enrolment_approx(spark, base).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.est >= b.est for a, b in zip(rows, rows[1:]))


def test_pass_predictor_reports_holdout(spark, base):
    rows = models.course_pass_predictor(spark, base).limit(50).collect()
    assert rows
    r = rows[0]
    assert 0.0 <= r.pass_probability <= 1.0
    # The model must do at least as well as always predicting the majority class, within noise.
    assert r.holdout_accuracy >= r.majority_accuracy - 0.03


def test_standing_model(spark, base):
    df = models.standing_from_record(spark, base)
    acc = df.select("holdout_accuracy").first()[0]
    counts = df.groupBy("standing").count().collect()
    majority = max(c["count"] for c in counts) / sum(c["count"] for c in counts)
    assert acc >= majority - 0.03
    assert df.filter(~F.col("predicted_standing").isin(1, 2, 3)).count() == 0


def test_pass_predictor_scores_features_that_are_computed_once(spark):
    files = models.course_pass_predictor(spark, os.path.join(data_root(), "sf0.001")).inputFiles()
    assert files and all("-features-" in f for f in files)
