"""Each building-block job runs on the odd extract; selected ones are checked exactly."""

import inspect
import os

import pytest

from quarry.operators import transforms
from quarry.plans import building_blocks as blocks
from tests.conftest import data_root

JOBS = [n for n, f in inspect.getmembers(blocks, inspect.isfunction)
        if f.__module__ == blocks.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(blocks, name)(spark, os.path.join(data_root(), "odd"))
    df.limit(20).collect()


def test_keep_columns_source_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], "c int, a int, b int")
    assert transforms.keep_columns(df, ["a", "c", "zz"]).columns == ["c", "a"]


def test_split_rows_keeps_empty_and_null(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, None)], "id int, t string")
    got = sorted((r.id, r.t) for r in transforms.split_rows(df, "t").collect())
    assert got == [(1, "a"), (1, "b"), (2, ""), (3, None)]


def test_value_counts_and_share(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "v string")
    got = sorted(tuple(r) for r in transforms.category_share(transforms.value_counts(df, "v")).collect())
    assert got == [("x", 2, 66.7), ("y", 1, 33.3)]


def test_minmax_constant_column_is_null(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id int, p double")
    assert [r.p for r in transforms.minmax_scale(df, "p").collect()] == [None, None]
    df2 = spark.createDataFrame([(1, 0.0), (2, 999.0), (3, 1000.0)], "id int, p double")
    scaled = transforms.minmax_scale(df2, "p").select(transforms.cast_int16(F.col("p")).alias("p"))
    assert sorted(r.p for r in scaled.collect()) == [0, 99, 100]


def test_drop_zero_rows_keeps_null(spark):
    df = spark.createDataFrame([(0,), (None,), (5,)], "b long")
    assert sorted((r.b is None, r.b) for r in transforms.drop_zero_rows(df, "b").collect()) == [(False, 5), (True, None)]
    assert [r.b for r in transforms.drop_empty_values(df, "b").collect()] == [5]


def test_top_k_frequent_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",)], "v string")
    assert [tuple(r) for r in transforms.top_k_frequent(df, "v", 2).collect()] == [(1, "a", 2), (2, "b", 2)]


def test_conform_casts_and_fills_defaults(spark):
    from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType
    declared = StructType([StructField("id", IntegerType()), StructField("code", StringType()),
                           StructField("isprimary", BooleanType())])
    # Loaded text rows made up for the test: one id is not a number and a column is missing.
    loaded = spark.createDataFrame([("7", "0007"), ("x", "0010")], "id string, code string")
    from quarry.operators.quality import conform
    got = [tuple(r) for r in conform(loaded, declared, {"isprimary": False}).collect()]
    assert got == [(7, "0007", False), (None, "0010", False)]


def test_orphan_count_counts_rows_and_passes_null(spark):
    from quarry.operators.quality import orphan_count
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,)], "v long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert tuple(orphan_count(child, parent, "c.v", "p.id").first()) == ("c.v", "p.id", 2)
