"""Row numbers across tasks against sorting all rows."""

from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows


def test_numbers_follow_the_order(spark):
    rows = [(k * 7919 % 1000, None if k % 3 == 0 else f"g{k % 5}") for k in range(1000)]
    df = spark.createDataFrame(rows, "a int, row string").repartition(7).withColumn("task", F.lit("clash"))
    got = number_rows(df, [F.col("row").desc_nulls_last(), "a"], "n").orderBy("n").collect()
    want = sorted(rows, key=lambda r: r[0])
    want = sorted((r for r in want if r[1]), key=lambda r: r[1], reverse=True) + [r for r in want if not r[1]]
    assert [(r.a, r.row, r.task, r.n) for r in got] == [(*r, "clash", n) for n, r in enumerate(want, 1)]


def test_ties_and_no_rows(spark):
    same = spark.createDataFrame([("x",)] * 50, "a string")
    assert sorted(r.n for r in number_rows(same, ["a"], "n").collect()) == list(range(1, 51))
    assert number_rows(same.limit(0), ["a"], "n").isEmpty()
