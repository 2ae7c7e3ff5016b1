"""Row and column shaping: projections, clean-up filters, counts, shares, summaries, nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import rounded_share
from quarry.operators.relational import scalar_value


def keep_columns(df: DataFrame, keep) -> DataFrame:
    """The listed columns that exist, in the frame's own column order."""
    wanted = set(keep)
    return df.select(*[c for c in df.columns if c in wanted])


def set_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Move the key column first (uniqueness is checked separately by ``repeated_keys``)."""
    return df.select(key, *[c for c in df.columns if c != key])


def drop_zero_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is 0; NULL values stay."""
    return df.filter(~F.col(column).eqNullSafe(0))


def drop_empty_values(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is NULL or 0."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != 0))


def relative_gain(df: DataFrame, name: str, new: str, old: str) -> DataFrame:
    """Add ``(new - old) / old`` as the first column; NULL when either is NULL or old is 0."""
    gain = F.try_divide((F.col(new) - F.col(old)).cast("double"), F.col(old).cast("double"))
    return df.select(gain.alias(name), *df.columns)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value (partially aggregated before the shuffle)."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def category_share(counts: DataFrame, count_col: str = "count", name: str = "pct", scale: int = 1) -> DataFrame:
    """Each count as a percentage of the total, rounded half up; the total is a scalar subquery."""
    total = scalar_value(counts.agg(F.sum(count_col)))
    return counts.withColumn(name, rounded_share(F.col(count_col), total, scale))


def column_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: rows, non-NULL values, min, max and mean of a column."""
    return df.agg(F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                  F.count(column).alias("non_null"), F.min(column).cast("double").alias("min"),
                  F.max(column).cast("double").alias("max"), F.avg(column).alias("mean"))


def minmax_scale(df: DataFrame, column: str, name: str | None = None, scale: float = 100.0) -> DataFrame:
    """((x - min) / (max - min)) * scale over the whole frame; NULL when max equals min."""
    lo = scalar_value(df.agg(F.min(column)))
    hi = scalar_value(df.agg(F.max(column)))
    return df.withColumn(name or column, F.try_divide(F.col(column) - lo, hi - lo) * F.lit(scale))


def nest_records(df: DataFrame, keys: list[str], order: list[str], fields: list[str], name: str = "entries") -> DataFrame:
    """Per key, the rows' fields as an ordered JSON array text (NULL fields kept as null).

    Meant for groups bounded by their subject (one student's record, one collection).
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    gathered = df.groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("_rows"))
    as_json = F.to_json(F.transform("_rows", lambda r: F.struct(*[r[f].alias(f) for f in fields])),
                        {"ignoreNullFields": "false"})
    return gathered.select(*keys, as_json.alias(name))


def top_k_frequent(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-NULL values, most frequent first, ties by value; ranked 1..k."""
    order = [F.col("count").desc(), F.col(column)]
    top = value_counts(df, column).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "count")


def split_rows(df: DataFrame, column: str, sep: str = ",") -> DataFrame:
    """One row per separated token, untrimmed; '' gives one '' token and NULL keeps its row."""
    return df.withColumn(column, F.explode_outer(F.split(F.col(column), sep, -1)))


def cast_int16(c: Column) -> Column:
    """Narrow a number to smallint, truncating toward zero (99.9 gives 99)."""
    return c.cast("smallint")


def named_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Register a temporary view, renaming its columns by position; returns the view."""
    renamed = df.toDF(*columns) if columns else df
    renamed.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
