"""Ranking with ties, top-k and ordered picks, planned without single-partition windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import scalar_value


def group_argmax_ties(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows whose value equals the largest value of their group; ties all stay.

    The group maxima come from a partially aggregated ``groupBy`` and are semi-joined
    back on (group, value), so a very large group is never sorted in one task.
    """
    present = df.filter(F.col(value_col).isNotNull())
    best = present.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))
    return present.join(best, [*group_cols, value_col], "left_semi").select(*df.columns)


def global_argmax_ties(df: DataFrame, value_col: str) -> DataFrame:
    """Rows holding the overall maximum of ``value_col``; ties all stay."""
    top = scalar_value(df.agg(F.max(value_col)))
    return df.filter(F.col(value_col) == top)


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose value is at least the k-th largest value (``rank() <= k``).

    The k-th value comes from a distributed top-k (``orderBy().limit(k)``), then a plain
    filter keeps every row tied with it. All rows stay when fewer than k exist.
    """
    present = df.filter(F.col(value_col).isNotNull())
    cut = present.select(value_col).orderBy(F.col(value_col).desc()).limit(k)
    return present.filter(F.col(value_col) >= scalar_value(cut.agg(F.min(value_col))))


def first_by_order(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the row with the smallest ``order_col`` (first in input order)."""
    packed = F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in value_cols])


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n.

    A ``row_number`` filter lets Spark cut each group to ``n`` rows before the shuffle
    (group-limit push-down), so a large group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
