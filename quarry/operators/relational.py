"""Joins, set difference, relational division and scalar subqueries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def natural_join(left: DataFrame, right: DataFrame, on: list[str] | None = None,
                 null_safe: bool = False, how: str = "inner") -> DataFrame:
    """Join on every shared column name (or ``on``), keeping one copy of each key.

    With ``null_safe`` NULL keys match each other, as a pandas merge does.
    """
    keys = on or [c for c in left.columns if c in set(right.columns)]
    if not keys:
        raise ValueError("natural_join needs at least one shared column")
    if not null_safe:
        return left.join(right, keys, how)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    joined = left.join(right, cond, how)
    rest = [right[c] for c in right.columns if c not in keys]
    return joined.select(*[left[c] for c in left.columns], *rest)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``, matched by position; NULL equals NULL."""
    return a.subtract(b.toDF(*a.columns))


def scalar_value(df: DataFrame) -> Column:
    """A one-column, at-most-one-row DataFrame as a scalar subquery expression.

    No row gives NULL; more than one row fails the query, as SQL does.
    """
    return df.scalar()


def relational_division(dividend: DataFrame, divisor: DataFrame, keys: list[str],
                        values: list[str]) -> DataFrame:
    """Keys of ``dividend`` whose ``values`` cover every row of ``divisor``.

    Repeated pairs count once and an empty divisor keeps every key. The divisor is
    joined on its value columns (it is the small, required side) and its size enters
    as a scalar subquery, so no key's rows are gathered in one place: each key only
    carries a count of matched required values.
    """
    required = divisor.select(*values).distinct()
    pairs = dividend.select(*keys, *values).distinct()
    matched = (pairs.join(required, values, "left_semi")
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("_matched")))
    need = scalar_value(required.agg(F.count(F.lit(1))))
    all_keys = dividend.select(*keys).distinct()
    return (all_keys.join(matched, keys, "left")
            .filter(F.coalesce(F.col("_matched"), F.lit(0)) == need)
            .select(*keys))


def matched_requirements(dividend: DataFrame, required: DataFrame, key: str, value: str, group: str) -> DataFrame:
    """Division by many divisors at once: per ``group`` and ``key``, how many required values the key has.

    ``dividend`` holds (key, value) pairs and ``required`` (group, value) pairs; repeats in
    either count once. A key covers a group when ``matched`` equals the group's size; keys
    without any required value of a group are left out.
    """
    needed = required.select(group, value).where(F.col(value).isNotNull()).distinct()
    pairs = dividend.select(key, value).join(needed.select(value).distinct(), value, "left_semi").distinct()
    return pairs.join(needed, value).groupBy(group, key).agg(F.count(F.lit(1)).alias("matched"))
