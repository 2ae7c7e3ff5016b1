"""Constraint checks and result reconciliation as scans that return their findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, from one aggregate scan."""
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("null_rows")) for c in columns]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (rows with a NULL key part ignored), with surplus rows."""
    present = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    groups = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("repeated_keys"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows")).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "repeated_keys", "surplus_rows")


def orphan_count(child_values: DataFrame, parent_keys: DataFrame, child: str, parent: str) -> DataFrame:
    """(child, parent, orphan_rows): non-NULL child values (one column) matching no parent key."""
    value = child_values.columns[0]
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(value)).distinct()
    # Rows are counted per value first (partially, before any shuffle), so a value held by
    # a large share of the rows reaches the anti-join as a single row.
    per_value = child_values.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_value.join(keys, value, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows")).select(
        F.lit(child).alias("child"), F.lit(parent).alias("parent"), "orphan_rows")


def rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, violations): rows where a rule is false; a NULL outcome passes."""
    stats = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    rows = [F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
            for i, name in enumerate(rules)]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def broken_rules(checks: dict[str, Column]) -> Column:
    """Names of the checks a row fails (a check is a Column that is true when the row is bad)."""
    return F.filter(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks.items()]),
                    lambda x: x.isNotNull())


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Cast columns to the declared types (``try_cast``: bad values become NULL) and add
    omitted columns with their declared default (NULL when none is declared)."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def result_diff(result: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two results as distinct row sets, matching columns by position.

    One row: n_excess (distinct result rows not expected), n_missing (expected rows not
    returned) and a verdict: correct, too many result tuples, missing result tuples, or
    incorrect result tuples when both differ.
    """
    expected = expected.toDF(*result.columns)
    excess = result.subtract(expected).select(F.lit(1).alias("e"), F.lit(0).alias("m"))
    missing = expected.subtract(result).select(F.lit(0).alias("e"), F.lit(1).alias("m"))
    both = excess.unionByName(missing).agg(F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("n_excess"),
                                           F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("n_missing"))
    verdict = (F.when((F.col("n_excess") == 0) & (F.col("n_missing") == 0), F.lit("correct"))
               .when(F.col("n_missing") == 0, F.lit("too many result tuples"))
               .when(F.col("n_excess") == 0, F.lit("missing result tuples"))
               .otherwise(F.lit("incorrect result tuples")))
    return both.select("n_excess", "n_missing", verdict.alias("result"))


def scalar_check(result: DataFrame, expected) -> DataFrame:
    """Compare a one-value result with an expected value (a literal or a one-value
    DataFrame), NULL-safe: ``correct`` or ``incorrect result``. Several rows are never correct."""
    got = result.select(F.col(result.columns[0]).cast("string").alias("v"), F.lit(True).alias("_got"))
    if isinstance(expected, DataFrame):
        want = expected.select(F.col(expected.columns[0]).cast("string").alias("v"), F.lit(False).alias("_got"))
    else:
        want = result.sparkSession.createDataFrame(
            [(None if expected is None else str(expected), False)], "v string, _got boolean")
    both = got.unionByName(want).agg(F.first(F.when(F.col("_got"), F.col("v")), True).alias("value"),
                                     F.first(F.when(~F.col("_got"), F.col("v")), True).alias("expected"),
                                     F.count_if("_got").alias("rows"), F.count_if(~F.col("_got")).alias("wanted"))
    same = F.col("value").eqNullSafe(F.col("expected")) & (F.greatest("rows", "wanted") <= 1)
    return both.select("value", "expected", F.when(same, F.lit("correct")).otherwise(F.lit("incorrect result")).alias("result"))
