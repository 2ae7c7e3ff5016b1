"""Scans of the raw extract folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import FIXED_TABLES, TABLES

# Rows of a large table that one task groups or sorts.
ROWS_PER_TASK = 250_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference pass)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a catalogue table that keeps the same rows at every data volume.

    No hint is attached: the planner broadcasts a side whose measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks it at run
    time) and falls back to a shuffle join above it. Catalogue tables fall far below
    the threshold, so their joins never shuffle the large side.
    """
    if name not in FIXED_TABLES:
        raise ValueError(f"{name} grows with the data; read it with read_table")
    return read_table(spark, base_dir, name)


def distinct_enrolments(spark: SparkSession, base_dir: str, *columns: str,
                         courses: DataFrame | None = None) -> DataFrame:
    """course_enrolments with exact repeats collapsed.

    Rows equal in (student, course) are copies, so de-duplicating on that pair is the
    same as de-duplicating whole rows, and the shuffle hashes on both columns, which
    spreads even the largest course over many tasks. ``courses`` (column ``course``) keeps
    only their enrolments, before anything is shuffled for de-duplication.
    """
    df = read_table(spark, base_dir, "course_enrolments")
    if courses is not None:
        df = df.join(courses.select("course"), "course", "left_semi")
    keep = list(dict.fromkeys(["student", "course", *columns]))
    return df.select(*keep).dropDuplicates(["student", "course"])


def spread(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` to a task for every ``ROWS_PER_TASK`` of about ``rows`` rows.

    What follows and groups by these columns then needs the same memory in each task however
    large the table is. Spark's own sizes are of packed bytes, of which narrow rows take few.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *columns)


def write_table(df: DataFrame, path: str, mode: str = "ignore") -> None:
    """Write a Parquet table: ``ignore`` creates it only if absent, ``overwrite`` replaces
    it, ``append`` adds rows."""
    df.write.mode(mode).parquet(path)


def read_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a written table back with its declared schema."""
    return spark.read.schema(schema).parquet(path)
