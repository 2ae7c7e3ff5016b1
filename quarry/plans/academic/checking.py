"""Result checking and loading jobs: keyed merge, conforming, TSV round trips, report checks."""

from __future__ import annotations

import uuid
from functools import reduce
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import quality as checks
from quarry.plans.academic import records, reports
from quarry.session import new_work_dir
from quarry.sources.changes import latest_rows, merge_rows
from quarry.sources.files import tsv_bulk_load as load_tsv
from quarry.sources.files import tsv_write
from quarry.sources.schemas import ACADEMIC_TABLES, COURSE_ENROLMENTS, TABLES
from quarry.sources.tables import read_table, table_path

# The reports checked by the suite, with default parameters.
SUITE_REPORTS = [
    "rooms_used_by_subject", "staff_who_taught_student", "students_co_enrolled", "programs_by_intl_share",
    "courses_highest_min_mark", "enrolment_headcounts", "deans_with_teaching", "popular_subjects",
    "unit_peak_intl_year", "top_students_by_average", "academic_standing", "subject_pass_rates",
]


def course_enrolments_merge(spark: SparkSession, base: str, table_path_out: str | None = None) -> DataFrame:
    """Upsert the delivered enrolment rows into a table keyed by student and course, and return it.

    Per key the row with the latest ``recorded_at`` is current. Delivering rows again to the
    same ``table_path_out`` changes nothing.
    """
    path, keys = table_path_out or new_work_dir(spark, "enrolments-keyed"), ["student", "course"]
    merge_rows(read_table(spark, base, "course_enrolments"), path, uuid.uuid4().hex, keys, "recorded_at")
    return latest_rows(spark, path, COURSE_ENROLMENTS, keys, "recorded_at")


# Defaults filled for columns a loaded file omits.
DECLARED_DEFAULTS = {"affiliations": {"isprimary": False}, "object_groups": {"negated": False}}


def conform_to_schema(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine tables conformed to their declared schemas and report, per declared
    column: stored type, values that fail the cast (they become NULL) and whether the
    column was missing and filled with its declared default. One aggregate scan per table."""
    parts, out = [], (out_dir or new_work_dir(spark, "conformed")).rstrip("/")
    for name in ACADEMIC_TABLES:
        stored = spark.read.parquet(table_path(base, name))
        declared: StructType = TABLES[name]
        conformed_table(spark, base, name).write.mode("overwrite").parquet(f"{out}/{name}")
        stored_types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
        failures = []
        for f in declared.fields:
            if f.name in stored_types:
                raw = F.col(f.name)
                failures.append(F.count_if(raw.isNotNull() & raw.try_cast(f.dataType).isNull()).alias(f.name))
            else:
                failures.append(F.lit(0).cast("long").alias(f.name))
        stats = stored.agg(*failures)
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("declared_type"),
                         F.lit(stored_types.get(f.name)).alias("stored_type"),
                         F.col(f.name).cast("long").alias("cast_failures"),
                         F.lit(f.name not in stored_types).alias("filled_default")) for f in declared.fields]
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def conformed_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table as stored, cast to its declared types with omitted columns defaulted."""
    stored = spark.read.parquet(table_path(base, name))
    return checks.conform(stored, TABLES[name], DECLARED_DEFAULTS.get(name))


def tsv_bulk_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of expected-result rows through a tab-separated bulk file.

    The program share report (codes with leading zeros) is written as TSV with \\N for
    NULL, then bulk-loaded back into its typed schema.
    """
    path = f"{(out_dir or new_work_dir(spark, 'tsv')).rstrip('/')}/program_intl_shares.tsv"
    rows = records.program_intl_shares(spark, base)
    tsv_write(rows, path)
    return load_tsv(spark, path, rows.schema)


def register_views(spark: SparkSession, base: str) -> None:
    """Register the nine enrolment tables as temporary views under their own names."""
    for name in ACADEMIC_TABLES:
        read_table(spark, base, name).createOrReplaceTempView(name)


def expected_sql(name: str) -> str:
    """Independent Spark SQL statement of what a report returns."""
    return resources.files("quarry.plans.academic.expected").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def check_report(spark: SparkSession, base: str, name: str, expected_dir: str | None = None) -> DataFrame:
    """(test, n_excess, n_missing, result) for one report against its expected rows.

    Expected rows come from ``expected_dir/<name>.tsv`` (tab-separated, \\N for NULL,
    loaded with the report's own column types) when a folder is given, else from an
    independent SQL statement of the report over the same tables.
    """
    got = getattr(reports, name)(spark, base)
    if expected_dir is not None:
        expected = load_tsv(spark, f"{expected_dir.rstrip('/')}/{name}.tsv", got.schema)
    else:
        register_views(spark, base)
        expected = spark.sql(expected_sql(name))
    return checks.result_diff(got, expected).select(F.lit(name).alias("test"), "*")


def write_expected(spark: SparkSession, base: str, expected_dir: str) -> None:
    """Write each report's current rows as ``<name>.tsv``, to serve as expected results later."""
    for name in SUITE_REPORTS:
        tsv_write(getattr(reports, name)(spark, base), f"{expected_dir.rstrip('/')}/{name}.tsv")


def academic_report_suite(spark: SparkSession, base: str, expected_dir: str | None = None) -> DataFrame:
    """Run the twelve reports with default parameters and check each against its expected
    rows, as distinct row sets compared by position. A report whose tables or expected rows
    are missing gets the verdict ``missing input``; the others still run."""
    def verdict(name: str) -> DataFrame:
        try:
            return check_report(spark, base, name, expected_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([(name, None, None, "missing input")],
                                         "test string, n_excess long, n_missing long, result string")

    return reduce(lambda a, b: a.unionByName(b), map(verdict, SUITE_REPORTS))


def result_diff(spark: SparkSession, base: str, name: str = "top_students_by_average") -> DataFrame:
    """Verdict of one report against its expected rows: excess and missing distinct rows."""
    return check_report(spark, base, name)


def scalar_result_check(spark: SparkSession, base: str) -> DataFrame:
    """Check one scalar: the program headcount of the enrolment report against a direct count."""
    register_views(spark, base)
    got = reports.enrolment_headcounts(spark, base).select("num3")
    expected = spark.sql("SELECT COUNT(DISTINCT student) FROM program_enrolments pe "
                         "JOIN programs pr ON pr.id = pe.program JOIN semesters se ON se.id = pe.semester "
                         "WHERE se.year = 2010 AND se.term = 'S1' AND pr.code = '3978'")
    return checks.scalar_check(got, expected)
