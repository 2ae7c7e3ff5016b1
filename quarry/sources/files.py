"""Delimited text files: CSV with a header, and tab-separated bulk files with \\N for NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker of a NULL field in a tab-separated bulk file.
TSV_NULL = "\\N"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header and quoted cells (doubled quotes inside quotes).

    ``multi_line`` allows line breaks inside quoted cells; such files cannot be split, so
    parallelism then comes from the number of files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write CSV with a header, quoting as needed, keeping leading and trailing spaces.

    As in the usual CSV convention, an empty text value and NULL both read back as NULL.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def _escape(c: Column) -> Column:
    c = F.regexp_replace(c, r"\\", r"\\\\")
    for raw, esc in (("\t", r"\\t"), ("\n", r"\\n"), ("\r", r"\\r")):
        c = F.regexp_replace(c, raw, esc)
    return c


def _unescape(c: Column) -> Column:
    c = F.regexp_replace(c, r"\\\\", "\u0000")
    for esc, raw in ((r"\\t", "\t"), (r"\\n", "\n"), (r"\\r", "\r")):
        c = F.regexp_replace(c, esc, raw)
    return F.regexp_replace(c, "\u0000", r"\\")


def tsv_write(df: DataFrame, path: str) -> None:
    """Write rows as tab-separated text: NULL as \\N, backslash, tab and line breaks escaped."""
    text = [F.coalesce(_escape(F.col(c).cast("string")), F.lit(TSV_NULL)).alias(c) for c in df.columns]
    df.select(F.concat_ws("\t", *text).alias("line")).write.mode("overwrite").text(path)


def tsv_bulk_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load tab-separated rows into a typed table: \\N is NULL, text keeps leading zeros.

    Every field is read as text, unescaped, then cast to its declared type, so a code
    like ``0007`` stays text and numbers are parsed only where the schema says so. An empty
    field is empty text, not NULL.
    """
    fields = F.split("value", "\t", -1)
    text = [F.try_element_at(fields, F.lit(k + 1)) for k in range(len(schema.fields))]
    return spark.read.text(path).select(*[
        F.when(t != TSV_NULL, _unescape(t)).cast(f.dataType).alias(f.name)
        for t, f in zip(text, schema.fields, strict=True)
    ])
