"""Landed pages of the indicator service, flattened to observation rows.

A page's payload is JSON text ``[meta, [observation, ...]]``; an unknown indicator lands
as a one-element array holding a message. The array element is pulled out and parsed
inside the JVM, then exploded with its position, so every page is one task-local row
stream and no payload passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from quarry.functions.labels import year_prefix
from quarry.session import written

_LABELLED = StructType([StructField("id", StringType()), StructField("value", StringType())])

# Fields of one observation that the jobs read.
OBSERVATION = StructType([
    StructField("indicator", _LABELLED),
    StructField("country", _LABELLED),
    StructField("countryiso3code", StringType()),
    StructField("date", StringType()),
    StructField("value", DoubleType()),
])


def with_places(pages: DataFrame) -> DataFrame:
    """Pages with each row's place in the files that they are read from, as column ``place``."""
    if "place" in pages.columns:
        return pages
    return pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (fetch_id, page): a page landed twice is an exact copy and counts once.

    Payloads stay where they are read. Pages are grouped by key and place alone, which leaves
    the first place of each page that landed more than once; those are few, and are written so
    that the join knows their size. ``pages`` must come from files, or have ``place``.
    """
    pages = with_places(pages)
    repeated = pages.groupBy("fetch_id", "page").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    repeated = written(repeated.where("copies > 1").drop("copies"), "repeated-pages")
    kept = F.col("first").isNull() | (F.col("first") == F.col("place"))
    return pages.join(repeated, ["fetch_id", "page"], "left").where(kept).drop("first", "place")


def has_observations(payload: Column) -> Column:
    """True when the payload is a JSON array of more than one element."""
    return F.coalesce(F.json_array_length(payload) > 1, F.lit(False))


def observation_array(payload: Column) -> Column:
    """The observations of a payload as ``array<struct>``; NULL for an unknown indicator."""
    return F.when(has_observations(payload),
                  F.from_json(F.get_json_object(payload, "$[1]"), ArrayType(OBSERVATION)))


def first_label(payload: Column) -> Column:
    """The indicator label of the first observation, before any cleaning."""
    return F.get_json_object(payload, "$[1][0].indicator.value")


def observation_rows(pages: DataFrame, keep=("fetch_id", "page", "indicator_id")) -> DataFrame:
    """One row per observation of every distinct page, with its 0-based position ``pos``."""
    return parsed_observations(distinct_pages(pages), keep)


def parsed_observations(pages: DataFrame, keep=("fetch_id", "page", "indicator_id")) -> DataFrame:
    """One row per observation of every row of ``pages``."""
    exploded = pages.select(*keep, F.posexplode(observation_array(F.col("payload"))).alias("pos", "obs"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        F.col("obs.country.value").alias("country"), F.col("obs.date").alias("date"),
        year_prefix(F.col("obs.date")).alias("year"), F.col("obs.value").alias("value"))


def indicator_payload_scan(pages: DataFrame, first_year: int = 2012, last_year: int = 2017) -> DataFrame:
    """Raw observations (nulls and zeros kept) whose year lies in the range."""
    rows = observation_rows(pages)
    return rows.filter(F.col("year").between(first_year, last_year)).select(
        "fetch_id", "page", "pos", "indicator_id", "country", "date", "year", "value")


def clean_observations(rows: DataFrame, first_year: int = 2012, last_year: int = 2017,
                       keep_zero: bool = False) -> DataFrame:
    """Observations in the year range whose value is present (and non-zero unless kept)."""
    present = F.col("value").isNotNull()
    if not keep_zero:
        present = present & (F.col("value") != 0)
    return rows.filter(F.col("year").between(first_year, last_year) & present)
