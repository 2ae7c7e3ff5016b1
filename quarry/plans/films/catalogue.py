"""The film catalogue as typed tables: films, one table per nested list, and broken cells.

Every literal cell is parsed once, into a written step that holds the lists of each film;
the tables are then cut from it, each reading only its own list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import parse_date
from quarry.functions.literals import parse_literal_list
from quarry.session import new_work_dir, written
from quarry.sources.files import csv_scan
from quarry.sources.schemas import TABLES
from quarry.sources.tables import read_table, write_table

# The nested lists of each file and the declared fields of their records.
LISTS = {
    "movies": {
        "genres": {"id": "bigint", "name": "string"},
        "production_companies": {"id": "bigint", "name": "string"},
        "production_countries": {"iso_3166_1": "string", "name": "string"},
        "spoken_languages": {"iso_639_1": "string", "name": "string"},
    },
    "credits": {
        "cast": {"cast_id": "bigint", "character": "string", "credit_id": "string", "gender": "int", "name": "string",
                 "order": "int", "profile_path": "string"},
        "crew": {"department": "string", "job": "string", "name": "string", "adult": "boolean"},
    },
}


def parsed_lists(table: DataFrame, lists: dict[str, dict[str, str]]) -> DataFrame:
    """Per film its parsed lists, and the cells that are no valid list as ``broken``."""
    raw = {name: f"raw {name}" for name in lists}
    cells = table.select("id", *[F.col(name).alias(alias) for name, alias in raw.items()])
    parsed = cells.select("*", *[
        parse_literal_list(F.col(f"`{raw[name]}`"), *fields, truths=tuple(f for f, kind in fields.items() if kind == "boolean"))
        .alias(name) for name, fields in lists.items()])
    broken = [F.when(F.col(f"`{alias}`").isNotNull() & F.col(name).isNull(),
                     F.struct(F.lit(name).alias("column_name"), F.col(f"`{alias}`").alias("cell"))) for name, alias in raw.items()]
    return written(parsed.select("id", *lists, F.array_compact(F.array(*broken)).alias("broken")), "parsed-lists")


def load_catalogue(movies: DataFrame, credits: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the typed tables under ``out_dir`` and return their paths; earlier ones are replaced.

    ``films`` has a row per film with a real date; each list a row per record with ``film``,
    its 0-based ``position`` and its own fields (NULL where a value doesn't fit its type);
    ``quarantine`` a row per broken cell with film, column and text.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("films", *LISTS["movies"], *LISTS["credits"], "quarantine")}
    films = movies.drop(*LISTS["movies"]).withColumn("release_date", parse_date("release_date"))
    write_table(films, paths["films"], "overwrite")
    broken = []
    for table, lists in ((movies, LISTS["movies"]), (credits, LISTS["credits"])):
        parsed = parsed_lists(table, lists)
        broken.append(parsed.select(F.col("id").alias("film"), F.explode("broken").alias("b")).select("film", "b.*"))
        for name, fields in lists.items():
            rows = parsed.select(F.col("id").alias("film"), F.posexplode(name).alias("position", "record"))
            typed = [F.col(f"record.{f}").try_cast(kind).alias(f) for f, kind in fields.items()]
            write_table(rows.select("film", "position", *typed), paths[name], "overwrite")
    write_table(broken[0].unionByName(broken[1]), paths["quarantine"], "overwrite")
    return paths


def film_catalogue_load(spark: SparkSession, base: str, out_dir: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Load the film and credit files and return the names in all lists, by film and position.

    ``file_format`` is ``parquet``, or ``csv`` for files ``<table>.csv`` with a header and quoted cells.
    """
    movies, credits = (
        csv_scan(spark, f"{base.rstrip('/')}/{name}.csv", TABLES[name]) if file_format == "csv" else read_table(spark, base, name)
        for name in LISTS
    )
    paths = load_catalogue(movies, credits, out_dir or new_work_dir(spark, "catalogue"))
    names = [spark.read.parquet(paths[name]).select(F.col("film").alias("id"), F.lit(name).alias("list"), "position", "name")
             for lists in LISTS.values() for name in lists]
    return reduce(DataFrame.unionByName, names)
