"""Prepared films: join, clean, derive success impact, scale popularity, flatten cast, reformat dates.

The whole preparation is one lazy plan: a join of movies and credits on ``id``, narrow
column expressions, two scalar aggregates for the popularity bounds, and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.labels import parse_date
from quarry.functions.literals import parse_literal_list, sorted_field_text
from quarry.operators.relational import natural_join, scalar_value
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

# Columns of the prepared film table, in output order.
PREPARED_COLUMNS = [
    "success_impact", "id", "title", "popularity", "cast", "crew", "budget", "genres",
    "original_language", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "vote_average", "vote_count",
]

# Free-text columns that the prepared table drops.
DROPPED_COLUMNS = ("homepage", "overview", "tagline")


def joined_films(spark: SparkSession, base: str) -> DataFrame:
    """movies inner-joined to credits on id (films or credits without a partner drop out)."""
    movies = read_table(spark, base, "movies").drop(*DROPPED_COLUMNS)
    return natural_join(movies, read_table(spark, base, "credits"), on=["id"])


def drop_zero_budget(df: DataFrame, column: str = "budget") -> DataFrame:
    """Remove rows whose budget is 0; a missing budget stays."""
    return df.filter(~F.col(column).eqNullSafe(0))


def success_impact(revenue: str = "revenue", budget: str = "budget") -> Column:
    """(revenue - budget) / budget as a double; NULL when either is NULL or budget is 0."""
    return F.try_divide((F.col(revenue) - F.col(budget)).cast("double"), F.col(budget).cast("double"))


def prepared_films(spark: SparkSession, base: str) -> DataFrame:
    """Joined films without zero budgets, with success_impact added (source columns as stored)."""
    return drop_zero_budget(joined_films(spark, base)).withColumn("success_impact", success_impact())


def minmax_scaled(df: DataFrame, column: str, scale: float = 100.0) -> Column:
    """((x - min) / (max - min)) * scale over the whole frame; NULL when max equals min.

    The bounds are two scalar aggregates of the frame, computed once and inlined as
    values, so no row needs a join to see them.
    """
    lo = scalar_value(df.agg(F.min(column)))
    hi = scalar_value(df.agg(F.max(column)))
    return F.try_divide(F.col(column) - lo, hi - lo) * F.lit(scale)


def film_prepare(spark: SparkSession, base: str) -> DataFrame:
    """The prepared film table, newest release first (unknown dates last), then by id."""
    films = prepared_films(spark, base)
    scaled = minmax_scaled(films, "popularity")
    ordered = films.select(
        "*",
        F.when(scaled.isNotNull(), scaled.cast("smallint")).alias("_popularity"),
        parse_date("release_date").alias("_date"),
    ).orderBy(F.col("_date").desc_nulls_last(), F.col("id"))
    # The cast is parsed after the sort: the range partitioner samples the sort's input,
    # and keeping the parse above it means each cell is parsed once, in parallel tasks.
    parsed = ordered.withColumn("_cast_records", parse_literal_list("cast", "character"))
    return parsed.select(
        *[F.col("_popularity").alias("popularity") if c == "popularity"
          else sorted_field_text("_cast_records", "character").alias("cast") if c == "cast"
          else F.date_format("_date", "dd/MM/yyyy").alias("release_date") if c == "release_date"
          else F.col(c) for c in PREPARED_COLUMNS])


def film_prepare_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined films as CSV and the prepared table, then return that table's rows in order."""
    paths = write_film_outputs(spark, base, out_dir or new_work_dir(spark, "films"))
    date = F.to_date("release_date", "dd/MM/yyyy")
    return spark.read.parquet(paths["prepared"]).orderBy(date.desc_nulls_last(), "id")


def write_film_outputs(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write the joined films as CSV (header, no row-number column) and the prepared table.

    Returns the written paths. Each output replaces an earlier run's output.
    """
    joined_path = f"{out_dir.rstrip('/')}/joined_films_csv"
    prepared_path = f"{out_dir.rstrip('/')}/prepared_films"
    (read_table(spark, base, "movies").join(read_table(spark, base, "credits"), "id")
     .write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(joined_path))
    film_prepare(spark, base).write.mode("overwrite").parquet(prepared_path)
    return {"joined_csv": joined_path, "prepared": prepared_path}

