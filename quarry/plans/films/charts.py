"""Chart tables and summaries over the prepared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.labels import parse_date
from quarry.functions.literals import first_record_field, parse_literal_list, sorted_field_text, split_tokens
from quarry.functions.numeric import rounded_share
from quarry.operators.relational import scalar_value
from quarry.plans.films.prepare import joined_films, minmax_scaled, prepared_films
from quarry.sources.tables import read_table


def with_tokens(df: DataFrame, column: str, field: str = "name", out: str = "_tokens") -> DataFrame:
    """Add the tokens of a literal list column: field values sorted, joined with ',' and
    split again on ','. The parsed records and the joined text are separate columns, so
    each is computed once per row."""
    return (df.withColumn("_records", parse_literal_list(column, field))
            .withColumn("_joined", sorted_field_text("_records", field))
            .withColumn(out, split_tokens("_joined"))
            .drop("_records", "_joined"))


def mention_counts(df: DataFrame, column: str, label: str, count_name: str = "count") -> DataFrame:
    """Per distinct token of a literal list column, the number of mentions."""
    return (with_tokens(df, column).select(F.explode("_tokens").alias(label))
            .groupBy(label).agg(F.count(F.lit(1)).alias(count_name)))


def film_genre_share(spark: SparkSession, base: str) -> DataFrame:
    """Genre mentions over prepared films with each genre's share of all mentions (pie data)."""
    counts = mention_counts(prepared_films(spark, base), "genres", "genre")
    total = scalar_value(counts.agg(F.sum("count")))
    return counts.withColumn("pct", rounded_share(F.col("count"), total, 1)).orderBy("genre")


def film_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Prepared films per production country token (bar chart data)."""
    return mention_counts(prepared_films(spark, base), "production_countries", "country").orderBy("country")


def film_top_by_characters(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k titles with the most cast character tokens, pooling films that share a title."""
    films = prepared_films(spark, base).filter(F.col("title").isNotNull())
    per_title = (with_tokens(films, "cast", "character").select("title", F.size("_tokens").alias("n"))
                 .groupBy("title").agg(F.sum("n").alias("characters"))
                 .filter(F.col("characters") > 0))
    order = [F.col("characters").desc(), F.col("title")]
    top = per_title.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "title", "characters")


def film_scatter_by_original_language(spark: SparkSession, base: str) -> DataFrame:
    """Scatter points (vote average, success impact) per prepared film, by original language."""
    return (prepared_films(spark, base).filter(F.col("original_language").isNotNull())
            .select("id", "original_language", "vote_average", "success_impact"))


def film_scatter_by_spoken_language(spark: SparkSession, base: str) -> DataFrame:
    """The same points labelled by the first spoken language in source order."""
    films = prepared_films(spark, base).withColumn(
        "_records", parse_literal_list("spoken_languages", "name")).withColumn(
        "language", first_record_field("_records", "name"))
    return films.filter(F.col("language").isNotNull()).select("id", "language", "vote_average", "success_impact")


def film_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows, non-null count, min, max and mean of budget, success impact and scaled popularity.

    A fourth row, ``joined``, gives the join size before the budget filter.
    """
    films = prepared_films(spark, base)
    films = films.withColumn("scaled_popularity", minmax_scaled(films, "popularity"))
    measures = {"budget": "budget", "success_impact": "success_impact", "popularity": "scaled_popularity"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, col in measures.items():
        aggs += [F.count(col).alias(f"{name}__n"), F.min(col).cast("double").alias(f"{name}__min"),
                 F.max(col).cast("double").alias(f"{name}__max"), F.avg(col).alias(f"{name}__mean")]
    stats = films.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("measure"), F.col("rows").alias("rows"),
                     F.col(f"{name}__n").alias("non_null"), F.col(f"{name}__min").alias("min"),
                     F.col(f"{name}__max").alias("max"), F.col(f"{name}__mean").alias("mean"))
            for name in measures]
    joined_rows = scalar_value(joined_films(spark, base).agg(F.count(F.lit(1))))
    rows.append(F.struct(F.lit("joined").alias("measure"), joined_rows.alias("rows"),
                         F.lit(None).cast("long").alias("non_null"), F.lit(None).cast("double").alias("min"),
                         F.lit(None).cast("double").alias("max"), F.lit(None).cast("double").alias("mean")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def film_language_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per original language: prepared films, mean vote average and mean success impact."""
    return (prepared_films(spark, base).filter(F.col("original_language").isNotNull())
            .groupBy("original_language").agg(F.count(F.lit(1)).alias("films"),
                                              F.avg("vote_average").alias("mean_vote"),
                                              F.avg("success_impact").alias("mean_impact")))


def film_genre_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Genre mentions per release year over prepared films (unparsed dates left out)."""
    films = prepared_films(spark, base).withColumn("year", F.year(parse_date("release_date")))
    return (with_tokens(films.filter(F.col("year").isNotNull()), "genres")
            .select(F.explode("_tokens").alias("genre"), "year")
            .groupBy("genre", "year").agg(F.count(F.lit(1)).alias("mentions")))


def film_release_decades(spark: SparkSession, base: str) -> DataFrame:
    """Per release decade: prepared films, mean vote average and mean success impact."""
    year = F.year(parse_date("release_date"))
    return (prepared_films(spark, base).withColumn("decade", (year - year % 10).cast("int"))
            .filter(F.col("decade").isNotNull())
            .groupBy("decade").agg(F.count(F.lit(1)).alias("films"), F.avg("vote_average").alias("mean_vote"),
                                   F.avg("success_impact").alias("mean_impact")))


def film_success_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per original language, the least-squares line of success impact on vote average."""
    points = (prepared_films(spark, base)
              .filter(F.col("original_language").isNotNull() & F.col("vote_average").isNotNull()
                      & F.col("success_impact").isNotNull()))
    return points.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("success_impact", "vote_average").alias("slope"),
        F.regr_intercept("success_impact", "vote_average").alias("intercept"))


# Nested literal columns of each film table.
LITERAL_COLUMNS = {
    "movies": ["genres", "production_companies", "production_countries", "spoken_languages"],
    "credits": ["cast", "crew"],
}


def film_literal_audit(spark: SparkSession, base: str) -> DataFrame:
    """Null, empty and malformed Python-literal cells, and record totals, per nested column."""
    parts = []
    for table, columns in LITERAL_COLUMNS.items():
        df = read_table(spark, base, table)
        aggs = []
        df = df.select(*[F.col(c) for c in columns], *[parse_literal_list(c, "name").alias(f"_p_{c}") for c in columns])
        for c in columns:
            parsed = F.col(f"_p_{c}")
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                     F.count_if(F.size(parsed) == 0).alias(f"{c}__empty"),
                     F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
                     F.coalesce(F.sum(F.size(parsed)), F.lit(0)).cast("long").alias(f"{c}__records")]
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit(f"{table}.{c}").alias("column_name"), F.col(f"{c}__null").alias("null_cells"),
                         F.col(f"{c}__empty").alias("empty_cells"), F.col(f"{c}__bad").alias("malformed_cells"),
                         F.col(f"{c}__records").alias("records")) for c in columns]
        parts.append(stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1])
