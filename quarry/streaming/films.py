"""Genre mention counts kept current as movie files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.films.charts import with_tokens
from quarry.session import new_work_dir
from quarry.streaming.common import publish_updates, stream_table


def genre_mentions(movies: DataFrame) -> DataFrame:
    """Streaming genre token counts over every movie row (no join, no budget filter)."""
    return (with_tokens(movies.select("genres"), "genres").select(F.explode("_tokens").alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("mentions")))


def film_genre_counts_stream(spark: SparkSession, base: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running genre mention counts over the movie files; returns the latest published counts."""
    out = out_dir or new_work_dir(spark, "genre-stream")
    stream = stream_table(spark, base, "movies", max_files_per_trigger)
    return publish_updates(genre_mentions(stream), out, ["genre"], "genre_counts")
