"""What changed between one fetch of an indicator and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.indicators.collections import is_invalid_id
from quarry.sources.payloads import has_observations, parsed_observations
from quarry.sources.tables import read_table


def complete_fetches(pages: DataFrame) -> DataFrame:
    """Fetches of which every page landed with observations, each with the ones before and after it.

    Columns: fetch_id, indicator_id, previous_fetch_id, next_fetch_id. The window holds one
    short row per fetch of an indicator.
    """
    landed = pages.where(has_observations(F.col("payload")) & (F.col("page") >= 1)).groupBy("fetch_id", "page").agg(
        F.first(F.when(F.col("page") == 1, F.struct("indicator_id", "fetched_at", "pages"))).alias("head"))
    heads = landed.where("page = 1").select("fetch_id", "head.*").where(~is_invalid_id(F.col("indicator_id")))
    needed = F.greatest("pages", F.lit(1))
    whole = (
        landed.select("fetch_id", "page").join(heads, "fetch_id").where(F.col("page") <= needed)
        .groupBy("fetch_id", "indicator_id", "fetched_at", "pages").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == needed))
    order = Window.partitionBy("indicator_id").orderBy("fetched_at", "fetch_id")
    return whole.select("fetch_id", "indicator_id", F.lag("fetch_id").over(order).alias("previous_fetch_id"),
                        F.lead("fetch_id").over(order).alias("next_fetch_id"))


def revisions(pages: DataFrame) -> DataFrame:
    """Values that differ from those of the indicator's previous complete fetch.

    Each observation counts as a new value of its own fetch and as an old value of the next, so
    both meet in one aggregation and every payload is parsed once. Of several observations for
    a country and date the first counts; copies of a page therefore change nothing.
    """
    own = F.when(F.col("previous_fetch_id").isNotNull(), F.struct(
        F.col("fetch_id").alias("at"), F.col("previous_fetch_id").alias("before"), F.lit(True).alias("new")))
    later = F.when(F.col("next_fetch_id").isNotNull(), F.struct(
        F.col("next_fetch_id").alias("at"), F.col("fetch_id").alias("before"), F.lit(False).alias("new")))
    compared = (
        complete_fetches(pages).withColumn("uses", F.array_compact(F.array(own, later))).where(F.size("uses") > 0)
        .select("fetch_id", F.col("indicator_id").alias("indicator"), "uses"))
    rows = parsed_observations(pages.join(compared, "fetch_id"), keep=("indicator", "page", "uses"))
    known = rows.where("country IS NOT NULL AND date IS NOT NULL").withColumn("use", F.explode("uses"))

    def first(side):
        return F.min_by("value", F.when(side, F.struct("page", "pos")))

    values = known.groupBy(
        F.col("indicator").alias("indicator_id"), F.col("use.at").alias("fetch_id"), F.col("use.before").alias("previous_fetch_id"),
        "country", "date",
    ).agg(first(~F.col("use.new")).alias("old_value"), first(F.col("use.new")).alias("new_value"))
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def indicator_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every published value that a later fetch of its indicator changed, added or withdrew."""
    return revisions(read_table(spark, base, "indicator_pages"))
