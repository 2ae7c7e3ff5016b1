"""Tables with one current row per key, kept as the rows that changed them.

Every run appends what it changes as Parquet files of its own, as many as the data needs, and
then one marker. The current row of a key is the latest one of all marked runs. A stopped run
has no marker and so changes nothing; running it again under its name replaces its files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType


def latest_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str], order: str,
                before: str | None = None) -> DataFrame:
    """Per key the row with the largest ``order``, then the largest other columns.

    Empty while no run is marked. ``before`` names a run to leave out.
    """
    full = StructType([*schema.fields, StructField("run", StringType())])
    try:
        marked = spark.read.schema("run string").option("basePath", f"{path}/done").parquet(f"{path}/done")
        rows = spark.read.schema(full).option("basePath", f"{path}/changes").parquet(f"{path}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        marked = marked.where(F.col("run") != before)
    rest = [c for c in schema.fieldNames() if c not in (*keys, order)]
    newest = rows.join(marked, "run", "left_semi").groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("row"))
    return newest.select(*keys, "row.*").select(*schema.fieldNames())


def add_changes(rows: DataFrame, path: str, run: str) -> None:
    """Append ``rows`` as the changes of ``run``, in place of any that it left before.

    Spark cuts and joins the files to its advisory partition size.
    """
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/changes/run={run}")
    rows.sparkSession.range(1).write.mode("overwrite").parquet(f"{path}/done/run={run}")


def merge_rows(rows: DataFrame, path: str, run: str, keys: list[str], order: str) -> None:
    """Upsert ``rows``: a row counts if the table has none of its key or only earlier ones.

    Rows that the table has already are not written again. Columns must be of types that sort.
    """
    rest = [c for c in rows.columns if c not in (*keys, order)]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("row"))
    current = latest_rows(rows.sparkSession, path, rows.schema, keys, order, before=run)
    held = current.select(*keys, F.struct(order, *rest).alias("held"))
    changed = newest.join(held, keys, "left").where(F.col("held").isNull() | (F.col("row") > F.col("held")))
    add_changes(changed.select(*keys, "row.*").select(*rows.columns), path, run)
