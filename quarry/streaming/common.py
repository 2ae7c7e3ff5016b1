"""Streaming sources and a result sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.session import STATE_CONF, session_settings
from quarry.sources.changes import add_changes, latest_rows
from quarry.sources.schemas import TABLES

# Landed bytes that one batch of a stream takes in.
BATCH_BYTES = 128 << 20


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table (one file or a folder of files) as a stream with its declared schema.

    Every batch costs a few seconds whatever it holds, so by default a batch takes files up to
    ``BATCH_BYTES`` together, and the number of batches follows the data, not its files.
    """
    reader = spark.readStream.schema(TABLES[name]).option("basePath", base.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet*")


def publish_updates(result: DataFrame, out_dir: str, keys: list[str], query_name: str) -> DataFrame:
    """Run an update-mode streaming aggregation over everything available; the published rows.

    Each batch appends only the keys that it changes, and the latest batch wins a key.
    Progress and aggregation state live in ``out_dir/checkpoint``; a restart resumes after the
    last finished batch, and a replayed batch replaces its own rows, so nothing is lost or
    counted twice.
    """
    path = f"{out_dir.rstrip('/')}/published"

    def publish(batch: DataFrame, batch_id: int):
        add_changes(batch.withColumn("batch", F.lit(batch_id).cast("long")), path, f"b{batch_id:012d}")

    with session_settings(result.sparkSession, STATE_CONF):  # a started query keeps its own copy
        query = (result.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint").queryName(query_name)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = StructType([*result.schema.fields, StructField("batch", LongType())])
    return latest_rows(result.sparkSession, path, schema, keys, "batch").drop("batch")
