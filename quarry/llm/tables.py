"""Helpers that the text operators share: written steps, ordered buckets, files of bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_work_dir


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_bounds(df: DataFrame, key: str, buckets: int) -> np.ndarray:
    """Values of the integer column ``key`` that start each of at most ``buckets`` even ranges.

    Every bound is a value that occurs, and the first is the smallest. At most ``buckets``
    values reach the driver. Empty when no row has a key.
    """
    shares = [i / buckets for i in range(1, buckets)] or [0.0]
    least, inner = df.agg(
        F.min(key), F.percentile_approx(key, shares, max(10_000, 20 * buckets))
    ).first()
    return np.array([] if least is None else sorted({least, *inner}), dtype=np.int64)


def write_files(df: DataFrame, path: str, last_byte: str = "\n") -> None:
    """Write each row's ``content`` (binary) as one file of exactly those bytes.

    The other columns name the file's folder (``column=value``), so a reader gets them back
    without opening it. Spark's own writer commits the files, so any store that Spark can
    write works and a lost executor leaves nothing half written. That writer ends a row with
    a separator; the content must end with ``last_byte``, which takes its place.
    """
    names = [c for c in df.columns if c != "content"]
    body = F.expr("substring(content, 1, length(content) - 1)").cast("string").alias("body")
    (df.select(*names, body).write.partitionBy(*names)
     .option("encoding", "ISO-8859-1").option("lineSep", last_byte)
     .option("maxRecordsPerFile", 1).text(path))


def read_files(spark: SparkSession, path: str | list[str], **names: str) -> DataFrame:
    """The files of ``write_files``: folder columns with their given types, then ``content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    keys = [F.regexp_extract("path", f"/{n}=([^/]+)", 1).cast(t).alias(n) for n, t in names.items()]
    return files.select(*keys, "content")
