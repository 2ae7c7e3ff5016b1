"""Numbering rows in order without gathering them in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import written


def number_rows(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, as the long column ``name``.

    Rows are dealt to tasks by ranges of the order, counted within each task, and raised by
    the rows of the tasks before it. Only one count per task reaches the driver. The counted
    rows are written to the shared work folder first, since a range is drawn from a sample
    and a second computation could draw another. Rows that tie keep the places they got.
    """
    counted = written(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("task"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias("place"),
    ), "numbered")
    rows = dict(counted.groupBy("task").count().collect())
    before = np.cumsum([0, *(rows.get(task, 0) for task in range(max(rows, default=0)))])
    return counted.select("row.*", (F.col("place") + F.get(F.lit(before), F.col("task"))).alias(name))
