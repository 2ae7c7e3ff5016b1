"""Indicator collections kept current as payload pages land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.indicators.collections import DEFAULT_IMPORT_TIME, CollectionStore
from quarry.session import new_work_dir
from quarry.sources.payloads import with_places
from quarry.streaming.common import stream_table


def collection_import_stream(spark: SparkSession, base: str, import_time: dt.datetime = DEFAULT_IMPORT_TIME,
                             out_dir: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Land pages batch by batch in a collection store and make collections of them once every
    available page is in; returns the status per requested indicator id.

    Each micro-batch is one committed store run named after the batch id, so a restart
    replays at most the unfinished batch and rewrites its folders: no collection or
    observation is created twice.
    """
    out = (out_dir or new_work_dir(spark, "collections-stream")).rstrip("/")
    store = CollectionStore(spark, f"{out}/store")

    def ingest(batch: DataFrame, batch_id: int):
        store.land(batch, f"s{batch_id:012d}")

    query = (with_places(stream_table(spark, base, "indicator_pages", max_files_per_trigger)).writeStream
             .foreachBatch(ingest).option("checkpointLocation", f"{out}/checkpoint")
             .queryName("collection_import").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.settle(import_time)
