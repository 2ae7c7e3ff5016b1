"""Indicator collections built from landed payload pages.

A collection is one requested indicator, created from its earliest fetch whose first
page holds observations. Its stored observations are the in-range, non-empty values of
every page of that fetch, in page then array order.

Two ways to use this module:

* pure plans (``define_collections`` and the ``*_of`` functions) derive the catalog and
  observations from the pages as DataFrames, without writing anything;
* a ``CollectionStore`` keeps them as append-only Parquet datasets so repeated imports
  and deletes behave like a catalog service: an indicator is created once, ids rise and
  are never reused, and a stopped run leaves nothing half visible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from quarry.functions.labels import concat_label, timestamp_iso
from quarry.operators.numbering import number_rows
from quarry.operators.ranking import first_by_order
from quarry.operators.relational import scalar_value
from quarry.session import new_work_dir
from quarry.sources.payloads import (
    clean_observations, distinct_pages, first_label, has_observations, observation_rows,
    parsed_observations, with_places,
)
from quarry.sources.tables import read_table

# Creation time stamped on collections when the caller gives none, so reruns reproduce.
DEFAULT_IMPORT_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Years of observations kept in a collection.
FIRST_YEAR, LAST_YEAR = 2012, 2017

# Catalog row of a collection; ``previous_id`` is the collection that it replaced, if any.
CATALOG_SCHEMA = StructType([
    StructField("id", LongType()), StructField("indicator", StringType()), StructField("label", StringType()),
    StructField("creation_time", TimestampType()), StructField("fetch_id", LongType()),
    StructField("fetched_at", TimestampType()), StructField("previous_id", LongType()),
])

# Stored observation; ``position`` numbers a collection's observations from 1 in stored
# order, which is (page, pos): the page and the 0-based place in that page's array.
OBSERVATION_SCHEMA = StructType([
    StructField("collection_id", LongType()), StructField("position", LongType()),
    StructField("country", StringType()), StructField("year", IntegerType()), StructField("value", DoubleType()),
    StructField("page", IntegerType()), StructField("pos", IntegerType()),
])

# One landed page of a stream; ``opens`` marks a first page that holds observations.
LANDED_SCHEMA = StructType([
    StructField("fetch_id", LongType()), StructField("page", IntegerType()), StructField("indicator_id", StringType()),
    StructField("fetched_at", TimestampType()), StructField("label", StringType()), StructField("opens", BooleanType()),
])

# Cleaned observation of a landed page, not yet bound to a collection.
READING_SCHEMA = StructType([
    StructField("fetch_id", LongType()), StructField("page", IntegerType()), StructField("pos", IntegerType()),
    StructField("country", StringType()), StructField("year", IntegerType()), StructField("value", DoubleType()),
])

COMMIT_SCHEMA = StructType([StructField("committed_at", TimestampType())])

TOMBSTONE_SCHEMA = StructType([StructField("id", LongType())])

REPORT_COLUMNS = ["indicator_id", "status", "id", "uri", "creation_time", "label", "n_observations"]


def is_invalid_id(c: Column) -> Column:
    """An empty or white-space-only requested id, or one ending with '?'."""
    return c.rlike(r"(?U)^\s*$") | c.endswith("?")


def collection_uri(id_col: Column) -> Column:
    return concat_label("/collections/", id_col.cast("string"))


@dataclass
class ImportPlan:
    report: DataFrame
    catalog: DataFrame
    observations: DataFrame


def landed_pages(pages: DataFrame) -> DataFrame:
    """What a catalog needs to know of each page, without its payload."""
    opens = (F.col("page") == 1) & has_observations(F.col("payload"))
    return pages.select("fetch_id", "page", "indicator_id", "fetched_at",
                        F.when(opens, first_label(F.col("payload"))).alias("label"), opens.alias("opens"))


def new_collections(landed: DataFrame, import_time: dt.datetime = DEFAULT_IMPORT_TIME,
                    known: DataFrame | None = None, first_id: Column | int = 1) -> DataFrame:
    """Catalog rows of the requested indicators that become new collections.

    Each valid indicator uses its earliest fetch (page-1 time, then fetch id) whose first
    page holds observations; indicators in ``known`` (a live catalog) are skipped and
    never refreshed. New ids run from ``first_id`` in that fetch order. The rows are written
    to the work folder when they are numbered, so ids don't change when they are read again.
    """
    chosen = first_by_order(successful_fetches(landed).filter(~is_invalid_id(F.col("indicator_id"))),
                            ["indicator_id"], "fetch", ["fetched_at", "fetch_id", "label"])
    if known is not None:
        chosen = chosen.join(known.select(F.col("indicator").alias("indicator_id")), "indicator_id", "left_anti")
    rows = chosen.withColumn("previous_id", F.lit(None).cast("long"))
    return catalog_rows(number_rows(rows, ["fetched_at", "fetch_id"], "place"), import_time, first_id)


def successful_fetches(landed: DataFrame) -> DataFrame:
    """First pages that hold observations; ``fetch`` orders the fetches of an indicator.

    Copies of a page are identical, so whoever picks one of an indicator needs no de-duplication.
    """
    return landed.filter("opens").withColumn("fetch", F.struct("fetched_at", "fetch_id"))


def catalog_rows(placed: DataFrame, import_time: dt.datetime, first_id: Column | int) -> DataFrame:
    """Catalog rows with ids from ``first_id`` in order of ``place``."""
    start = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return placed.select((F.col("place") - 1 + start).cast("long").alias("id"), F.col("indicator_id").alias("indicator"), "label",
                         F.lit(import_time).cast("timestamp").alias("creation_time"), "fetch_id", "fetched_at", "previous_id")


def stored_observations(pages: DataFrame, catalog: DataFrame, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR) -> DataFrame:
    """Cleaned observations of the catalog's fetches, numbered per collection in stored order.

    The numbering window holds one collection, i.e. the pages of one fetch.
    """
    pages = with_places(pages).join(catalog.select("fetch_id"), "fetch_id", "left_semi")
    kept = clean_observations(observation_rows(pages, keep=("fetch_id", "page")), first_year, last_year)
    stored = kept.join(catalog.select(F.col("id").alias("collection_id"), "fetch_id"), "fetch_id")
    return number_observations(stored.select("collection_id", "country", "year", "value", "page", "pos"))


def number_observations(rows: DataFrame) -> DataFrame:
    """Number each collection's observations from 1 in (page, pos) order.

    The window holds one collection, i.e. the pages of one fetch.
    """
    per_collection = Window.partitionBy("collection_id").orderBy("page", "pos")
    return rows.select("collection_id", F.row_number().over(per_collection).cast("long").alias("position"),
                       "country", "year", "value", "page", "pos")


def import_report(pages: DataFrame, catalog: DataFrame, observations: DataFrame,
                  known: DataFrame | None = None) -> DataFrame:
    """One status row per distinct requested id: created, existing, invalid or not_found."""
    requested = pages.select("indicator_id").distinct()
    counts = observations.groupBy(F.col("collection_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    created = (catalog.join(counts, "id", "left")
               .select(F.col("indicator").alias("indicator_id"), "id", "creation_time", "label",
                       F.coalesce("n", F.lit(0)).alias("n"), F.lit("created").alias("status")))
    if known is not None:
        created = created.unionByName(known.select(
            F.col("indicator").alias("indicator_id"), "id", "creation_time", "label",
            F.col("n_observations").alias("n"), F.lit("existing").alias("status")))
    report = requested.join(created, "indicator_id", "left")
    invalid = is_invalid_id(F.col("indicator_id"))
    keep = ~invalid & F.col("id").isNotNull()
    return report.select(
        "indicator_id",
        F.when(invalid, F.lit("invalid")).when(F.col("id").isNull(), F.lit("not_found"))
         .otherwise(F.col("status")).alias("status"),
        F.when(keep, F.col("id")).cast("long").alias("id"),
        F.when(keep, collection_uri(F.col("id"))).alias("uri"),
        F.when(keep, F.col("creation_time")).cast("timestamp").alias("creation_time"),
        F.when(keep, F.col("label")).alias("label"),
        F.when(keep, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n_observations"))


def plan_import(pages: DataFrame, import_time: dt.datetime = DEFAULT_IMPORT_TIME) -> ImportPlan:
    """Catalog, stored observations and status report of a fresh import."""
    catalog = new_collections(landed_pages(pages), import_time)
    observations = stored_observations(pages, catalog)
    return ImportPlan(import_report(pages, catalog, observations), catalog, observations)


def define_collections(spark: SparkSession, base: str, import_time: dt.datetime = DEFAULT_IMPORT_TIME) -> ImportPlan:
    """Collections and stored observations of a fresh import over ``indicator_pages``."""
    return plan_import(read_table(spark, base, "indicator_pages"), import_time)


class CollectionStore:
    """Append-only Parquet datasets holding imported collections.

    ``collections/run=*``: catalog rows; ``observations/run=*``: stored observations;
    ``tombstones/run=*``: deleted ids; ``landed/run=*`` and ``readings/run=*``: pages landed by
    streaming runs and their observations, which collections of ``settle`` runs read by fetch;
    ``commits/run=*``: one marker per finished run. A run writes only its own folders and
    its commit marker last; readers see committed runs only, so a stopped run leaves
    nothing visible and a replayed run simply rewrites its folders. Deleted ids keep
    their catalog rows, which is why ids are never given out twice. One writer at a time.
    """

    TABLES = {"collections": CATALOG_SCHEMA, "observations": OBSERVATION_SCHEMA, "tombstones": TOMBSTONE_SCHEMA,
              "landed": LANDED_SCHEMA, "readings": READING_SCHEMA, "commits": COMMIT_SCHEMA}
    # Runs that make collections out of landed pages start with this.
    SETTLED = "settled-"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _run_path(self, name: str, run: str) -> str:
        return f"{self.path}/{name}/run={run}"

    def _read(self, name: str) -> DataFrame:
        """One dataset of the store; empty while no run has written it."""
        full = StructType(self.TABLES[name].fields + [StructField("run", StringType())])
        try:
            return self.spark.read.schema(full).option("basePath", f"{self.path}/{name}").parquet(f"{self.path}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], full)

    def _visible(self, name: str, exclude_run: str | None = None) -> DataFrame:
        df = self._read(name).join(self._read("commits").select("run"), "run", "left_semi")
        if exclude_run is not None:
            df = df.filter(F.col("run") != exclude_run)
        return df

    def _commit(self, run: str) -> None:
        self.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc),)], COMMIT_SCHEMA) \
            .write.mode("overwrite").parquet(self._run_path("commits", run))

    def all_catalog(self) -> DataFrame:
        """Every committed catalog row, deleted ones included."""
        return self._visible("collections")

    def _live(self) -> DataFrame:
        return self.all_catalog().join(self._visible("tombstones").select("id"), "id", "left_anti")

    def catalog(self) -> DataFrame:
        """Live collections: committed catalog rows without a tombstone."""
        return self._live().drop("run")

    def observations(self) -> DataFrame:
        """Stored observations of live collections, numbered in stored order."""
        live = self._live().select(F.col("id").alias("collection_id"), "fetch_id", "run")
        columns = ["collection_id", "country", "year", "value", "page", "pos"]
        imported = self._visible("observations").join(live, "collection_id", "left_semi").select(*columns)
        settled = live.filter(F.col("run").startswith(self.SETTLED)).drop("run")
        streamed = self._visible("readings").join(settled, "fetch_id").select(*columns)
        return number_observations(imported.unionByName(streamed))

    def known(self) -> DataFrame:
        """Live catalog rows with their stored observation counts."""
        counts = self.observations().groupBy(F.col("collection_id").alias("id")).agg(
            F.count(F.lit(1)).alias("n_observations"))
        return self.catalog().join(counts, "id", "left").withColumn(
            "n_observations", F.coalesce("n_observations", F.lit(0)))

    def _next_id(self) -> int:
        return (self.all_catalog().agg(F.max("id")).first()[0] or 0) + 1

    def import_pages(self, pages: DataFrame, import_time: dt.datetime = DEFAULT_IMPORT_TIME) -> DataFrame:
        """Import pages: create absent indicators, report a status per requested id."""
        run = _run_id()
        known = self.known()
        catalog = new_collections(landed_pages(pages), import_time, known, self._next_id())
        observations_path = self._run_path("observations", run)
        stored_observations(pages, catalog).write.mode("overwrite").parquet(observations_path)
        observations = self.spark.read.schema(OBSERVATION_SCHEMA).parquet(observations_path)
        report_path = f"{self.path}/reports/run={run}"
        import_report(pages, catalog, observations, known).write.mode("overwrite").parquet(report_path)
        catalog.write.mode("overwrite").parquet(self._run_path("collections", run))
        self._commit(run)
        return self.spark.read.parquet(report_path).select(*REPORT_COLUMNS)

    def refresh(self, pages: DataFrame, import_time: dt.datetime = DEFAULT_IMPORT_TIME) -> DataFrame:
        """Replace each collection that a later successful fetch in ``pages`` supersedes.

        The old collection is deleted and the latest such fetch imported under a new id, in
        order of old ids; one commit makes both visible. Returns all live collections with the
        one that each replaced. Refreshing from the same pages again changes nothing.
        """
        newest = successful_fetches(landed_pages(pages)).groupBy(F.col("indicator_id").alias("indicator")).agg(
            F.max(F.struct("fetch", "label")).alias("newest"))
        stale = self.catalog().join(newest, "indicator").where(
            F.col("newest.fetch") > F.struct("fetched_at", "fetch_id")
        ).select(F.col("indicator").alias("indicator_id"), "newest.label", "newest.fetch.*", F.col("id").alias("previous_id"))
        fresh = catalog_rows(number_rows(stale, ["previous_id"], "place"), import_time, self._next_id())
        if not fresh.isEmpty():
            run = _run_id()
            stored_observations(pages, fresh).write.parquet(self._run_path("observations", run))
            fresh.select(F.col("previous_id").alias("id")).write.parquet(self._run_path("tombstones", run))
            fresh.write.parquet(self._run_path("collections", run))
            self._commit(run)
        return self.known().select("id", F.col("indicator").alias("indicator_id"), "previous_id", "fetch_id", "label", "n_observations")

    def land(self, batch: DataFrame, run: str) -> None:
        """Keep one batch of landed pages (any fetches, any page order) as observations.

        A payload is parsed once, in the batch it lands in; a page landed before is skipped.
        Replaying the same run rewrites the same folders.
        """
        before = self._visible("landed", run).select("fetch_id", "page")
        fresh = distinct_pages(batch).join(before, ["fetch_id", "page"], "left_anti").persist()
        try:
            landed_pages(fresh).write.mode("overwrite").parquet(self._run_path("landed", run))
            (clean_observations(parsed_observations(fresh, keep=("fetch_id", "page")), FIRST_YEAR, LAST_YEAR)
             .select(*READING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self._run_path("readings", run)))
        finally:
            fresh.unpersist()
        self._commit(run)

    def settle(self, import_time: dt.datetime = DEFAULT_IMPORT_TIME) -> DataFrame:
        """Create collections from all landed pages; the status per indicator requested so far.

        Fetches are chosen and ids given only here, so the order in which pages landed does
        not matter. Pages that land later for a collection's fetch add to its observations.
        """
        run = self.SETTLED + _run_id()
        catalog = new_collections(self._visible("landed").drop("run"), import_time, self.catalog(), self._next_id())
        if not catalog.isEmpty():
            catalog.write.mode("overwrite").parquet(self._run_path("collections", run))
            self._commit(run)
        # Read the pages anew: Spark takes scans of one folder for equal, and one from before
        # the commit would hide it from the others in the plan.
        return import_report(self._visible("landed"), self.catalog(), self.observations()).select(*REPORT_COLUMNS)

    def delete(self, ids: list[int]) -> DataFrame:
        """Delete collections by id, reporting ``removed`` or ``not_found`` per request in order."""
        run = _run_id()
        statuses = delete_statuses(self.spark, self.catalog(), ids)
        path = f"{self.path}/reports/run={run}"
        statuses.write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        (written.filter(F.col("status") == "removed").select("id").distinct()
         .write.mode("overwrite").parquet(self._run_path("tombstones", run)))
        self._commit(run)
        return written


def _run_id() -> str:
    return f"r{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def delete_statuses(spark: SparkSession, live: DataFrame, ids: list[int]) -> DataFrame:
    """Per requested position: ``removed`` for the first request of a live id, else ``not_found``."""
    requests = spark.createDataFrame([(i + 1, int(v)) for i, v in enumerate(ids)], "position int, id long")
    first = F.row_number().over(Window.partitionBy("id").orderBy("position")) == 1
    alive = requests.join(live.select("id", F.lit(True).alias("_live")), "id", "left")
    return alive.select("position", "id", F.when(first & F.coalesce("_live", F.lit(False)), F.lit("removed"))
                        .otherwise(F.lit("not_found")).alias("status"))


# Sort keys accepted by a listing, and the catalog column each one sorts.
LIST_SORT_KEYS = {"id": "id", "creation_time": "creation_time", "indicator": "indicator"}


def parse_order_spec(order_by: str | None) -> list[tuple[str, bool]]:
    """``+id,-indicator`` as [(column, ascending)]; a bare key ascends. Raises ValueError."""
    if order_by is None:
        return [("id", True)]
    spec = []
    for token in order_by.split(","):
        ascending = True
        key = token
        if token[:1] in "+-" and token:
            ascending = token[0] == "+"
            key = token[1:]
        if key not in LIST_SORT_KEYS:
            raise ValueError(f"invalid order_by token {token!r}")
        spec.append((LIST_SORT_KEYS[key], ascending))
    return spec


def list_collections(catalog: DataFrame, order_by: str | None = None) -> DataFrame:
    """Live collections with uri, id, ISO creation time and indicator, numbered in the requested order."""
    spec = parse_order_spec(order_by)
    order = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in spec] + [F.col("id").asc()]
    return number_rows(catalog, order, "position").select(
        F.col("position").cast("int").alias("position"),
        collection_uri(F.col("id")).alias("uri"), "id",
        timestamp_iso(F.col("creation_time")).alias("creation_time"), "indicator")


def get_collection(catalog: DataFrame, observations: DataFrame, collection_id: int) -> DataFrame:
    """One collection with its entries as ordered JSON ``[{country, date, value}]``; '[]' when none."""
    one = catalog.filter(F.col("id") == collection_id)
    entries = (observations.filter(F.col("collection_id") == collection_id)
               .groupBy("collection_id")
               .agg(F.array_sort(F.collect_list(F.struct("position", "country", F.col("year").alias("date"), "value")))
                    .alias("_e")))
    as_json = F.to_json(F.transform("_e", lambda e: F.struct(e["country"].alias("country"), e["date"].alias("date"),
                                                              e["value"].alias("value"))), {"ignoreNullFields": "false"})
    return (one.join(entries, one["id"] == entries["collection_id"], "left")
            .select("id", "indicator", F.col("label").alias("indicator_value"),
                    timestamp_iso(F.col("creation_time")).alias("creation_time"),
                    F.coalesce(as_json, F.lit("[]")).alias("entries")))


def lookup_value(catalog: DataFrame, observations: DataFrame, collection_id: int, year: int, country: str) -> DataFrame:
    """The first stored observation of a country (exact name) and year in one collection."""
    hits = observations.filter((F.col("collection_id") == collection_id) & (F.col("year") == year)
                               & (F.col("country") == country))
    first = first_by_order(hits, ["collection_id"], "position", ["country", "year", "value"])
    return (catalog.join(first, catalog["id"] == first["collection_id"])
            .select("id", "indicator", "country", "year", "value"))


def parse_top_spec(q: str | None) -> tuple[int, bool] | None:
    """``N`` or ``+N``: N largest; ``-N``: N smallest; N in 1..100. Raises ValueError."""
    if q is None:
        return None
    sign, digits = (q[0], q[1:]) if q[:1] in "+-" else ("+", q)
    if not digits.isdigit() or not digits.isascii():
        raise ValueError(f"invalid q {q!r}")
    n = int(digits)
    if not 1 <= n <= 100:
        raise ValueError(f"q out of range {q!r}")
    return n, sign == "+"


def year_ranking(catalog: DataFrame, observations: DataFrame, collection_id: int, year: int,
                 q: str | None = None) -> DataFrame:
    """One collection's observations for a year: all in stored order, or the top/bottom N."""
    top = parse_top_spec(q)
    rows = (observations.filter((F.col("collection_id") == collection_id) & (F.col("year") == year))
            .join(catalog.select(F.col("id").alias("collection_id"), "indicator", F.col("label").alias("indicator_value")),
                  "collection_id"))
    if top is None:
        order = [F.col("position")]
    else:
        order = [F.col("value").desc() if top[1] else F.col("value").asc(), F.col("position")]
    ranked = rows.orderBy(*order)
    if top is not None:
        ranked = ranked.limit(top[0])
    # One collection-year holds at most one fetch's observations for that year.
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                         "indicator", "indicator_value", "country", "value")


def collection_import(spark: SparkSession, base: str, import_time: dt.datetime = DEFAULT_IMPORT_TIME,
                      store_path: str | None = None) -> DataFrame:
    """Import every landed page into a collection store; one status row per requested id.

    Without ``store_path`` a new store folder is made under the session's checkpoint root.
    """
    store = CollectionStore(spark, store_path or new_work_dir(spark, "collections"))
    return store.import_pages(read_table(spark, base, "indicator_pages"), import_time)


def collection_delete(spark: SparkSession, base: str, ids=(2, 1, 2, 1_000_000),
                      import_time: dt.datetime = DEFAULT_IMPORT_TIME, store_path: str | None = None) -> DataFrame:
    """Import the pages into a store, then delete the listed ids in order, reporting each."""
    store = CollectionStore(spark, store_path or new_work_dir(spark, "collections"))
    store.import_pages(read_table(spark, base, "indicator_pages"), import_time)
    return store.delete(list(ids))


def collection_refresh(spark: SparkSession, base: str, import_time: dt.datetime = DEFAULT_IMPORT_TIME,
                       store_path: str | None = None) -> DataFrame:
    """Import the pages into a store, then bring each collection up to its indicator's latest fetch.

    A store that already holds the collections keeps them; one row per live collection.
    """
    store = CollectionStore(spark, store_path or new_work_dir(spark, "collections"))
    pages = read_table(spark, base, "indicator_pages")
    store.import_pages(pages, import_time)
    return store.refresh(pages, import_time)


def read_collection(spark: SparkSession, base: str, collection_id: int, import_time: dt.datetime = DEFAULT_IMPORT_TIME,
                    store_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalog row and observations of one collection, without reading those of others.

    They come from the store at ``store_path``, or from the landed pages where none is given.
    """
    if store_path is not None:
        store = CollectionStore(spark, store_path)
        return (store.catalog().filter(F.col("id") == collection_id),
                store.observations().filter(F.col("collection_id") == collection_id))
    pages = read_table(spark, base, "indicator_pages")
    catalog = new_collections(landed_pages(pages), import_time).filter(F.col("id") == collection_id)
    return catalog, stored_observations(pages, catalog)


def collection_list(spark: SparkSession, base: str, order_by: str | None = None,
                    import_time: dt.datetime = DEFAULT_IMPORT_TIME, store_path: str | None = None) -> DataFrame:
    """The live collections of a store, or else those of the pages, listed in a validated order."""
    if store_path is not None:
        return list_collections(CollectionStore(spark, store_path).catalog(), order_by)
    return list_collections(define_collections(spark, base, import_time).catalog, order_by)


def collection_get(spark: SparkSession, base: str, collection_id: int = 1,
                   import_time: dt.datetime = DEFAULT_IMPORT_TIME, store_path: str | None = None) -> DataFrame:
    """One collection of a store, or else of the pages, with all its stored entries."""
    return get_collection(*read_collection(spark, base, collection_id, import_time, store_path), collection_id)


def collection_value_lookup(spark: SparkSession, base: str, collection_id: int = 1, year: int = 2015,
                            country: str = "Anelha", store_path: str | None = None) -> DataFrame:
    """One country's value for one year in one collection of a store, or else of the pages."""
    found = read_collection(spark, base, collection_id, store_path=store_path)
    return lookup_value(*found, collection_id, year, country)


def collection_year_ranking(spark: SparkSession, base: str, collection_id: int = 1, year: int = 2015,
                            q: str | None = None, store_path: str | None = None) -> DataFrame:
    """One collection's observations for a year, all or the top/bottom N by value."""
    found = read_collection(spark, base, collection_id, store_path=store_path)
    return year_ranking(*found, collection_id, year, q)


def indicator_payload_scan(spark: SparkSession, base: str, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """Every raw observation of the landed pages with a year in the range."""
    from quarry.sources.payloads import indicator_payload_scan as scan
    return scan(read_table(spark, base, "indicator_pages"), first_year, last_year)
