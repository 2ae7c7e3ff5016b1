"""Collection store behaviour on small pages built by the test, and request validation."""

import datetime as dt
import json

import pytest

from quarry.plans.indicators import collections as coll
from quarry.session import written
from quarry.sources.schemas import INDICATOR_PAGES

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _obs(label, country, date, value):
    return {"indicator": {"id": "X", "value": label}, "country": {"id": "C", "value": country},
            "countryiso3code": "CCC", "date": date, "value": value}


def _page(fetch_id, indicator, page, pages, minutes, observations):
    payload = json.dumps([{"page": page, "pages": pages}, observations])
    return (fetch_id, indicator, page, pages, T0 + dt.timedelta(minutes=minutes), payload)


# Made-up landed pages: two indicators, a quarterly series, an unknown indicator, invalid ids,
# a repeated page and a later fetch that must not refresh the first.
def _pages(spark):
    rows = [
        _page(1, "AA.ONE", 1, 2, 0, [_obs("Alpha", "Zed", "2013", 5.0), _obs("Alpha", "Yon", "2013", None),
                                     _obs("Alpha", "Zed", "2011", 7.0)]),
        _page(1, "AA.ONE", 2, 2, 0, [_obs("Alpha", "Yon", "2012", 0), _obs("Alpha", "Yon", "2012", 3.5)]),
        _page(1, "AA.ONE", 2, 2, 0, [_obs("Alpha", "Yon", "2012", 0), _obs("Alpha", "Yon", "2012", 3.5)]),
        _page(2, "BB.TWO", 1, 1, 5, [_obs("Beta", "Zed", "2012Q2", 2.0), _obs("Beta", "Zed", "2012Q1", 1.0)]),
        _page(3, "AA.ONE", 1, 1, 10, [_obs("Alpha new", "Zed", "2013", 99.0)]),
        (4, "ZZ.NONE", 1, 1, T0, json.dumps([{"message": "unknown"}])),
        _page(5, " ", 1, 1, 1, [_obs("Blank", "Zed", "2013", 1.0)]),
        _page(6, "CC?", 1, 1, 1, [_obs("Question", "Zed", "2013", 1.0)]),
    ]
    return written(spark.createDataFrame(rows, INDICATOR_PAGES), "landed-pages")


def _report(df):
    return {r.indicator_id: (r.status, r.id, r.label, r.n_observations) for r in df.collect()}


def test_fresh_import_statuses(spark, tmp_path):
    store = coll.CollectionStore(spark, str(tmp_path / "store"))
    got = _report(store.import_pages(_pages(spark), T0))
    assert got == {"AA.ONE": ("created", 1, "Alpha", 2), "BB.TWO": ("created", 2, "Beta", 2),
                   "ZZ.NONE": ("not_found", None, None, 0), " ": ("invalid", None, None, 0),
                   "CC?": ("invalid", None, None, 0)}


def test_import_delete_reimport(spark, tmp_path):
    store = coll.CollectionStore(spark, str(tmp_path / "store"))
    pages = _pages(spark)
    assert _report(store.import_pages(pages, T0))["AA.ONE"][:2] == ("created", 1)
    again = _report(store.import_pages(pages, T0))
    assert again["AA.ONE"][:2] == ("existing", 1) and again["BB.TWO"][:2] == ("existing", 2)
    deleted = [(r.position, r.id, r.status) for r in store.delete([1, 1, 7]).orderBy("position").collect()]
    assert deleted == [(1, 1, "removed"), (2, 1, "not_found"), (3, 7, "not_found")]
    assert [r.status for r in store.delete([1]).collect()] == ["not_found"]
    assert sorted(r.id for r in store.catalog().collect()) == [2]
    assert store.observations().filter("collection_id = 1").count() == 0
    third = _report(store.import_pages(pages, T0))
    assert third["AA.ONE"][:2] == ("created", 3)


def test_reads_follow_the_store(spark, tmp_path):
    _pages(spark).write.parquet(str(tmp_path / "indicator_pages.parquet"))
    base, path = str(tmp_path), str(tmp_path / "store")
    coll.collection_import(spark, base, store_path=path)
    reads = [lambda **at: coll.collection_get(spark, base, 1, **at),
             lambda **at: coll.collection_value_lookup(spark, base, 1, 2013, "Zed", **at),
             lambda **at: coll.collection_year_ranking(spark, base, 1, 2013, **at),
             lambda **at: coll.collection_list(spark, base, **at)]
    for read in reads:
        assert read(store_path=path).collect() == read().collect() != []
    coll.CollectionStore(spark, path).delete([1])
    assert [read(store_path=path).count() for read in reads] == [0, 0, 0, 1]


def test_plan_matches_store(spark, tmp_path):
    plan = coll.plan_import(_pages(spark), T0)
    got = [(r.collection_id, r.position, r.country, r.year, r.value)
           for r in plan.observations.orderBy("collection_id", "position").collect()]
    assert got == [(1, 1, "Zed", 2013, 5.0), (1, 2, "Yon", 2012, 3.5), (2, 1, "Zed", 2012, 2.0), (2, 2, "Zed", 2012, 1.0)]


def test_lookup_takes_first_quarter(spark):
    plan = coll.plan_import(_pages(spark), T0)
    row = coll.lookup_value(plan.catalog, plan.observations, 2, 2012, "Zed").first()
    assert (row.indicator, row.value) == ("BB.TWO", 2.0)
    assert coll.lookup_value(plan.catalog, plan.observations, 2, 2012, "zed").count() == 0


def test_get_collection_entries(spark):
    plan = coll.plan_import(_pages(spark), T0)
    row = coll.get_collection(plan.catalog, plan.observations, 1).first()
    assert json.loads(row.entries) == [{"country": "Zed", "date": 2013, "value": 5.0},
                                       {"country": "Yon", "date": 2012, "value": 3.5}]
    assert row.creation_time == "2020-01-01T00:00:00Z"


@pytest.mark.parametrize("spec", ["+xx", "id,", " id", "++id", "", "-id,,indicator"])
def test_bad_order_spec_rejected(spec):
    with pytest.raises(ValueError):
        coll.parse_order_spec(spec)


def test_order_spec_sorts(spark):
    plan = coll.plan_import(_pages(spark), T0)
    got = [(r.position, r.id) for r in coll.list_collections(plan.catalog, "-indicator,id").orderBy("position").collect()]
    assert got == [(1, 2), (2, 1)]
    assert [r.id for r in coll.list_collections(plan.catalog, "+id").orderBy("position").collect()] == [1, 2]


@pytest.mark.parametrize("q,ok", [("2", True), ("+2", True), ("-2", True), ("100", True), ("0", False),
                                  ("101", False), ("--1", False), ("xx", False), ("+", False)])
def test_top_spec_validation(q, ok):
    if ok:
        assert coll.parse_top_spec(q)[0] in (2, 100)
    else:
        with pytest.raises(ValueError):
            coll.parse_top_spec(q)


def test_year_ranking_orders(spark):
    plan = coll.plan_import(_pages(spark), T0)
    top = [(r.position, r.value) for r in coll.year_ranking(plan.catalog, plan.observations, 2, 2012, "1").collect()]
    assert top == [(1, 2.0)]
    bottom = [r.value for r in coll.year_ranking(plan.catalog, plan.observations, 2, 2012, "-2").orderBy("position").collect()]
    assert bottom == [1.0, 2.0]
    stored = [r.value for r in coll.year_ranking(plan.catalog, plan.observations, 2, 2012).orderBy("position").collect()]
    assert stored == [2.0, 1.0]


def test_refresh_replaces_superseded_collections(spark, tmp_path):
    store = coll.CollectionStore(spark, str(tmp_path / "store"))
    pages = _pages(spark)
    store.import_pages(pages, T0)
    want = [(2, "BB.TWO", None, 2, "Beta", 2), (3, "AA.ONE", 1, 3, "Alpha new", 1)]
    for _ in range(2):  # the second run finds nothing to replace
        assert sorted(tuple(r) for r in store.refresh(pages, T0).collect()) == want
    assert sorted((r.collection_id, r.value) for r in store.observations().collect()) == [(2, 1.0), (2, 2.0), (3, 99.0)]
    assert _report(store.import_pages(pages, T0))["AA.ONE"] == ("existing", 3, "Alpha new", 1)
    assert [r.status for r in store.delete([1, 3]).orderBy("position").collect()] == ["not_found", "removed"]


def test_stopped_refresh_leaves_the_old_collections(spark, tmp_path, monkeypatch):
    store = coll.CollectionStore(spark, str(tmp_path / "store"))
    store.import_pages(_pages(spark), T0)

    def stop(run):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        store.refresh(_pages(spark), T0)
    assert sorted((r.id, r.fetch_id) for r in store.catalog().collect()) == [(1, 1), (2, 2)]
    assert store.observations().where("collection_id = 3").isEmpty()


def test_listing_and_ids_need_no_window_over_the_catalog(spark):
    catalog = coll.new_collections(coll.landed_pages(_pages(spark)), T0)
    for rows in (catalog, coll.list_collections(catalog, "-indicator")):
        assert "Window" not in rows._jdf.queryExecution().toString()
    assert coll.list_collections(catalog.limit(0)).isEmpty()


def test_payloads_are_not_shuffled_to_drop_repeated_pages(spark):
    from quarry.sources.payloads import observation_rows
    plan = observation_rows(_pages(spark))._jdf.queryExecution().executedPlan().toString()
    assert "payload" in plan and "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
