"""Revised indicator values on pages made up here."""

import datetime as dt
import json

from quarry.plans.indicators.revisions import indicator_revisions
from quarry.sources.schemas import INDICATOR_PAGES


def page(fetch, number, values, indicator="A", pages=1, day=None):
    listed = [{"country": {"value": c}, "date": d, "value": v} for c, d, v in values]
    payload = json.dumps([{}, listed] if values else [{"message": "unknown"}])
    return fetch, indicator, number, pages, dt.datetime(2020, 1, day or fetch), payload


def test_each_fetch_is_compared_with_the_last_complete_one(spark, tmp_path):
    rows = [
        page(1, 1, [("X", "2015", 1.0), ("X", "2015", 9.0), ("Y", "2015", None), ("Z", "2015", 3.0)], pages=2),
        page(1, 2, [("X", "2016", 0.0), ("X", "2015", 8.0), (None, "2015", 5.0)], pages=2),
        page(2, 1, [("X", "2015", 7.0)], pages=2),  # its second page never landed
        page(3, 1, [("X", "2015", 2.0), ("Y", "2015", None), ("X", "2016", 0.0), ("X", "2016Q1", 4.0)]),
        page(4, 1, [("X", "2015", 2.0), ("Y", "2015", 6.0), ("X", "2016", None), ("X", "2016Q1", 4.0)]),
        page(5, 1, [("X", "2015", 5.0)], "B"), page(6, 1, [], "B"), page(7, 1, [("X", "2015", 1.0)], "C?"), page(8, 1, [("X", "2015", 2.0)], "C?"),
    ]
    spark.createDataFrame([*rows, rows[0], rows[3]], INDICATOR_PAGES).write.parquet(f"{tmp_path}/indicator_pages.parquet")
    got = {tuple(r) for r in indicator_revisions(spark, str(tmp_path)).collect()}
    assert got == {
        ("A", 3, 1, "X", "2015", 1.0, 2.0), ("A", 3, 1, "Z", "2015", 3.0, None), ("A", 3, 1, "X", "2016Q1", None, 4.0),
        ("A", 4, 3, "Y", "2015", None, 6.0), ("A", 4, 3, "X", "2016", 0.0, None),
    }
