"""The typed film tables against reading every cell with ``ast.literal_eval``."""

import datetime as dt
import os

import pandas as pd
import pytest

from quarry.plans.films.catalogue import LISTS, film_catalogue_load
from quarry.sources.files import csv_sink
from quarry.sources.schemas import CREDITS, MOVIES
from tests.film_model import records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_names_of_every_list(spark, root, folder):
    base, want = os.path.join(root, folder), []
    for table, lists in LISTS.items():
        frame = pd.read_parquet(f"{base}/{table}.parquet")
        for name in lists:
            want += [(int(film), name, k, record.get("name")) for film, cell in zip(frame["id"], frame[name], strict=True)
                     for k, record in enumerate(records(cell) or [])]
    got = [tuple(r) for r in film_catalogue_load(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_typed_tables_quarantine_and_csv(spark, tmp_path):
    # Made-up cells: escapes, None, truth values, a number as text, an empty list, and broken ones.
    films = [
        (1, "One, \"two\"", 0, "[{'id': 7, 'name': 'Dra\\'ma, x'}, {'id': 'no', 'name': None}]", None, "en", "line\nbreak", 1.5, "[]",
         "[{'iso_3166_1': 'XA', 'name': 'A'", "3/4/1999", 0, 1.0, None, None, 1.0, 1),
        (2, "Two", None, "7", None, None, None, None, None, "[{}]", "unknown", None, None, "[{'name': 'é'}] x", None, None, None),
    ]
    casts = [(1, "[{'character': 'A', 'gender': None, 'order': 3}]", "[{'adult': False, 'job': 'Crew'}, {'adult': True, 'job': 'True'}]")]
    base, out = str(tmp_path), str(tmp_path / "out")
    for name, rows, schema in (("movies", films, MOVIES), ("credits", casts, CREDITS)):
        frame = spark.createDataFrame(rows, schema)
        frame.write.parquet(f"{base}/{name}.parquet")
        csv_sink(frame, f"{base}/{name}.csv")
    for file_format in ("parquet", "csv"):  # the second run replaces the first one's tables
        film_catalogue_load(spark, base, out, file_format)
        read = lambda name: sorted((tuple(r) for r in spark.read.parquet(f"{out}/{name}").collect()), key=str)
        assert read("genres") == [(1, 0, 7, "Dra'ma, x"), (1, 1, None, None)]
        assert read("production_countries") == [(2, 0, None, None)] and read("production_companies") == []
        assert read("cast") == [(1, 0, None, "A", None, None, None, 3, None)]
        assert read("crew") == [(1, 0, None, "Crew", None, False), (1, 1, None, "True", None, True)]
        assert read("quarantine") == [(1, "production_countries", "[{'iso_3166_1': 'XA', 'name': 'A'"), (2, "genres", "7"),
                                      (2, "spoken_languages", "[{'name': 'é'}] x")]
        dates = {r.id: r.release_date for r in spark.read.parquet(f"{out}/films").collect()}
        assert dates == {1: dt.date(1999, 3, 4), 2: None}
