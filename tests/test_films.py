"""Film jobs against a pandas model that reads literal cells with ast.literal_eval."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.compare import diff_rows
from quarry.functions.literals import parse_literal_list
from quarry.plans.films import charts, prepare
from tests import film_model
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _base(folder):
    return os.path.join(data_root(), folder)


def _same(got, expected):
    missing, extra = diff_rows([tuple(r) for r in got], expected)
    assert not missing and not extra, f"missing={list(missing.items())[:3]} extra={list(extra.items())[:3]}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_film_prepare_matches_model_in_order(spark, folder):
    base = _base(folder)
    df = prepare.film_prepare(spark, base)
    assert df.columns == prepare.PREPARED_COLUMNS
    got = [(r.id, r.success_impact, r.popularity, r.cast, r.release_date)
           for r in df.select("id", "success_impact", "popularity", "cast", "release_date").collect()]
    expected = film_model.prepare(base)
    assert [g[0] for g in got] == [e[0] for e in expected]
    _same(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_share(spark, folder):
    base = _base(folder)
    got = charts.film_genre_share(spark, base).collect()
    expected = film_model.genre_share(base)
    assert [r.genre for r in got] == [e[0] for e in expected]
    _same(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_counts(spark, folder):
    base = _base(folder)
    got = charts.film_country_counts(spark, base).collect()
    assert [tuple(r) for r in got] == film_model.country_counts(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_by_characters(spark, folder):
    base = _base(folder)
    got = charts.film_top_by_characters(spark, base).orderBy("rank").collect()
    assert [tuple(r) for r in got] == film_model.top_by_characters(base)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scatter_by_spoken_language(spark, folder):
    base = _base(folder)
    _same(charts.film_scatter_by_spoken_language(spark, base).collect(), film_model.scatter_by_spoken_language(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_by_year(spark, folder):
    base = _base(folder)
    _same(charts.film_genre_by_year(spark, base).collect(), film_model.genre_by_year(base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_literal_audit(spark, folder):
    base = _base(folder)
    _same(charts.film_literal_audit(spark, base).collect(), film_model.literal_audit(base))


def test_percent_rounds_half_up(spark):
    from quarry.functions.numeric import rounded_share
    df = spark.createDataFrame([(1, 16), (5, 8), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_share(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [6.3, 62.5, 33.3]


def test_write_outputs_replace_earlier_run(spark, tmp_path):
    base = _base("sf0.001")
    paths = prepare.write_film_outputs(spark, base, str(tmp_path))
    prepare.write_film_outputs(spark, base, str(tmp_path))
    joined = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths["joined_csv"])
    assert "_c0" not in joined.columns
    assert joined.count() == prepare.joined_films(spark, base).count()
    assert spark.read.parquet(paths["prepared"]).count() == prepare.film_prepare(spark, base).count()


# Made-up cells at the edges of Python's literal syntax.
EDGE_CELLS = [
    "[{'name': 'A'}]", "[{'name': 'A'}]]", "[{'name': 'A'}] x", "[{'name': null}]", "[{'name': None}]", "[{'name': 'A',},]",
    "[{'name': '\\U0001f600 \\U000000e9'}]", "[{'name': '\\\\U0001f600'}]", "[{'name': 'A' 'B'}]", "[{'name': 'A' 'B' 'C'}]",
    """[{'name': "O'" 'Neil'}]""", "[{'name': 'A', 'ids': (1, 2)}]", "[{'name': 'f(x, (y)),]', 'ids': ((1, 2), [3])}]",
    "[{'name': 'A'}", "[", "", "[]", " [ ] ", "[{}]", "[{'name': 'a, ]'}, {'name': ''}]", "[1]", "{'name': 'A'}", "[{'name' 'A'}]",
    "[" + ", ".join("{'name': 'A', 'id': %d, 'path': None}" % k for k in range(5_000)) + "]",
]


def test_edge_cells_read_as_python_reads_them(spark):
    import ast

    def model(cell):
        try:
            value = ast.literal_eval(cell.strip())
        except (SyntaxError, ValueError):
            return None
        if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
            return None
        return [v.get("name") for v in value]

    frame = spark.createDataFrame(list(enumerate(EDGE_CELLS)), "k int, cell string")
    got = {r.k: r.names for r in frame.select("k", parse_literal_list("cell", "name")["name"].alias("names")).collect()}
    assert [got[k] for k in range(len(EDGE_CELLS))] == [model(c) for c in EDGE_CELLS]
