"""Each job with reference SQL returns the same rows as that SQL run by DuckDB."""

import glob
import os

import duckdb
import pytest

from quarry.compare import diff_rows
from quarry.plans.sql import all_sql
from tests.conftest import data_root
from tests.jobs import find_job

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    return os.path.join(data_root(), name)


def _duck(base):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_CONNECTIONS = {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_job_matches_reference_sql(spark, folder, name):
    base = _folder(folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} missing")
    con = _CONNECTIONS.setdefault(base, _duck(base))
    df = find_job(name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    expected = con.sql(all_sql()[name]).fetchall()
    json_cols = tuple(i for i, c in enumerate(df.columns) if c == "entries")
    missing, extra = diff_rows(got, expected, json_cols)
    assert not missing and not extra, f"missing={list(missing.items())[:3]} extra={list(extra.items())[:3]}"
