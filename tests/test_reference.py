"""Every job with reference SQL returns what DuckDB computes from the same tables.

Runs on the smallest scale and on the small copy full of nulls, repeats and
malformed lines.
"""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from marketlake.jobs import JOBS
from marketlake.plans.reference import reference_names, reference_sql

# The delivered logs hold malformed lines, which stop the job unless set aside.
ARGS = {"weblog_ingest": {"on_malformed": "quarantine"}}
NAMES = [n for n in reference_names() if n in JOBS]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs),
                  key=lambda t: tuple((x is None, repr(x)) for x in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = data_root / request.param
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    yield str(folder), con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    result = JOBS[name](spark, folder, **ARGS.get(name, {}))
    got = _sorted(result.collect())
    cur = con.execute(reference_sql(name))
    assert [d[0] for d in cur.description] == result.columns
    assert got == _sorted(cur.fetchall())
