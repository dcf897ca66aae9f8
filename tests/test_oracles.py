"""Every report that SQL can state, compared with an independent DuckDB statement.

The statements use a month-calendar range join and integer arithmetic, so they
check the Spark plans (explode instead of range join, decimal division) rather
than repeat them.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from accrual.operators.oracles import oracle_queries
from accrual.plans import jobs
from accrual.sources.schemas import SOURCES

FOLDERS = ["sf0.001", "odd"]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def duck():
    return {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_report_matches_sql(spark, data_dir, duck, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    if folder not in duck:
        con = duckdb.connect()
        for table in SOURCES:
            con.execute(f"create view {table} as select * from read_parquet('{path}/{table}.parquet')")
        duck[folder] = con
    expected = _rows(duck[folder].execute(oracle_queries()[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, path).collect())
    assert got == expected
