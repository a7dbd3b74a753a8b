"""The same reference comparisons over the small tables with NULLs, repeated rows and keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from quarry.sources.tables import TABLE_NAMES
from tests import test_ads, test_applicants, test_flights, test_traffic, test_weblogs_books
from tests.conftest import assert_same, data_root

HEAVY = {"alert_status_by_tick", "sliding_traffic_sums"}

CASES = ([(n, j, s, o) for n, j, s, o in test_flights.ORACLES]
         + [(n, j, s, o) for n, j, s, o in test_ads.ORACLES]
         + [(n, j, s, o) for n, j, s, o in test_weblogs_books.ORACLES]
         + [(n, j, s, False) for n, j, s in test_applicants.ORACLES]
         + [(n, j, s, False) for n, j, s in test_traffic.ORACLES if n not in HEAVY])


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_tables_match_reference_sql(spark, odd_duck, odd_folder, name, job, sql, ordered):
    assert_same(job(spark, odd_folder), odd_duck, sql, ordered)
