from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tablesentry import jobs
from tablesentry.oracles import ORACLE_SQL


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle_sql(spark, sf001, duck, name):
    got_df = getattr(jobs, name)(spark, sf001)
    columns = got_df.columns
    got = Counter(tuple(_norm(v) for v in row) for row in got_df.collect())
    result = duck.execute(ORACLE_SQL[name])
    names = [d[0] for d in result.description]
    index = [names.index(c) for c in columns]
    expected = Counter(tuple(_norm(row[i]) for i in index) for row in result.fetchall())
    assert got == expected
