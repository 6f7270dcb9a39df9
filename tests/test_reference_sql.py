"""Jobs compared row by row with their reference SQL run by DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from analogcast.plans import jobs
from analogcast.plans.reference_sql import reference_names, reference_sql

TABLES = ("readings", "segments", "decay_weights", "stations", "road_volumes", "feed_snapshots", "forecast_requests")


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    """Rows sorted by their non-float cells, then by floats rounded coarsely, so float noise cannot reorder them."""
    def key(r):
        return tuple(repr(round(v, 3)) if isinstance(v, float) else repr(v) for v in r)

    return sorted((tuple(_norm(v) for v in r) for r in rows), key=key)


def _same(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, small_dir, name):
    cols, expected = _duck(small_dir, reference_sql(name))
    got = getattr(jobs, name)(spark, small_dir)
    actual = got.select(*cols).collect()
    assert len(actual) == len(expected)
    assert _same(_rows(actual), _rows(expected))
