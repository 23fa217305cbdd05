"""Every job that has a DuckDB statement returns the same rows, on two data sets.

The statements live beside the plan modules (``codebridge/plans/<job>.sql``)
and are written independently of the Spark code, from what each job returns.
"""

from __future__ import annotations

import pytest

import oracle
from codebridge import jobs
from codebridge.streaming import jobs as stream_jobs


def registered_jobs():
    found = {}
    for path in sorted(oracle.SQL_DIR.glob("*.sql")):
        fn = getattr(jobs, path.stem, None) or getattr(stream_jobs, path.stem, None)
        if fn is not None:
            found[path.stem] = fn
    return found


JOBS = registered_jobs()
# Streams and publishing runs take longer; they run on the odd data set only.
SLOW = {"establishment_stream_current", "establishment_stream_intensity", "trade_stream_totals", "crosswalk_batch_run", "published_csv_export"}


def test_every_statement_has_a_job():
    stems = {p.stem for p in oracle.SQL_DIR.glob("*.sql")}
    assert stems == set(JOBS)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_smallest_scale(spark, smallest, name):
    _check(spark, smallest, name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)


def _check(spark, base_dir, name):
    df = JOBS[name](spark, base_dir)
    cols, expected = oracle.duckdb_rows(base_dir, oracle.sql_for(name))
    assert df.columns == cols
    problem = oracle.diff(df.collect(), expected)
    assert not problem, problem
