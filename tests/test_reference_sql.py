"""Every job with reference SQL returns the rows that SQL states, at two scales."""

from __future__ import annotations

import duckdb
import pytest

from runcompare.plans import jobs, reference_sql

from .compare import same_rows
from .conftest import data_dir

TABLES = ("perf_runs", "result_files", "analysis_requests")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.by_job()))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(folder, reference_sql.by_job()[name])
    assert df.columns == cols
    ok, why = same_rows(got, want)
    assert ok, why
