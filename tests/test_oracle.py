"""Jobs with a SQL statement of what they return, compared against DuckDB at sf0.01."""

import datetime as dt
import os

import duckdb
import pytest

from ledgerloom.jobs import observe, quality

CASES = {
    "reconciliation": (observe.reconciliation, observe.RECONCILIATION_SQL),
    "quarantine_summary": (observe.quarantine_summary, observe.QUARANTINE_SUMMARY_SQL),
    "batch_duplicate_ids": (quality.batch_duplicate_ids, quality.BATCH_DUPLICATE_IDS_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("load_counts", "quarantine_log", "raw_transactions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(x) for x in r) for r in job(spark, root).collect())
    assert got == want
