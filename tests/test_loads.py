import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.loads import LoadTarget, with_fallback, LoadResult

D = dt.datetime


class Clock:
    def __init__(self):
        self.t = D(2024, 1, 1)

    def __call__(self):
        self.t += dt.timedelta(minutes=1)
        return self.t


def _source(spark):
    rows = [("t1", "2024-01-01 00:00:00"), ("t2", "2024-01-01 01:00:00"), (None, "2024-01-01 02:00:00"),
            ("t3", "2024-01-02 00:00:00")]
    return spark.createDataFrame(rows, "transaction_id string, transaction_timestamp string")


def _target(db):
    return LoadTarget("transactions", "postgres", f"{db}.bronze_tx", f"{db}.quarantine",
                      ["transaction_id"], F.to_timestamp("transaction_timestamp"))


def _extract(src):
    def extract(wm):
        if wm is None:
            return src
        return src.where(F.to_timestamp("transaction_timestamp") > F.lit(wm).cast("timestamp"))
    return extract


def test_fallback_only_when_primary_fails():
    def ok():
        return LoadResult("transactions", "postgres", "r", "success")

    def api():
        return LoadResult("transactions", "transactions_api", "r", "success")

    def fail():
        raise ConnectionError("database down")

    assert [r.source_system for r in with_fallback(ok, api)] == ["postgres"]
    res = with_fallback(fail, api)
    assert [r.status for r in res] == ["failed", "success"] and res[1].source_system == "transactions_api"
    assert [r.status for r in with_fallback(fail, fail)] == ["failed", "failed"]
