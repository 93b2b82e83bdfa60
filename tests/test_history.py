import datetime as dt
import random

from pyspark.sql import functions as F
from ledgerloom.operators.scd2 import (
    backdate_first_version,
    check_history,
    snapshot_step,
    timestamp_history,
)

D = dt.datetime
SCHEMA = "k string, a string, updated_at timestamp, created_at timestamp, _ingested_at timestamp"


def _versions(df, cols=("k", "valid_from", "valid_to")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_timestamp_history_opens_only_when_update_time_advances(spark):
    rows = [
        ("c1", "x", D(2024, 1, 1), None, D(2024, 1, 2, 2)),
        ("c1", "y", D(2024, 1, 1), None, D(2024, 1, 3, 2)),  # same update time, changed value: nothing
        ("c1", "z", D(2024, 1, 4), None, D(2024, 1, 5, 2)),
        ("c1", "old", D(2023, 12, 1), None, D(2024, 1, 6, 2)),  # older version re-sent later
        ("c2", "p", None, None, D(2024, 1, 2, 2)),  # no update time: never opens
    ]
    h = timestamp_history(spark.createDataFrame(rows, SCHEMA), "k", ["a", "updated_at"])
    got = _versions(h, ("k", "a", "valid_from", "valid_to"))
    assert got == [("c1", "x", D(2024, 1, 1), D(2024, 1, 4)), ("c1", "z", D(2024, 1, 4), None)]


def test_timestamp_history_collapses_changes_within_a_run(spark):
    rows = [
        ("c1", "x", D(2024, 1, 1), None, D(2024, 1, 2, 2)),
        ("c1", "y", D(2024, 1, 2), None, D(2024, 1, 3, 2)),
        ("c1", "z", D(2024, 1, 3), None, D(2024, 1, 3, 5)),
    ]
    h = timestamp_history(spark.createDataFrame(rows, SCHEMA), "k", ["a"])
    assert [r.a for r in h.orderBy("valid_from").collect()] == ["x", "z"]


def test_check_history_null_safe_and_ignores_untracked(spark):
    schema = "k string, rating string, joined string, _ingested_at timestamp"
    rows = [
        ("m1", None, "a", D(2024, 1, 1, 2)),
        ("m1", "4.5", "a", D(2024, 1, 8, 2)),  # NULL -> value: new version
        ("m1", "4.5", "b", D(2024, 1, 15, 2)),  # only untracked column: nothing
    ]
    h = check_history(spark.createDataFrame(rows, schema), "k", ["rating"], ["rating", "joined"])
    got = [(r.rating, r.joined, r.valid_from, r.valid_to) for r in h.orderBy("valid_from").collect()]
    assert got == [(None, "a", D(2024, 1, 1, 2), D(2024, 1, 8, 2)), ("4.5", "a", D(2024, 1, 8, 2), None)]


def test_step_replay_equals_bulk_replay(spark):
    """Merging daily sources one run at a time gives the bulk replay's history."""
    rnd = random.Random(7)
    rows = []
    for day in range(1, 15):
        for k in ("k1", "k2", "k3"):
            if rnd.random() < 0.6:
                u = D(2024, 1, day) - dt.timedelta(hours=rnd.randint(0, 60))
                rows.append((k, f"v{day}", u, None, D(2024, 1, day, 2)))
    df = spark.createDataFrame(rows, SCHEMA)
    bulk = timestamp_history(df, "k", ["a", "updated_at"])
    hist = None
    from ledgerloom.plans.silver import latest_per_key

    for day in range(1, 15):
        cut = D(2024, 1, day, 23)
        src = latest_per_key(df.where(F.col("_ingested_at") <= cut), ["k"], ["updated_at", "_ingested_at"])
        hist = snapshot_step(hist, src, "k", ["a", "updated_at"], cut, strategy="timestamp")
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _versions(bulk, ("k", "a", "valid_from", "valid_to", "scd_id")) == _versions(
        hist, ("k", "a", "valid_from", "valid_to", "scd_id"))
    # a rerun over the same source changes nothing
    again = snapshot_step(hist, src, "k", ["a", "updated_at"], cut, strategy="timestamp")
    assert _versions(again, ("k", "a", "valid_from", "valid_to")) == _versions(hist, ("k", "a", "valid_from", "valid_to"))


def test_snapshot_step_hard_delete_and_return(spark):
    schema = "k string, v string"
    s1 = spark.createDataFrame([("m1", "a")], schema)
    h = snapshot_step(None, s1, "k", ["v"], D(2024, 1, 1), strategy="check", tracked_cols=["v"])
    empty = spark.createDataFrame([], schema)
    h = snapshot_step(h, empty, "k", ["v"], D(2024, 1, 8), strategy="check", tracked_cols=["v"],
                      invalidate_hard_deletes=True)
    h = snapshot_step(h, s1, "k", ["v"], D(2024, 1, 15), strategy="check", tracked_cols=["v"],
                      invalidate_hard_deletes=True)
    assert _versions(h) == [("m1", D(2024, 1, 1), D(2024, 1, 8)), ("m1", D(2024, 1, 15), None)]


def test_backdate_first_version(spark):
    rows = [("w1", D(2024, 1, 5), D(2024, 1, 10), D(2024, 1, 1)), ("w1", D(2024, 1, 10), None, D(2024, 1, 1)),
            ("w2", D(2024, 1, 5), None, None)]
    h = spark.createDataFrame(rows, "k string, valid_from timestamp, valid_to timestamp, created_at timestamp")
    got = _versions(backdate_first_version(h, "k"))
    far = D(9999, 12, 31)
    assert got == [("w1", D(2024, 1, 1), D(2024, 1, 10)), ("w1", D(2024, 1, 10), far), ("w2", D(2024, 1, 5), far)]
