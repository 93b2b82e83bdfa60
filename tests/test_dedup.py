import datetime as dt

from ledgerloom.operators.dedup import latest_per_key
from ledgerloom.plans import silver


def test_latest_ingested_wins_and_null_keys_drop(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame(
        [("k1", "old", t1), ("k1", "new", t2), ("k2", "only", t1), (None, "nokey", t2), ("k2", "only", t1)],
        "k string, v string, _ingested_at timestamp",
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["_ingested_at"]).collect()}
    assert got == {"k1": "new", "k2": "only"}


def test_newer_update_beats_later_ingested_older_version(spark):
    rows = [
        ("w1", "c1", "Wallet", "Active", "USD", "10.00", "2024-01-01 00:00:00", "2024-01-05 00:00:00",
         dt.datetime(2024, 1, 6), "postgres", "b1"),
        ("w1", "c1", "Wallet", "Frozen", "USD", "5.00", "2024-01-01 00:00:00", "2024-01-03 00:00:00",
         dt.datetime(2024, 1, 9), "postgres", "backfill-b2"),
        ("w1", "c1", "Wallet", "Closed", "USD", "5.00", "2024-01-01 00:00:00", "N/A",
         dt.datetime(2024, 1, 10), "postgres", "b3"),
    ]
    schema = ("wallet_id string, customer_id string, wallet_type string, wallet_status string, currency string, "
              "current_balance string, created_at string, updated_at string, _ingested_at timestamp, "
              "source_system string, batch_id string")
    got = silver.stg_wallet_accounts(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1 and got[0].wallet_status == "Active"
