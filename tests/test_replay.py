"""The fact replay equals a literal run-by-run replay (rebuild, slice, merge) done in DuckDB."""

import datetime as dt
import decimal
import os
import random

import duckdb
from pyspark.sql import functions as F

from ledgerloom.jobs import sql_fragments as q
from ledgerloom.jobs.tables import incremental_fact_replay

TABLES = ("raw_transactions", "raw_customers", "raw_wallets", "raw_merchants", "raw_devices", "raw_payment_methods")


def _cut(t, r):
    return f"(SELECT * FROM {t} WHERE _ingested_at <= TIMESTAMPTZ '{r.isoformat()}')"


def _fact_sql(r, stg_filter=None):
    stg = q.stg_transactions(_cut("raw_transactions", r))
    if stg_filter:
        stg = f"SELECT * FROM ({stg}) WHERE {stg_filter}"
    return q.fact(
        stg_sql=stg,
        wallets=q.timestamp_snapshot(q.typed_wallets(_cut("raw_wallets", r)), _cut("raw_wallets", r), "wallet_id",
                                     q.WALLET_ATTRS, q.WALLET_TIES),
        customers=q.timestamp_snapshot(q.typed_customers(_cut("raw_customers", r)), _cut("raw_customers", r),
                                       "customer_id", q.CUSTOMER_ATTRS, q.CUSTOMER_TIES),
        merchants=q.snapshot_merchants(_cut("raw_merchants", r)),
        devices=q.stg_simple(_cut("raw_devices", r), "device_id", ["device_type", "operating_system"]),
        methods=q.stg_simple(_cut("raw_payment_methods", r), "payment_method_id", ["payment_method", "provider"]),
    )


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def test_replay_matches_literal_replay(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    runs = con.execute("SELECT CAST(_ingested_at AS DATE), max(_ingested_at) FROM raw_transactions "
                       "GROUP BY 1 ORDER BY 1").fetchall()
    con.execute(f"CREATE TABLE fact AS {_fact_sql(runs[0][1])}")
    for _, r in runs[1:]:
        top = con.execute("SELECT coalesce(max(transaction_timestamp), TIMESTAMP '1900-01-01') FROM fact").fetchone()[0]
        bound = top - dt.timedelta(days=3)
        con.execute("CREATE OR REPLACE TEMP TABLE slice AS "
                    + _fact_sql(r, stg_filter=f"transaction_timestamp >= TIMESTAMP '{bound}'"))
        con.execute("DELETE FROM fact WHERE transaction_id IN (SELECT transaction_id FROM slice)")
        con.execute("INSERT INTO fact SELECT * FROM slice")
    want = sorted(tuple(_norm(x) for x in row) for row in con.execute("SELECT * FROM fact").fetchall())
    got = sorted(tuple(_norm(x) for x in row) for row in incremental_fact_replay(spark, root).collect())
    assert got == want


def _write(spark, folder, name, rows, cols, lineage=True):
    schema = ", ".join(f"{c} string" for c in cols)
    if lineage:
        schema += ", _ingested_at timestamp, source_system string, batch_id string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_replay_with_a_dimension_day_split_by_the_cut(spark, tmp_path):
    """A wallet landing on one day both before and after a run time (made-up rows for the test)."""
    folder = str(tmp_path)
    D = dt.datetime
    tx_cols = ["transaction_id", "wallet_id", "merchant_id", "payment_method_id", "device_id",
               "transaction_timestamp", "amount", "transaction_fee", "cashback", "loyalty_points", "status",
               "transaction_type", "location_city", "currency", "fraud_flag"]

    def tx(i, ts, landed):
        return (f"t{i}", "w1", "m1", "pm1", "d1", ts, "1.00", "0", "0", "1", "Success", "Payment", "X", "USD",
                "false", landed, "postgres", f"b{landed.day}")

    # t2's last run is the Jan 4 run: the far-future t3 lands with it, so the next run's window skips t2
    _write(spark, folder, "raw_transactions",
           [tx(1, "2024-01-01 10:00:00", D(2024, 1, 2, 2, 34)), tx(2, "2024-01-03 20:00:00", D(2024, 1, 4, 2, 34)),
            tx(3, "2024-01-20 00:00:00", D(2024, 1, 4, 2, 34)), tx(4, "2024-01-20 01:00:00", D(2024, 1, 5, 2, 34))],
           tx_cols)
    w_cols = ["wallet_id", "customer_id", "wallet_type", "wallet_status", "currency", "current_balance",
              "created_at", "updated_at"]
    _write(spark, folder, "raw_wallets",
           [("w1", "c1", "W", "Active", "USD", "1.00", "2023-12-01 00:00:00", "2023-12-01 00:00:00",
             D(2024, 1, 2, 1, 0), "postgres", "a"),
            ("w1", "c2", "W", "Active", "USD", "2.00", "2023-12-01 00:00:00", "2024-01-03 12:00:00",
             D(2024, 1, 4, 2, 0), "postgres", "b"),
            ("w1", "c3", "W", "Active", "USD", "3.00", "2023-12-01 00:00:00", "2024-01-03 18:00:00",
             D(2024, 1, 4, 5, 0), "postgres", "c")], w_cols)
    c_cols = ["customer_id", "first_name", "last_name", "gender", "date_of_birth", "email", "phone", "occupation",
              "income_level", "risk_level", "kyc_status", "city", "country", "registration_date", "created_at",
              "updated_at"]
    _write(spark, folder, "raw_customers",
           [(c, "A", "B", "F", "1/1/1990", "a@x", "1", "o", "i", "Low", "Verified", "X", "NG", "1/1/2020",
             "2023-11-01 00:00:00", "2023-11-01 00:00:00", D(2024, 1, 2, 1, 0), "postgres", "a")
            for c in ("c1", "c2", "c3")], c_cols)
    _write(spark, folder, "raw_merchants",
           [("m1", "M", "Food", "X", "NG", "4.5", "1/1/2020", D(2024, 1, 1, 1, 0), "csv", "f1")],
           ["merchant_id", "merchant_name", "merchant_category", "city", "country", "merchant_rating", "joined_date"])
    _write(spark, folder, "raw_devices", [("d1", "phone", "os", D(2024, 1, 1, 1, 0), "csv", "f1")],
           ["device_id", "device_type", "operating_system"])
    _write(spark, folder, "raw_payment_methods", [("pm1", "card", "p", D(2024, 1, 1, 1, 0), "csv", "f1")],
           ["payment_method_id", "payment_method", "provider"])

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    runs = con.execute("SELECT CAST(_ingested_at AS DATE), max(_ingested_at) FROM raw_transactions "
                       "GROUP BY 1 ORDER BY 1").fetchall()
    con.execute(f"CREATE TABLE fact AS {_fact_sql(runs[0][1])}")
    for _, r in runs[1:]:
        top = con.execute("SELECT coalesce(max(transaction_timestamp), TIMESTAMP '1900-01-01') FROM fact").fetchone()[0]
        bound = top - dt.timedelta(days=3)
        con.execute("CREATE OR REPLACE TEMP TABLE slice AS "
                    + _fact_sql(r, stg_filter=f"transaction_timestamp >= TIMESTAMP '{bound}'"))
        con.execute("DELETE FROM fact WHERE transaction_id IN (SELECT transaction_id FROM slice)")
        con.execute("INSERT INTO fact SELECT * FROM slice")
    want = sorted(tuple(_norm(x) for x in row) for row in con.execute("SELECT * FROM fact").fetchall())
    got = sorted(tuple(_norm(x) for x in row) for row in incremental_fact_replay(spark, folder).collect())
    assert got == want
    owners = {r[0]: r[2] for r in con.execute(
        "SELECT f.transaction_id, f.wallet_sk, c.customer_id FROM fact f LEFT JOIN ("
        + q.snapshot_customers() + ") c ON c.scd_id = f.customer_sk").fetchall()}
    assert owners["t2"] == "c2" and len(got) == 4
