import datetime as dt
import os
import re

import duckdb
import pytest

from ledgerloom.jobs import activity as jobs
from ledgerloom.plans import activity

CASES = {
    "retention": (jobs.customer_retention, jobs.CUSTOMER_RETENTION_SQL),
    "balances": (jobs.daily_wallet_balances, jobs.DAILY_WALLET_BALANCES_SQL),
    "features": (jobs.fraud_features, jobs.FRAUD_FEATURES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("transactions", "customers", "wallets", "merchants", "devices", "payment_methods"):
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM read_parquet('{root}/raw_{t}.parquet')")
    want = sorted(map(str, con.execute(sql).fetchall()))
    assert sorted(str(tuple(r)) for r in job(spark, root).collect()) == want


def test_retention_of_a_few_customers(spark):
    days = [("a", "2024-01-01"), ("a", "2024-01-07"), ("a", "2024-01-15"), ("b", "2024-01-03"), ("c", "2024-01-14"), (None, "2024-01-01"), ("d", None)]
    rows = spark.createDataFrame(days, "customer_id string, t string")
    found = activity.weekly_retention(rows.selectExpr("customer_id", "cast(t as timestamp) transaction_timestamp"))
    one, two, three = (dt.date(2024, 1, d) for d in (1, 8, 15))
    assert sorted(map(tuple, found.collect())) == [(one, one, 2, 2), (one, three, 2, 1), (two, two, 1, 1)]


def test_balances_of_a_few_wallets(spark):
    versions = [
        ("w1", "EUR", "Active", "10.00", "2023-12-05"), ("w1", "EUR", "Active", "12.00", "2024-01-02 08:00:00"),
        ("w1", "EUR", "Closed", "-1.50", "2024-01-02 23:59:59"), ("w2", "EUR", "Active", None, "2024-01-03"),
        ("w3", None, "Active", "5.00", "2024-01-05"),
    ]
    rows = spark.createDataFrame(versions, "wallet_id string, currency string, wallet_status string, b string, t string")
    history = rows.selectExpr("*", "cast(b as decimal(18,2)) current_balance", "cast(t as timestamp) valid_from")
    found = activity.daily_balances(history, dt.date(2024, 1, 1), dt.date(2024, 1, 4)).collect()
    assert sorted((r[0].day, *r[1:4], None if r[4] is None else str(r[4])) for r in found) == [
        (1, "EUR", "Active", 1, "10.00"), (2, "EUR", "Closed", 1, "-1.50"), (3, "EUR", "Active", 1, None),
        (3, "EUR", "Closed", 1, "-1.50"), (4, "EUR", "Active", 1, None), (4, "EUR", "Closed", 1, "-1.50"),
    ]


def test_features_look_only_at_the_past(spark):
    rows = [
        ("1", "w", "2024-01-01 10:00:00", "5.00", "EUR", "m", "d"), ("2", "w", "2024-01-02 10:00:00", "6.00", "EUR", "m", None),
        ("3", "w", "2024-01-02 10:00:00", "7.00", "USD", "n", "d"), ("4", "w", "2024-01-02 11:00:00", None, "EUR", "n", "e"),
        ("5", "w", "2024-02-01 00:00:00", "8.00", "EUR", "m", "e"), ("6", None, "2024-01-01 10:00:00", "5.00", "EUR", "m", "d"),
        ("7", "w", None, "5.00", "EUR", "m", "d"),
    ]
    names = "transaction_id string, wallet_id string, t string, a string, currency string, merchant_id string, device_id string"
    table = spark.createDataFrame(rows, names).selectExpr(
        "*", "cast(a as decimal(18,2)) amount", "cast(t as timestamp) transaction_timestamp", "true fraud_flag"
    )

    def features(df):
        found = activity.fraud_features(df).drop("wallet_id", "transaction_timestamp", "fraud_flag").collect()
        return {r[0]: (str(r[1])[5:13] if r[1] else None, *r[2:4], None if r[4] is None else str(r[4]), *r[5:]) for r in found}

    found = features(table)
    assert found == {
        "1": (None, 0, 0, "0.00", True, True),
        "2": ("01-01 10", 0, 1, "5.00", False, None),
        "3": ("01-01 10", 0, 1, "0.00", True, False),
        "4": ("01-02 10", 2, 2, "6.00", False, True),
        "5": ("01-02 11", 0, 0, "0.00", False, False),
        "6": (None,) * 6,
        "7": (None,) * 6,
    }
    earlier = features(table.where("transaction_id < '4'"))
    assert earlier == {k: found[k] for k in "123"}


def test_feature_windows_are_running_totals(spark):
    """A window that slides row by row adds up its content anew for each row of a busy wallet."""
    names = "transaction_id string, wallet_id string, transaction_timestamp timestamp, amount decimal(18,2), currency string, merchant_id string, device_id string, fraud_flag boolean"
    plan = activity.fraud_features(spark.createDataFrame([], names))._jdf.queryExecution().optimizedPlan().toString()
    frames = set(re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+), [^)]*\)", plan))
    assert frames == {"unboundedpreceding$()"}
