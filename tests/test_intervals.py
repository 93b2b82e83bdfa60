import random

from pyspark.sql import functions as F

from ledgerloom.operators.asof import point_in_time_join, version_runs
from ledgerloom.operators.intervals import chained_windows

END = 1000


def _versions(rng, ids, owners=None):
    """Random windows per id, some with gaps, as (sk, id[, owner], from, to) in hours."""
    rows = []
    for i in ids:
        at = rng.randrange(0, 30)
        for n in range(rng.randrange(0, 7)):
            to = END if rng.random() < 0.2 else at + rng.randrange(1, 40)
            owner = (rng.choice(owners),) if owners else ()
            rows.append((f"{i}#{n}", i, *owner, at, to))
            if to == END:
                break
            at = to + rng.choice([0, 0, 0, 5])
    return rows


def _windows(spark, rows, names):
    df = spark.createDataFrame(rows, f"{names}, f long, t long")
    return df.select(
        *df.columns[:-2], F.timestamp_seconds(F.col("f") * 3600).alias("valid_from"), F.timestamp_seconds(F.col("t") * 3600).alias("valid_to")
    )


def test_one_lookup_equals_two(spark):
    rng = random.Random(8)
    wallets = _versions(rng, [f"w{i}" for i in range(25)], ["c1", "c2", "c3", "c9", None])
    customers = _versions(rng, [f"c{i}" for i in range(1, 5)])
    found = chained_windows(
        _windows(spark, wallets, "wallet_sk string, wallet_id string, customer_id string"),
        _windows(spark, customers, "customer_sk string, customer_id string"),
        "wallet_id",
        "customer_id",
    ).select("wallet_id", "valid_from", "valid_to", "outer.wallet_sk", "inner.customer_sk")
    events = [(f"w{i}", h) for i in range(26) for h in range(0, 200, 3)]
    table = spark.createDataFrame(events, "wallet_id string, h long").withColumn("ts", F.timestamp_seconds(F.col("h") * 3600))
    keys = {"wallet_sk": "wallet_sk", "customer_sk": "customer_sk"}
    got = point_in_time_join(table, found, "wallet_id", "ts", "wallet_id", keys).select("wallet_id", "h", *keys).collect()

    def at(versions, key, hour):
        return next((v for v in versions if v[1] == key and v[-2] <= hour < v[-1]), None)

    want = []
    for wallet, hour in events:
        version = at(wallets, wallet, hour)
        owner = at(customers, version[2], hour) if version else None
        want.append((wallet, hour, version and version[0], owner and owner[0]))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_cut_windows_are_packed_without_another_sort(spark):
    windows = _windows(spark, [("w#0", "w", "c", 0, 5)], "wallet_sk string, wallet_id string, customer_id string")
    owners = _windows(spark, [("c#0", "c", 0, 9)], "customer_sk string, customer_id string")
    cut = chained_windows(windows, owners, "wallet_id", "customer_id").selectExpr(
        "wallet_id _k", "valid_from _vf", "valid_to _vt", "inner.customer_sk")

    def sorts(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Sort [") + plan.count("ObjectHashAggregate(")

    assert sorts(version_runs(cut)) == sorts(cut)


def test_gap_before_the_next_owner(spark):
    windows = _windows(spark, [("w#0", "w", "c1", 0, 5), ("w#1", "w", "c1", 5, 5), ("w#2", "w", "c2", 8, 12)],
                       "wallet_sk string, wallet_id string, customer_id string")
    owners = _windows(spark, [("c1#0", "c1", 0, 3), ("c1#1", "c1", 3, 7), ("c1#2", "c1", 7, 99), ("c2#0", "c2", 9, 99)],
                      "customer_sk string, customer_id string")
    cut = chained_windows(windows, owners, "wallet_id", "customer_id").selectExpr(
        "unix_seconds(valid_from) div 3600", "unix_seconds(valid_to) div 3600", "outer.wallet_sk", "inner.customer_sk")
    assert sorted(map(tuple, cut.where("valid_from < valid_to").collect())) == [
        (0, 3, "w#0", "c1#0"), (3, 5, "w#0", "c1#1"), (8, 9, "w#2", None), (9, 12, "w#2", "c2#0")]
