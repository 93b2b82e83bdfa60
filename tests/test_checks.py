"""Data checks and plain lookups on rows whose results are worked out by hand.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.jobs.columns import batch_high_watermarks
from ledgerloom.plans.gold import current_wallet_totals, lookup_type1

D = dt.datetime


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lookup_keeps_events_without_a_match(spark):
    events = spark.createDataFrame([("1", "d1"), ("2", "gone"), ("3", None)], "id string, device_id string")
    devices = spark.createDataFrame([("d1", "phone"), (None, "unknown")], "device_id string, device_type string")
    found = lookup_type1(events, devices, "device_id", {"device_type": "kind"})
    assert _rows(found) == [("1", "d1", "phone"), ("2", "gone", None), ("3", None, None)]


def test_wallet_totals_cover_all_versions_of_current_wallets(spark):
    versions = [("s1", "w1", "Active", False), ("s2", "w1", "Closed", True), ("s3", "w2", "Active", True),
                ("s4", "w3", "Active", False)]
    dim = spark.createDataFrame(versions, "wallet_sk string, wallet_id string, wallet_status string, is_current boolean")
    fact = spark.createDataFrame([("s1", "1.50"), ("s2", "2.00"), ("s2", None), ("s4", "9.00"), (None, "7.00")],
                                 "wallet_sk string, amount string")
    found = current_wallet_totals(fact.withColumn("amount", F.col("amount").cast("decimal(18,2)")), dim)
    assert _rows(found) == [("w1", "Closed", 3, Decimal("3.50"), Decimal("1.750000")), ("w2", "Active", 0, Decimal("0.00"), None)]
