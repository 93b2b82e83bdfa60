import datetime as dt
import json

import pytest
from ledgerloom.operators.quarantine import quarantine_records, split_quarantined
from ledgerloom.operators.upsert import DuplicateSourceKeyError, upsert, upsert_table

D = dt.datetime


def test_quarantine_split_single_composite_and_absent_keys(spark):
    df = spark.createDataFrame([("C1",), (None,), ("C3",)], "customer_id string")
    clean, bad = split_quarantined(df, ["customer_id"])
    assert clean.count() == 2
    assert [r.reason for r in bad.collect()] == ["null natural key column(s): customer_id"]
    comp = spark.createDataFrame([("A1", "B1"), ("A2", None), (None, "B3")], "a string, b string")
    clean, bad = split_quarantined(comp, ["a", "b"])
    assert clean.count() == 1 and bad.count() == 2
    clean, bad = split_quarantined(df, ["missing_col"])
    assert clean.count() == 3 and bad.count() == 0


def test_quarantine_records_round_trip_json(spark):
    # made-up rows for the test
    df = spark.createDataFrame([(None, "Ann", D(2024, 1, 2, 3, 4, 5), "b1", "csv")],
                               "customer_id string, name string, _ingested_at timestamp, batch_id string, source_system string")
    _, bad = split_quarantined(df, ["customer_id"])
    rec = quarantine_records(bad, "customers", row_cols=df.columns).collect()[0]
    assert rec.run_id == "b1" and rec.table_name == "customers"
    parsed = json.loads(rec.row_data)
    assert parsed["customer_id"] is None and parsed["name"] == "Ann"
    assert parsed["_ingested_at"].startswith("2024-01-02T03:04:05")


def test_upsert_semantics_and_duplicate_rejection(spark):
    tgt = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    src = spark.createDataFrame([("2", "B", "x"), ("3", "c", "y")], "id string, v string, extra string")
    got = sorted(tuple(r) for r in upsert(tgt, src, ["id"]).collect())
    assert got == [("1", "a", None), ("2", "B", "x"), ("3", "c", "y")]
    dup = spark.createDataFrame([("3", "c"), ("3", "d")], "id string, v string")
    with pytest.raises(DuplicateSourceKeyError):
        upsert(tgt, dup, ["id"])


def test_upsert_table_moves_row_and_drops_emptied_partition(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_upsert")
    tgt = spark.createDataFrame([("1", "a", dt.date(2024, 1, 1)), ("2", "b", dt.date(2024, 1, 2))],
                                "id string, v string, d date")
    tgt.write.mode("overwrite").partitionBy("d").saveAsTable("t_upsert.f")
    src = spark.createDataFrame([("1", "a2", dt.date(2024, 1, 3))], "id string, v string, d date")
    emptied = upsert_table(spark, "t_upsert.f", src, ["id"], "d")
    assert emptied == [dt.date(2024, 1, 1)]
    rows = sorted(tuple(r) for r in spark.table("t_upsert.f").collect())
    assert rows == [("1", "a2", dt.date(2024, 1, 3)), ("2", "b", dt.date(2024, 1, 2))]
    upsert_table(spark, "t_upsert.f", src, ["id"], "d")
    assert sorted(tuple(r) for r in spark.table("t_upsert.f").collect()) == rows


def test_publish_twice_leaves_one_copy(spark):
    from ledgerloom.operators.publish import publish_table

    df = spark.createDataFrame([("m1", "a"), ("m2", "b")], "merchant_id string, name string")
    publish_table(spark, df, "t_pub", "merchants")
    publish_table(spark, df.where("merchant_id = 'm1'"), "t_pub", "merchants")
    assert [r.merchant_id for r in spark.table("t_pub.merchants").collect()] == ["m1"]
