"""Inputs that differ from what the landed tables usually hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import parse_date_multi, parse_timestamp_multi
from ledgerloom.jobs import streams
from ledgerloom.operators.publish import publish_table
from ledgerloom.operators.quarantine import split_quarantined


@pytest.mark.parametrize("text", ["003/7/2024", "3/007/2024", "3/7/20245"])
def test_dates_with_too_many_digits_are_not_read(spark, text):
    assert spark.range(1).select(parse_date_multi(F.lit(text))).first()[0] is None


@pytest.mark.parametrize("text", ["3/7/2024 009:05", "2024-03-07 09:05:00 Europe/Paris"])
def test_times_of_other_formats_are_not_read(spark, text):
    assert spark.range(1).select(parse_timestamp_multi(F.lit(text))).first()[0] is None


def test_iso_times_with_offsets_are_read(spark):
    read = spark.range(1).select(F.unix_micros(parse_timestamp_multi(F.lit("2024-03-07T09:05:00.5+02:00")))).first()[0]
    want = dt.datetime(2024, 3, 7, 7, 5, 0, 500_000, tzinfo=dt.timezone.utc)
    assert read == want.timestamp() * 1e6


def test_absent_and_nan_keys(spark):
    rows = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "k double")
    assert split_quarantined(rows, ["k", "gone"])[1].count() == 0
    clean, rejected = split_quarantined(rows, ["k"])
    assert clean.count() == 1
    assert [r["reason"].endswith(": k") for r in rejected.collect()] == [True, True]


def test_publishing_other_columns_replaces_the_old_ones(spark):
    publish_table(spark, spark.range(3).toDF("a"), "edge_inputs", "t")
    publish_table(spark, spark.range(2).selectExpr("'x' as b", "id as c"), "edge_inputs", "t")
    assert spark.table("edge_inputs.t").columns == ["b", "c"] and spark.table("edge_inputs.t").count() == 2


def test_stream_reads_a_table_of_several_files(spark, data_dir, tmp_path):
    whole = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{whole}/raw_transactions.parquet").repartition(3).write.parquet(
        f"{tmp_path}/raw_transactions.parquet"
    )
    parts = streams.transactions_to_silver_stream(spark, str(tmp_path)).select("transaction_id")
    one = streams.transactions_to_silver_stream(spark, whole).select("transaction_id")
    assert parts.count() > 0 and parts.exceptAll(one).isEmpty() and one.exceptAll(parts).isEmpty()
