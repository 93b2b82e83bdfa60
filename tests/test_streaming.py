"""Streams reach the batch result, whatever the micro-batch split, and restarts add nothing."""

import datetime as dt
import json
import os
import time

from ledgerloom.plans.api import api_bronze_rows
from ledgerloom.plans.schema import TRANSACTION_COLUMNS
from ledgerloom.plans.silver import stg_transactions
from ledgerloom.streaming.api_pages import bronze_rows, start_api_stream
from ledgerloom.streaming.silver import start_silver_stream

D = dt.datetime
PAGE_SCHEMA = ("fetch_id string, run_id string, date_from string, date_to string, page int, page_size int, "
               "fetched_at timestamp, http_status int, body string")


def _page(fetch_id, run, page, items, end):
    body = {"data": [{"transaction_id": i, "amount": 1.25, "fraud_flag": "false",
                      "transaction_timestamp": "2024-01-01T00:00:00Z"} for i in items],
            "links": {"next": None if end else "more"}}
    return (fetch_id, run, "2024-01-01", "2024-01-01", page, 2, D(2024, 1, 2), 200, json.dumps(body))


def test_api_stream_waits_for_page_order_and_survives_restart(spark, tmp_path):
    folder = str(tmp_path / "pages")
    # the second page of r1 arrives in an earlier file than its first page
    files = [[_page("f2", "r1", 2, ["b", None], True)],
             [_page("f1", "r1", 1, ["a", "a"], False), _page("f3", "r2", 1, ["c"], True),
              _page("f4", "r2", 2, ["never"], True)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)
    pages = spark.read.parquet(os.path.join(folder, "*"))
    spark.sql("CREATE DATABASE IF NOT EXISTS t_stream")
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        q = start_api_stream(spark, os.path.join(folder, "*"), "t_stream.store", "t_stream.landing", ckpt,
                             pages.schema)
        q.awaitTermination()
    got = sorted(tuple(r) for r in bronze_rows(spark, "t_stream.landing").collect())
    batch = api_bronze_rows(pages).where("transaction_id IS NOT NULL").select(*TRANSACTION_COLUMNS, "source_system",
                                                                              "batch_id")
    want = sorted(tuple(r) for r in batch.collect())
    assert got == want
    assert sorted(r[0] for r in got) == ["a", "a", "b", "c"]


def test_silver_stream_equals_silver_view(spark, data_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_transactions.parquet"))
    folder = str(tmp_path / "landed")
    # land the table as three files so it arrives in several micro-batches, later landings first
    raw.where("batch_id >= 'sched-20240301'").coalesce(1).write.parquet(os.path.join(folder, "a"))
    raw.where("batch_id < 'sched-20240301' AND batch_id >= 'sched-20240201'").coalesce(1).write.parquet(
        os.path.join(folder, "b"))
    raw.where("batch_id < 'sched-20240201' OR batch_id LIKE 'backfill-%' AND batch_id < 'backfill-sched-20240201'"
              ).coalesce(1).write.parquet(os.path.join(folder, "c"))
    spark.sql("CREATE DATABASE IF NOT EXISTS t_stream2")
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        q = start_silver_stream(spark, os.path.join(folder, "*"), "t_stream2.latest", "t_stream2.quarantine", ckpt,
                                raw.schema)
        q.awaitTermination()
    cols = ["transaction_id", "transaction_timestamp", "amount", "status", "fraud_flag", "_ingested_at", "batch_id"]
    streamed = spark.table("t_stream2.latest").select(*cols)
    batch = stg_transactions(spark.read.parquet(os.path.join(folder, "*"))).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_a_backlog_is_merged_in_one_micro_batch(spark, tmp_path):
    columns = [*TRANSACTION_COLUMNS, "_ingested_at", "source_system", "batch_id"]
    times = "timestamp'2024-01-02' + make_interval(0, 0, 0, 0, 0, 0, id) AS _ingested_at"
    rows = spark.range(40).selectExpr("id", times, "'postgres' AS source_system", "'run' AS batch_id", *[
        {"transaction_id": "cast(id % 10 AS string) AS transaction_id", "amount": "cast(id AS string) AS amount"}.get(c, f"cast(NULL AS string) AS {c}")
        for c in TRANSACTION_COLUMNS]).select(*columns)
    rows.repartition(4).write.parquet(f"{tmp_path}/landed")
    spark.sql("CREATE DATABASE IF NOT EXISTS t_stream3")
    q = start_silver_stream(spark, f"{tmp_path}/landed", "t_stream3.latest", "t_stream3.quarantine", f"{tmp_path}/ckpt", rows.schema,
                            max_files_per_trigger=None)
    q.awaitTermination()
    assert [p["batchId"] for p in q.recentProgress if p["numInputRows"]] == [0]
    found = {r.transaction_id: int(r.amount) for r in spark.table("t_stream3.latest").collect()}
    assert found == {str(i): 30 + i for i in range(10)}
