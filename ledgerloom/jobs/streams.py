"""Streaming jobs run to completion over the landed tables (``availableNow``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.session import checkpoint_dir, scratch_path
from ledgerloom.sources.rest import LandedPageFetcher, paged_source, store_pages
from ledgerloom.streaming.api_days import start_day_stream
from ledgerloom.streaming.api_pages import bronze_rows, start_api_stream
from ledgerloom.streaming.silver import STATE_COLUMNS, start_silver_stream


# After the whole table has streamed, the latest-state table equals silver transactions, in SQL.
SILVER_STREAM_SQL = f"""SELECT transaction_id, transaction_timestamp, amount, status, fraud_flag, _ingested_at, batch_id
FROM ({sqlf.stg_transactions()})"""


def _names(spark: SparkSession, db: str, *names: str) -> list[str]:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    tag = uuid.uuid4().hex[:10]
    return [f"{db}.{n}_{tag}" for n in names]


def _table(root: str, name: str) -> str:
    """A pattern that matches the table alone, whether it is one file or a folder of part files."""
    return f"{root}/{{{name}.parquet}}"


def transactions_to_silver_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed transactions into a latest-state silver table; returns the table."""
    checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    path = _table(root, "raw_transactions")
    table, qtable = _names(spark, "silver", "transactions_latest", "transactions_quarantine")
    q = start_silver_stream(spark, path, table, qtable, scratch_path(spark, "silver-stream"),
                            wh.raw("raw_transactions").schema, max_files_per_trigger=None)
    q.awaitTermination()
    return spark.table(table).select(*[c for c in STATE_COLUMNS if c != "transaction_date"])


def api_pages_to_bronze_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed API pages into bronze transactions; returns the bronze rows."""
    checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    path = _table(root, "api_pages")
    store, landing = _names(spark, "bronze", "api_page_store", "api_landing")
    q = start_api_stream(spark, path, store, landing, scratch_path(spark, "api-stream"),
                         wh.raw("api_pages").schema)
    q.awaitTermination()
    return bronze_rows(spark, landing)


API_DAYS_SQL = f"""SELECT date_from AS day, transaction_id, transaction_timestamp, amount, status, fraud_flag
FROM ({sqlf.api_rows()})"""


def api_days_stream(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of every day that the landed API responses span, requested day by day as a stream."""
    pages = Warehouse(spark, root).raw("api_pages")
    span = pages.agg(F.min("date_from"), F.max("date_from")).first()
    served = scratch_path(spark, "api-pages")
    store_pages(pages, served, "date_from")
    source = paged_source(LandedPageFetcher(served, "date_from"), "ledgerloom_api_days")
    spark.dataSource.register(source)
    path = scratch_path(spark, "api-days")
    first, last = span if span[0] else ("1970-01-01", "1970-01-01")
    options = {"first_day": first, "last_day": last}
    start_day_stream(spark, source.name(), options, path, scratch_path(spark, "api-days-offsets")).awaitTermination()
    return spark.read.parquet(path).select("day", "transaction_id", "transaction_timestamp", "amount", "status", "fraud_flag")
