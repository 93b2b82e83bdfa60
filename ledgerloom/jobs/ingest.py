"""Ingestion jobs: land extracted batches into bronze with quarantine and bookkeeping.

Each (source_system, batch_id) of a landed table is one extracted batch.  All new batches
of a table are landed by one group load (``ledgerloom/operators/group_loads.py``), which
marks, writes, reconciles and commits them together.

The bronze tables, logs and cursors share a name prefix.  Name it in the session setting
``spark.ledgerloom.bronze`` (for instance ``bronze.daily``) to keep them from run to run:
later runs then land only batches that are not there yet.  Without the setting each run
fills tables of its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import parse_timestamp_multi
from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators.group_loads import BACKFILL_PREFIX, BronzeStore, load_batches, reload_batch
from ledgerloom.operators.lineage import require_columns, require_rows
from ledgerloom.operators.observe import append_log, to_run_log
from ledgerloom.plans.api import API_SOURCE, api_bronze_rows
from ledgerloom.plans.silver import type_transactions
from ledgerloom.plans.schema import FULL_LOAD_TABLES, REQUIRED_COLUMNS, SOURCES, TRANSACTION_COLUMNS

UTC = dt.timezone.utc
BRONZE_SETTING = "spark.ledgerloom.bronze"
# The column whose greatest value is a table's load cursor; reference files are loaded whole.
CURSOR_COLUMNS = {"customers": "updated_at", "wallet_accounts": "updated_at", "transactions": "transaction_timestamp"}
# The log of all loaded batches, one row per batch.
COUNTS = (
    "source_system string, batch_id string, extracted_count bigint, first_landed_at timestamp, "
    "batch_cursor timestamp, written_count bigint, quarantined_count bigint, matched boolean, "
    "table_name string, load_id string"
)


class TablesFailed(RuntimeError):
    """Some source tables could not be landed; the others were."""

    def __init__(self, errors: dict[str, str]):
        super().__init__("; ".join(f"{name}: {error}" for name, error in errors.items()))


def bronze_store(spark: SparkSession) -> BronzeStore:
    """The lasting bronze tables that the session names, or new ones."""
    return BronzeStore(spark, spark.conf.get(BRONZE_SETTING, None) or f"bronze.run_{uuid.uuid4().hex[:10]}")


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


def _cursor(table_name: str) -> Column | None:
    column = CURSOR_COLUMNS.get(table_name)
    return parse_timestamp_multi(column) if column else None


def land_tables(spark: SparkSession, root: str, tables, store: BronzeStore, load_id: str) -> dict[str, str]:
    """Land the new batches of some source tables and log each table's outcome; returns the errors of those that failed."""
    wh = Warehouse(spark, root)
    outcomes = []
    for table_name in tables:
        raw_name, key, _ = SOURCES[table_name]
        started = dt.datetime.now(UTC)
        try:
            landed = require_columns(wh.raw(raw_name), REQUIRED_COLUMNS[raw_name], table_name)
            landed = require_rows(landed, table_name, allow_empty=raw_name not in FULL_LOAD_TABLES)
            load_batches(store, landed, table_name, key, load_id, _cursor(table_name))
            status, error = "success", None
        except Exception as e:  # one table failing must not stop the others
            status, error = "failed", str(e)
        outcomes.append((table_name, status, error, started, dt.datetime.now(UTC)))
    log = spark.createDataFrame(
        outcomes, "table_name string, status string, error_message string, started_at timestamp, ended_at timestamp")
    append_log(to_run_log(log.withColumns({"stage": F.lit("ingestion"), "pipeline_name": F.lit("bronze_ingestion"),
                                           "run_id": F.lit(load_id)})), store.run_log)
    return {name: error for name, status, error, *_ in outcomes if status == "failed"}


def loaded_batches(store: BronzeStore, tables) -> DataFrame:
    """Every loaded batch of some tables with its counts, as logged when it was loaded."""
    spark = store.spark
    if not spark.catalog.tableExists(store.reconciliation):
        return spark.createDataFrame([], COUNTS)
    return spark.table(store.reconciliation).where(F.col("table_name").isin(list(tables)))


def _land_and_count(spark: SparkSession, root: str, tables) -> DataFrame:
    store = bronze_store(spark)
    land_tables(spark, root, tables, store, new_load_id())
    return loaded_batches(store, tables).select(
        "table_name", "source_system", "batch_id", "extracted_count", "written_count", "quarantined_count", "matched")


def ingest_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land every batch of the six source tables with quarantine, reconciliation and run log."""
    return _land_and_count(spark, root, list(SOURCES))


def ingest_reference_files(spark: SparkSession, root: str) -> DataFrame:
    """Full-load reference files (merchants, devices, payment methods) landed with gates."""
    return _land_and_count(spark, root, [t for t, (raw, _, _) in SOURCES.items() if raw in FULL_LOAD_TABLES])


def _incremental_loads(spark: SparkSession, root: str, tables) -> DataFrame:
    """Land some tables and return, per batch in landing order, its counts and the cursor after it.

    The cursor after a batch is the greatest parsed value over extracted rows (quarantined
    included) of this and earlier batches of its table; backfill batches neither read nor
    move it.  The window holds one row per batch.
    """
    store = bronze_store(spark)
    errors = land_tables(spark, root, tables, store, new_load_id())
    if errors:
        raise TablesFailed(errors)
    per = loaded_batches(store, tables).groupBy("table_name", "batch_id").agg(
        F.min("first_landed_at").alias("_first"),
        *[F.sum(c).alias(c) for c in ("extracted_count", "written_count", "quarantined_count")],
        F.max("batch_cursor").alias("_batch_max"),
    )
    moves = F.when(~F.col("batch_id").startswith(BACKFILL_PREFIX), F.col("_batch_max"))
    w = Window.partitionBy("table_name").orderBy("_first", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("watermark_after", F.max(moves).over(w)).drop("_first", "_batch_max")


def customers_wallets_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load customers and wallets; per batch its counts and the committed cursor after it."""
    return _incremental_loads(spark, root, ["customers", "wallet_accounts"])


def transactions_database_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Load transactions; per database batch its counts and the committed cursor after it."""
    return _incremental_loads(spark, root, ["transactions"]).drop("table_name")


def api_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Land API pages as bronze rows, one batch per run; NULL-key rows are quarantined."""
    store, table_name = bronze_store(spark), "api_transactions"
    wh = Warehouse(spark, root)
    rows = wh.materialize(api_bronze_rows(wh.raw("api_pages")))
    columns = [*TRANSACTION_COLUMNS, "source_system", "batch_id"]
    load_batches(store, rows, table_name, "transaction_id", new_load_id(), F.col("transaction_timestamp"), "_fetched_at")
    if not spark.catalog.tableExists(store.rows(table_name)):  # no page held a row
        return rows.select(*columns)
    return spark.table(store.rows(table_name)).select(*columns)


def _landed_text(rows: DataFrame, landed_at: Column) -> DataFrame:
    """Typed transactions in the form in which bronze keeps them: every column as text."""
    return rows.withColumns({c: F.col(c).cast("string") for c in TRANSACTION_COLUMNS} | {"_ingested_at": landed_at})


def failover_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load each daily run's transactions from the database, and from the API where the database load failed.

    Both sources land in one bronze table, as batches of their own with a cursor for each
    source.  Returns per run the source used and the rows that it brought; a run without
    either source failed.
    """
    wh, store, table_name = Warehouse(spark, root), bronze_store(spark), "transactions"
    runs = wh.raw("run_log").where((F.col("stage") == "ingestion") & (F.col("table_name") == table_name))
    from_database = (F.col("pipeline_name") == "db_load") & (F.col("status") == "success")
    runs = wh.materialize(runs.groupBy("run_id").agg(F.coalesce(F.bool_or(from_database), F.lit(False)).alias("_db")))
    primary = runs.where("_db").select(F.col("run_id").alias("batch_id"))
    landed = wh.raw("raw_transactions").join(primary, "batch_id", "left_semi")
    load_batches(store, landed, table_name, "transaction_id", new_load_id(), _cursor(table_name))
    pages = wh.raw("api_pages").join(runs.where("NOT _db"), "run_id", "left_semi")
    fetched = wh.materialize(_landed_text(api_bronze_rows(pages), F.col("_fetched_at")).drop("_fetched_at", "page"))
    load_batches(store, fetched, table_name, "transaction_id", new_load_id(),
                 F.col("transaction_timestamp").cast("timestamp"))

    written = loaded_batches(store, [table_name]).groupBy(
        F.col("batch_id").alias("run_id"), (F.col("source_system") != API_SOURCE).alias("_db")
    ).agg(F.sum("written_count").alias("_rows"))
    paged = pages.select("run_id").distinct().withColumn("_paged", F.lit(True))
    source = F.when(F.col("_db"), "postgres").when(F.col("_paged"), API_SOURCE)
    return runs.join(written, ["run_id", "_db"], "left").join(paged, "run_id", "left").select(
        "run_id",
        source.alias("source_used"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.when(source.isNull(), "failed").otherwise("success").alias("status"),
    )


BACKFILL_LO = dt.datetime(2024, 2, 1, tzinfo=UTC)
BACKFILL_HI = dt.datetime(2024, 2, 8, tzinfo=UTC)
BACKFILL_BATCH = "backfill-manual"


# The fixed backfill window over silver transactions, in SQL.
BACKFILL_WINDOW_SQL = f"""
SELECT transaction_id, transaction_timestamp, amount, status, 'backfill-manual' AS batch_id
FROM ({sqlf.stg_transactions()})
WHERE transaction_timestamp >= TIMESTAMP '2024-02-01 00:00:00' AND transaction_timestamp < TIMESTAMP '2024-02-08 00:00:00'
"""

# Per landed batch of every source table: extracted, quarantined and written counts, in SQL.
INGEST_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, source_system, batch_id, count(*) AS extracted_count,
       count({key}) AS written_count, count(*) - count({key}) AS quarantined_count, true AS matched
FROM {raw} GROUP BY source_system, batch_id"""
    for table, (raw, key, _) in SOURCES.items()
)
INGEST_REFERENCE_FILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, source_system, batch_id, count(*) AS extracted_count,
       count({key}) AS written_count, count(*) - count({key}) AS quarantined_count, true AS matched
FROM {raw} GROUP BY source_system, batch_id"""
    for table, (raw, key, _) in SOURCES.items() if raw in FULL_LOAD_TABLES
)


def _watermark_sql(raw: str, key: str, cursor: str) -> str:
    return f"""WITH per AS (
  SELECT batch_id, min(_ingested_at) AS first_at, count(*) AS extracted_count,
         count(*) - count({key}) AS quarantined_count, max({sqlf.ts(cursor)}) AS batch_max
  FROM {raw} GROUP BY batch_id)
SELECT batch_id, extracted_count, extracted_count - quarantined_count AS written_count, quarantined_count,
       max(CASE WHEN NOT starts_with(batch_id, 'backfill-') THEN batch_max END)
         OVER (ORDER BY first_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_after
FROM per"""


# Per database batch of transactions: counts and the committed cursor after it, in SQL.
TRANSACTIONS_DATABASE_SQL = _watermark_sql("raw_transactions", "transaction_id", "transaction_timestamp")
CUSTOMERS_WALLETS_SQL = f"""
SELECT 'customers' AS table_name, * FROM ({_watermark_sql("raw_customers", "customer_id", "updated_at")})
UNION ALL
SELECT 'wallet_accounts', * FROM ({_watermark_sql("raw_wallets", "wallet_id", "updated_at")})
"""


# Flattened API rows with NULL keys quarantined, in SQL.
API_TRANSACTIONS_SQL = f"""
SELECT transaction_id, wallet_id, merchant_id, payment_method_id, device_id, transaction_timestamp, amount,
       transaction_fee, cashback, loyalty_points, status, transaction_type, location_city, currency, fraud_flag,
       'transactions_api' AS source_system, run_id AS batch_id
FROM ({sqlf.api_rows()}) WHERE transaction_id IS NOT NULL
"""

# Per daily run: database load if it succeeded, else the API fallback, else failed, in SQL.
FAILOVER_LOADS_SQL = f"""
WITH runs AS (
  SELECT run_id, max(CASE WHEN pipeline_name = 'db_load' AND status = 'success' THEN 1 ELSE 0 END) AS db_ok
  FROM run_log WHERE stage = 'ingestion' AND table_name = 'transactions' GROUP BY run_id),
db AS (SELECT batch_id AS run_id, count(*) AS n FROM raw_transactions WHERE transaction_id IS NOT NULL
       GROUP BY batch_id),
pages AS (SELECT DISTINCT run_id FROM api_pages),
api AS (SELECT run_id, count(*) AS n FROM ({sqlf.api_rows()}) WHERE transaction_id IS NOT NULL GROUP BY run_id)
SELECT r.run_id,
       CASE WHEN r.db_ok = 1 THEN 'postgres' WHEN p.run_id IS NOT NULL THEN 'transactions_api' END AS source_used,
       CASE WHEN r.db_ok = 1 THEN coalesce(db.n, 0) WHEN p.run_id IS NOT NULL THEN coalesce(api.n, 0) ELSE 0 END
         AS rows_loaded,
       CASE WHEN r.db_ok = 1 OR p.run_id IS NOT NULL THEN 'success' ELSE 'failed' END AS status
FROM runs r LEFT JOIN db USING (run_id) LEFT JOIN pages p USING (run_id) LEFT JOIN api USING (run_id)
"""


def backfill_window(spark: SparkSession, root: str) -> DataFrame:
    """Load the current transactions of a fixed half-open window again, as batch 'backfill-manual'.

    A second run replaces the batch.  Returns the batch as the bronze table holds it, typed.
    """
    wh, store, table_name = Warehouse(spark, root), bronze_store(spark), "transactions"
    ts = F.col("transaction_timestamp")
    rows = wh.stg_transactions.where(
        (ts >= F.lit(BACKFILL_LO).cast("timestamp")) & (ts < F.lit(BACKFILL_HI).cast("timestamp")))
    rows = wh.materialize(_landed_text(rows, F.current_timestamp()))
    reload_batch(store, rows, table_name, "transaction_id", "postgres", BACKFILL_BATCH)
    if spark.catalog.tableExists(store.rows(table_name)):
        rows = spark.table(store.rows(table_name)).where(F.col("batch_id") == BACKFILL_BATCH)
    return type_transactions(rows).select("transaction_id", "transaction_timestamp", "amount", "status", "batch_id")
