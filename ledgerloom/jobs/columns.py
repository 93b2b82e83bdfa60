"""Jobs that expose one column function over every distinct raw text it applies to.

They show what each parser does to the values the sources actually send.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import null_key_reason, row_to_json
from ledgerloom.functions.parsing import (
    cast_decimal,
    normalize_email,
    parse_bool,
    parse_date_multi,
    parse_int,
    parse_timestamp_multi,
)
from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators.lineage import missing_columns, stamp_lineage
from ledgerloom.operators.quarantine import quarantine_records, split_quarantined
from ledgerloom.plans.schema import FULL_LOAD_TABLES, REQUIRED_COLUMNS, SOURCES


# Every distinct raw date text with its parsed date, in SQL.
PARSE_DATES_SQL = f"""
SELECT text, {sqlf.date('text')} AS parsed FROM (
  SELECT date_of_birth AS text FROM raw_customers UNION SELECT registration_date FROM raw_customers
  UNION SELECT joined_date FROM raw_merchants) WHERE text IS NOT NULL
"""

# Every distinct raw timestamp text with its parsed instant, in SQL.
PARSE_TIMESTAMPS_SQL = f"""
SELECT text, {sqlf.ts('text')} AS parsed FROM (
  SELECT transaction_timestamp AS text FROM raw_transactions
  UNION SELECT created_at FROM raw_customers UNION SELECT updated_at FROM raw_customers
  UNION SELECT created_at FROM raw_wallets UNION SELECT updated_at FROM raw_wallets) WHERE text IS NOT NULL
"""

# Every distinct raw e-mail with its normalised form, in SQL.
NORMALIZED_EMAILS_SQL = f"""
SELECT DISTINCT email, {sqlf.email('email')} AS normalized FROM raw_customers WHERE email IS NOT NULL
"""

# Every distinct money and rating text with its fixed-precision value as text, in SQL.
DECIMAL_TEXTS_SQL = f"""
SELECT DISTINCT kind, text, value_text FROM (
  SELECT 'amount' AS kind, amount AS text, CAST({sqlf.dec('amount', 18, 2)} AS VARCHAR) AS value_text FROM raw_transactions
  UNION ALL SELECT 'fee', transaction_fee, CAST({sqlf.dec('transaction_fee', 18, 4)} AS VARCHAR) FROM raw_transactions
  UNION ALL SELECT 'fee', cashback, CAST({sqlf.dec('cashback', 18, 4)} AS VARCHAR) FROM raw_transactions
  UNION ALL SELECT 'balance', current_balance, CAST({sqlf.dec('current_balance', 18, 2)} AS VARCHAR) FROM raw_wallets
  UNION ALL SELECT 'rating', merchant_rating, CAST({sqlf.dec('merchant_rating', 3, 2)} AS VARCHAR) FROM raw_merchants
) WHERE text IS NOT NULL
"""

# Every distinct fraud-flag and points text with its typed value, in SQL.
SCALAR_TEXTS_SQL = f"""
SELECT DISTINCT 'fraud_flag' AS kind, fraud_flag AS text, {sqlf.boolean('fraud_flag')} AS bool_value,
       CAST(NULL AS INTEGER) AS int_value FROM raw_transactions WHERE fraud_flag IS NOT NULL
UNION ALL
SELECT DISTINCT 'loyalty_points', loyalty_points, CAST(NULL AS BOOLEAN), {sqlf.integer('loyalty_points')}
FROM raw_transactions WHERE loyalty_points IS NOT NULL
"""

# Rows with a NULL transaction or wallet id and the reason naming them, in SQL.
TRANSACTION_KEY_REASONS_SQL = """
SELECT batch_id, transaction_id, wallet_id,
       'null natural key column(s): ' || concat_ws(', ', CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                                                  CASE WHEN wallet_id IS NULL THEN 'wallet_id' END) AS reason
FROM raw_transactions WHERE transaction_id IS NULL OR wallet_id IS NULL
"""

# Every landed transaction row on its side of the NULL-key split, in SQL.
TRANSACTION_QUARANTINE_SPLIT_SQL = """
SELECT CASE WHEN transaction_id IS NULL THEN 'rejected' ELSE 'clean' END AS side,
       CASE WHEN transaction_id IS NULL THEN 'null natural key column(s): transaction_id' END AS reason,
       transaction_id, batch_id
FROM raw_transactions
"""

# Greatest parsed cursor per landed batch, in SQL.
BATCH_HIGH_WATERMARKS_SQL = f"""
SELECT source_system, batch_id, count(*) AS row_count, max({sqlf.ts('transaction_timestamp')}) AS max_cursor
FROM raw_transactions GROUP BY source_system, batch_id
"""


# Row count per landed table and whether its load may pass, in SQL.
ROW_GATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, '{kind}' AS load_kind, "
    f"{'true' if kind == 'incremental' else 'count(*) > 0'} AS ok FROM {name}"
    for name, kind in (("raw_customers", "incremental"), ("raw_wallets", "incremental"),
                       ("raw_transactions", "incremental"), ("raw_merchants", "full"), ("raw_devices", "full"),
                       ("raw_payment_methods", "full"))
)

# Devices stamped with the fixed lineage of the example, in SQL.
STAMPED_DEVICES_SQL = """
SELECT device_id, device_type, operating_system, TIMESTAMP '2024-04-01 02:00:00' AS _ingested_at,
       'csv' AS source_system, 'manual-0001' AS batch_id
FROM raw_devices
"""


def _distinct_texts(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("text").isNotNull()).distinct()


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    c, m = wh.raw("raw_customers"), wh.raw("raw_merchants")
    texts = _distinct_texts(
        [
            c.select(F.col("date_of_birth").alias("text")),
            c.select(F.col("registration_date").alias("text")),
            m.select(F.col("joined_date").alias("text")),
        ]
    )
    return texts.select("text", parse_date_multi("text").alias("parsed"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    t, c, w = wh.raw("raw_transactions"), wh.raw("raw_customers"), wh.raw("raw_wallets")
    texts = _distinct_texts(
        [
            t.select(F.col("transaction_timestamp").alias("text")),
            c.select(F.col("created_at").alias("text")),
            c.select(F.col("updated_at").alias("text")),
            w.select(F.col("created_at").alias("text")),
            w.select(F.col("updated_at").alias("text")),
        ]
    )
    return texts.select("text", parse_timestamp_multi("text").alias("parsed"))


def normalized_emails(spark: SparkSession, root: str) -> DataFrame:
    c = Warehouse(spark, root).raw("raw_customers")
    texts = c.select(F.col("email")).where(F.col("email").isNotNull()).distinct()
    return texts.select("email", normalize_email("email").alias("normalized"))


def decimal_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every raw money and rating text with its fixed-precision value as text."""
    wh = Warehouse(spark, root)
    t, w, m = wh.raw("raw_transactions"), wh.raw("raw_wallets"), wh.raw("raw_merchants")
    parts = [
        (t, "amount", "amount", 18, 2),
        (t, "fee", "transaction_fee", 18, 4),
        (t, "fee", "cashback", 18, 4),
        (w, "balance", "current_balance", 18, 2),
        (m, "rating", "merchant_rating", 3, 2),
    ]
    frames = []
    for df, kind, col, p, s in parts:
        texts = df.select(F.lit(kind).alias("kind"), F.col(col).alias("text"), F.lit(s).alias("_s"))
        frames.append(
            texts.where(F.col("text").isNotNull()).select(
                "kind", "text", cast_decimal("text", p, s).cast("string").alias("value_text")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def scalar_texts(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).raw("raw_transactions")
    flags = t.select(F.lit("fraud_flag").alias("kind"), F.col("fraud_flag").alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()
    points = t.select(F.lit("loyalty_points").alias("kind"), F.col("loyalty_points").alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()
    return flags.select(
        "kind", "text", parse_bool("text").alias("bool_value"), F.lit(None).cast("int").alias("int_value")
    ).unionByName(
        points.select(
            "kind", "text", F.lit(None).cast("boolean").alias("bool_value"), parse_int("text").alias("int_value")
        )
    )


def rejected_customer_json(spark: SparkSession, root: str) -> DataFrame:
    """Rejected customer rows (NULL id) serialised to JSON, NULL members kept."""
    c = Warehouse(spark, root).raw("raw_customers")
    return c.where(F.col("customer_id").isNull()).select("batch_id", row_to_json(c.columns).alias("row_data"))


def transaction_key_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).raw("raw_transactions")
    keys = ["transaction_id", "wallet_id"]
    return (
        t.select("batch_id", "transaction_id", "wallet_id", null_key_reason(keys).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def transaction_quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).raw("raw_transactions")
    clean, rejected = split_quarantined(t, ["transaction_id"])
    return clean.select(
        F.lit("clean").alias("side"), F.lit(None).cast("string").alias("reason"), "transaction_id", "batch_id"
    ).unionByName(rejected.select(F.lit("rejected").alias("side"), "reason", "transaction_id", "batch_id"))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """NULL-key rows of four landed tables in the quarantine log shape."""
    wh = Warehouse(spark, root)
    out = None
    for table in ("transactions", "customers", "wallet_accounts", "merchants"):
        raw_name, key, _ = SOURCES[table]
        raw = wh.raw(raw_name)
        _, rejected = split_quarantined(raw, [key])
        rec = quarantine_records(rejected, table)
        out = rec if out is None else out.unionByName(rec)
    return out


# Parameters of the lineage example: run time, source and batch.
LINEAGE_RUN_TIME = dt.datetime(2024, 4, 1, 2, 0, tzinfo=dt.timezone.utc)


def stamped_devices(spark: SparkSession, root: str) -> DataFrame:
    d = Warehouse(spark, root).raw("raw_devices").select("device_id", "device_type", "operating_system")
    return stamp_lineage(d, LINEAGE_RUN_TIME, "csv", "manual-0001")


def required_column_gaps(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table, missing required column); empty means every table may load."""
    wh = Warehouse(spark, root)
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        for c in missing_columns(wh.raw(name).columns, required):
            rows.append((name, c))
    return spark.createDataFrame(rows, "table_name string, column_name string")


def row_gates(spark: SparkSession, root: str) -> DataFrame:
    """Row count per table and whether its load may pass (full loads need rows)."""
    wh = Warehouse(spark, root)
    out = None
    for name in REQUIRED_COLUMNS:
        kind = "full" if name in FULL_LOAD_TABLES else "incremental"
        df = wh.raw(name).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(kind).alias("load_kind"),
            (F.lit(kind == "incremental") | (F.col("row_count") > 0)).alias("ok"),
        )
        out = df if out is None else out.unionByName(df)
    return out


def batch_high_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Greatest parsed cursor per landed batch, quarantined rows included."""
    t = Warehouse(spark, root).raw("raw_transactions")
    return t.groupBy("source_system", "batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(parse_timestamp_multi("transaction_timestamp")).alias("max_cursor"),
    )


