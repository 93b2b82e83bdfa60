"""Silver, history, dimension, fact and mart jobs over a folder of landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import close_open_interval, day_date, day_start, safe_rate
from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators.publish import require_contract
from ledgerloom.plans.contracts import DIMENSION_CONTRACTS
from ledgerloom.operators.asof import point_in_time_join
from ledgerloom.operators.histories import store_history
from ledgerloom.operators.lookback import lookback_slice
from ledgerloom.plans import gold, history, silver
from ledgerloom.functions.parsing import parse_timestamp_multi

UTC = dt.timezone.utc
# The incremental examples cut the landed history here.
FACT_CUT = dt.datetime(2024, 3, 1, tzinfo=UTC)


# ---- silver -------------------------------------------------------------
# Silver transactions in SQL: typed, latest ingested row per id.
STG_TRANSACTIONS_SQL = sqlf.stg_transactions()


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_transactions


# Silver customers, wallets, merchants, devices and payment methods in SQL.
STG_CUSTOMERS_SQL = sqlf.stg_customers()
STG_WALLET_ACCOUNTS_SQL = sqlf.stg_wallets()
STG_MERCHANTS_SQL = sqlf.stg_merchants()
STG_DEVICES_SQL = sqlf.stg_simple("raw_devices", "device_id", ["device_type", "operating_system"])
STG_PAYMENT_METHODS_SQL = sqlf.stg_simple("raw_payment_methods", "payment_method_id", ["payment_method", "provider"])

# Raw transaction rows, untouched, latest ingested per id.
DEDUP_LATEST_INGESTED_SQL = sqlf.latest(
    "SELECT transaction_id, wallet_id, merchant_id, payment_method_id, device_id, transaction_timestamp, amount, "
    "transaction_fee, cashback, loyalty_points, status, transaction_type, location_city, currency, fraud_flag, "
    "_ingested_at, source_system, batch_id FROM raw_transactions",
    "transaction_id", "_ingested_at DESC NULLS LAST",
    ["wallet_id", "merchant_id", "payment_method_id", "device_id", "transaction_timestamp", "amount",
     "transaction_fee", "cashback", "loyalty_points", "status", "transaction_type", "location_city", "currency",
     "fraud_flag", "source_system", "batch_id"],
)

# Raw wallet rows, newest parsed version per wallet, then latest ingested.
DEDUP_LATEST_VERSION_SQL = sqlf.latest(
    f"SELECT wallet_id, customer_id, wallet_type, wallet_status, currency, current_balance, created_at, updated_at, "
    f"{sqlf.ts('updated_at')} AS updated_at_parsed, _ingested_at, source_system, batch_id FROM raw_wallets",
    "wallet_id", "updated_at_parsed DESC NULLS LAST, _ingested_at DESC NULLS LAST",
    ["customer_id", "wallet_type", "wallet_status", "currency", "current_balance", "created_at", "updated_at",
     "source_system", "batch_id"],
)


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_customers


def stg_wallet_accounts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_wallet_accounts


def stg_merchants(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_merchants


def stg_devices(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_devices


def stg_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_payment_methods


def dedup_latest_ingested(spark: SparkSession, root: str) -> DataFrame:
    return silver.dedup_latest_ingested(Warehouse(spark, root).raw("raw_transactions"))


def dedup_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return silver.dedup_latest_version(Warehouse(spark, root).raw("raw_wallets"))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six silver views and report their row counts."""
    wh = Warehouse(spark, root)
    counts = []
    for name in silver.SILVER_VIEWS:
        view = getattr(wh, name)
        view.createOrReplaceTempView(name)
        counts.append(view.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- histories and dimensions -------------------------------------------
# Histories in SQL, replaying every run's cumulative source literally (one source per run and key).
SNAPSHOT_CUSTOMERS_SQL = sqlf.snapshot_customers()
SNAPSHOT_WALLETS_SQL = sqlf.snapshot_wallets()
SNAPSHOT_MERCHANTS_SQL = sqlf.snapshot_merchants()
SCD2_HARD_DELETE_SQL = sqlf.snapshot_merchants_by_file()

# Dimensions over the histories, in SQL.
DIM_CUSTOMERS_SQL = f"""
SELECT scd_id AS customer_sk, customer_id, first_name, last_name, gender, date_of_birth, email, phone, occupation,
       income_level, risk_level, kyc_status, city, country, registration_date, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM ({SNAPSHOT_CUSTOMERS_SQL})
"""
DIM_WALLET_SQL = f"""
SELECT scd_id AS wallet_sk, wallet_id, customer_id, wallet_type, wallet_status, currency, current_balance,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM ({SNAPSHOT_WALLETS_SQL})
"""
DIM_MERCHANT_SQL = f"""
SELECT scd_id AS merchant_sk, merchant_id, merchant_name, merchant_category, city, country, merchant_rating,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM ({SNAPSHOT_MERCHANTS_SQL})
"""
BACKDATE_FIRST_VERSION_SQL = f"""
SELECT scd_id AS wallet_sk, wallet_id, customer_id, valid_from, valid_to
FROM ({sqlf.backdated(SNAPSHOT_WALLETS_SQL, "wallet_id", "customer_id")})
"""
CLOSE_OPEN_INTERVAL_SQL = f"""
SELECT customer_id, valid_from, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to_closed
FROM ({SNAPSHOT_CUSTOMERS_SQL})
"""

DIM_DEVICE_SQL = f"""SELECT device_id AS device_sk, device_id, device_type, operating_system
FROM ({sqlf.stg_simple("raw_devices", "device_id", ["device_type", "operating_system"])})"""
DIM_PAYMENT_METHOD_SQL = f"""SELECT payment_method_id AS payment_method_sk, payment_method_id, payment_method, provider
FROM ({sqlf.stg_simple("raw_payment_methods", "payment_method_id", ["payment_method", "provider"])})"""

# The fact and what is built on it, in SQL with plain range joins.
FACT_TRANSACTIONS_SQL = sqlf.fact()
MART_DAILY_TRANSACTION_SUMMARY_SQL = f"""
SELECT date_trunc('day', f.transaction_timestamp) AS transaction_date, m.merchant_category, f.location_city,
       f.currency, count(*) AS transaction_count, sum(f.amount) AS total_amount, sum(f.transaction_fee) AS total_fees,
       sum(f.cashback) AS total_cashback, sum(f.loyalty_points) AS total_loyalty_points,
       count(*) FILTER (WHERE f.fraud_flag) AS fraud_count,
       count(*) FILTER (WHERE f.status = 'Success') AS successful_count,
       floor((count(*) FILTER (WHERE f.status = 'Success') * 20000 + count(*)) / (2 * count(*))) / 10000.0
         AS success_rate
FROM ({FACT_TRANSACTIONS_SQL}) f LEFT JOIN ({DIM_MERCHANT_SQL}) m ON m.merchant_sk = f.merchant_sk
GROUP BY ALL
"""
MART_CUSTOMER_SUMMARY_SQL = f"""
WITH tot AS (
  SELECT d.customer_id, count(*) AS n, sum(f.amount) AS spend, count(f.amount) AS n_amount,
         min(f.transaction_timestamp) AS first_at, max(f.transaction_timestamp) AS last_at,
         count(*) FILTER (WHERE f.fraud_flag) AS fraud, count(*) FILTER (WHERE f.status = 'Success') AS success
  FROM ({FACT_TRANSACTIONS_SQL}) f JOIN ({DIM_CUSTOMERS_SQL}) d ON d.customer_sk = f.customer_sk
  GROUP BY d.customer_id)
SELECT c.customer_id, c.first_name, c.last_name, c.risk_level, c.kyc_status, c.country,
       coalesce(n, 0) AS lifetime_transaction_count, coalesce(spend, 0) AS lifetime_spend,
       round(spend / nullif(n_amount, 0), 6) AS avg_transaction_amount, first_at AS first_transaction_at,
       last_at AS last_transaction_at, coalesce(fraud, 0) AS fraud_transaction_count,
       coalesce(success, 0) AS successful_transaction_count
FROM ({DIM_CUSTOMERS_SQL}) c LEFT JOIN tot ON tot.customer_id = c.customer_id
WHERE c.is_current
"""
MERCHANT_CATEGORY_AT_TIME_SQL = f"""
SELECT t.transaction_id, t.merchant_id, t.transaction_timestamp, m.valid_from AS merchant_valid_from,
       m.merchant_category
FROM ({sqlf.stg_transactions()}) t LEFT JOIN ({SNAPSHOT_MERCHANTS_SQL}) m
  ON m.merchant_id = t.merchant_id AND m.valid_from <= t.transaction_timestamp
 AND (m.valid_to IS NULL OR t.transaction_timestamp < m.valid_to)
"""
WALLET_AND_CUSTOMER_AT_TIME_SQL = f"""
SELECT t.transaction_id, t.wallet_id, w.valid_from AS wallet_valid_from, w.customer_id,
       c.valid_from AS customer_valid_from
FROM ({sqlf.stg_transactions()}) t
LEFT JOIN ({sqlf.backdated(SNAPSHOT_WALLETS_SQL, "wallet_id", "customer_id")}) w
  ON w.wallet_id = t.wallet_id AND w.valid_from <= t.transaction_timestamp AND t.transaction_timestamp < w.valid_to
LEFT JOIN ({sqlf.backdated(SNAPSHOT_CUSTOMERS_SQL, "customer_id", "1 AS one")}) c
  ON c.customer_id = w.customer_id AND c.valid_from <= t.transaction_timestamp AND t.transaction_timestamp < c.valid_to
"""
DEVICE_AND_PAYMENT_LOOKUP_SQL = f"""
SELECT t.transaction_id, d.device_id AS device_sk, d.device_type, p.payment_method_id AS payment_method_sk,
       p.payment_method
FROM ({sqlf.stg_transactions()}) t
LEFT JOIN ({sqlf.stg_simple("raw_devices", "device_id", ["device_type", "operating_system"])}) d
  ON d.device_id = t.device_id
LEFT JOIN ({sqlf.stg_simple("raw_payment_methods", "payment_method_id", ["payment_method", "provider"])}) p
  ON p.payment_method_id = t.payment_method_id
"""
BUILD_SILVER_SQL = f"""
SELECT 'stg_transactions' AS view_name, count(*) AS row_count FROM ({sqlf.stg_transactions()})
UNION ALL SELECT 'stg_customers', count(*) FROM ({sqlf.stg_customers()})
UNION ALL SELECT 'stg_wallet_accounts', count(*) FROM ({sqlf.stg_wallets()})
UNION ALL SELECT 'stg_merchants', count(*) FROM ({sqlf.stg_merchants()})
UNION ALL SELECT 'stg_devices', count(*) FROM (SELECT DISTINCT device_id FROM raw_devices WHERE device_id IS NOT NULL)
UNION ALL SELECT 'stg_payment_methods', count(*) FROM (SELECT DISTINCT payment_method_id FROM raw_payment_methods
                                                       WHERE payment_method_id IS NOT NULL)
"""
CUSTOMER_ATTRIBUTES_AS_WAS_SQL = f"""
SELECT f.transaction_id, d.customer_id, d.risk_level, d.kyc_status
FROM ({FACT_TRANSACTIONS_SQL}) f JOIN ({DIM_CUSTOMERS_SQL}) d ON d.customer_sk = f.customer_sk
"""
CURRENT_WALLET_TOTALS_SQL = f"""
WITH tot AS (
  SELECT d.wallet_id, count(*) AS n, sum(f.amount) AS total, count(f.amount) AS n_amount
  FROM ({FACT_TRANSACTIONS_SQL}) f JOIN ({DIM_WALLET_SQL}) d ON d.wallet_sk = f.wallet_sk
  GROUP BY d.wallet_id)
SELECT w.wallet_id, w.wallet_status, coalesce(n, 0) AS transaction_count, coalesce(total, 0) AS total_amount,
       round(total / nullif(n_amount, 0), 6) AS avg_amount
FROM ({DIM_WALLET_SQL}) w LEFT JOIN tot ON tot.wallet_id = w.wallet_id
WHERE w.is_current
"""
def _stored(spark: SparkSession, table: str, replayed: DataFrame, key: str) -> DataFrame:
    """Bring a stored history up to date with the replay of all landed runs and return it."""
    store_history(spark, table, replayed, key)
    return spark.table(table).select(*replayed.columns)


def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions, kept in ``silver.snapshot_customers``."""
    return _stored(spark, "silver.snapshot_customers", Warehouse(spark, root).customer_history, "customer_id")


def snapshot_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallet versions, kept in ``silver.snapshot_wallets``."""
    return _stored(spark, "silver.snapshot_wallets", Warehouse(spark, root).wallet_history, "wallet_id")


def snapshot_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant versions, kept in ``silver.snapshot_merchants``."""
    return _stored(spark, "silver.snapshot_merchants", Warehouse(spark, root).merchant_history, "merchant_id")


def scd2_hard_delete(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_merchants_hard_delete(Warehouse(spark, root).raw("raw_merchants"))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return require_contract(Warehouse(spark, root).dim_customers, DIMENSION_CONTRACTS["dim_customers"], "dim_customers")


def dim_wallet(spark: SparkSession, root: str) -> DataFrame:
    return require_contract(Warehouse(spark, root).dim_wallet, DIMENSION_CONTRACTS["dim_wallet"], "dim_wallet")


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    return require_contract(Warehouse(spark, root).dim_merchant, DIMENSION_CONTRACTS["dim_merchant"], "dim_merchant")


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    return require_contract(Warehouse(spark, root).dim_device, DIMENSION_CONTRACTS["dim_device"], "dim_device")


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    methods = Warehouse(spark, root).dim_payment_method
    return require_contract(methods, DIMENSION_CONTRACTS["dim_payment_method"], "dim_payment_method")


def backdate_first_version(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).wallet_windows


def close_open_interval_windows(spark: SparkSession, root: str) -> DataFrame:
    """Customer windows with the open end replaced by the far-future sentinel."""
    h = Warehouse(spark, root).customer_history
    return h.select("customer_id", "valid_from", close_open_interval("valid_to").alias("valid_to_closed"))


# ---- joins ---------------------------------------------------------------
def merchant_category_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the merchant category in force when it happened."""
    wh = Warehouse(spark, root)
    t = wh.stg_transactions.select("transaction_id", "merchant_id", "transaction_timestamp")
    j = point_in_time_join(
        t,
        wh.merchant_history,
        "merchant_id",
        "transaction_timestamp",
        "merchant_id",
        {"valid_from": "merchant_valid_from", "merchant_category": "merchant_category"},
    )
    return j.select("transaction_id", "merchant_id", "transaction_timestamp", "merchant_valid_from", "merchant_category")


def wallet_and_customer_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with the wallet version and, through it, the customer version."""
    wh = Warehouse(spark, root)
    t = wh.stg_transactions.select("transaction_id", "wallet_id", "transaction_timestamp")
    j = gold.resolve_wallet_and_customer(t, wh.wallet_windows, wh.customer_windows)
    return j.select(
        "transaction_id",
        "wallet_id",
        "wallet_valid_from",
        F.col("_owner_id").alias("customer_id"),
        "customer_valid_from",
    )


def device_and_payment_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with device and payment method attributes (current state)."""
    wh = Warehouse(spark, root)
    t = wh.stg_transactions.select("transaction_id", "device_id", "payment_method_id")
    t = gold.lookup_type1(t, wh.dim_device, "device_id", {"device_sk": "device_sk", "device_type": "device_type"})
    t = gold.lookup_type1(
        t,
        wh.dim_payment_method,
        "payment_method_id",
        {"payment_method_sk": "payment_method_sk", "payment_method": "payment_method"},
    )
    return t.select("transaction_id", "device_sk", "device_type", "payment_method_sk", "payment_method")


def customer_attributes_as_was(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the customer's risk and KYC status as they were, by surrogate key."""
    wh = Warehouse(spark, root)
    d = wh.dim_customers.select(
        F.col("customer_sk").alias("_sk"), "customer_id", "risk_level", "kyc_status"
    )
    f = wh.with_wallet_and_customer_keys()
    return f.join(d, F.col("customer_sk") == F.col("_sk"), "inner").select(
        "transaction_id", "customer_id", "risk_level", "kyc_status"
    )


def current_wallet_totals(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return gold.current_wallet_totals(wh.with_wallet_and_customer_keys(), wh.dim_wallet)


# ---- fact and marts --------------------------------------------------------
def fact_transactions_full(spark: SparkSession, root: str) -> DataFrame:
    return require_contract(Warehouse(spark, root).fact, gold.FACT_SCHEMA, "fact_transactions")


def mart_daily_transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart over the fact's rows; only the merchant version is needed, so only it is looked up."""
    return gold.daily_totals(Warehouse(spark, root).with_merchant_category())


def mart_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer mart over the fact's rows; only the wallet and customer keys are resolved."""
    wh = Warehouse(spark, root)
    return gold.mart_customer_summary(wh.with_wallet_and_customer_keys(), wh.dim_customers)


def lookback_increment(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows a refresh reprocesses: within three days of the fact's newest time at the cut."""
    before = Warehouse(spark, root, ingested_before=FACT_CUT).stg_transactions
    now = Warehouse(spark, root).stg_transactions
    return lookback_slice(now, before, "transaction_timestamp").select(
        "transaction_id", "transaction_timestamp", "status", "amount", "_ingested_at", "batch_id"
    )


# ---- small column jobs -----------------------------------------------------
# UTC day of each silver transaction, as a date and a midnight timestamp, in SQL.
DAY_BUCKET_SQL = f"""
SELECT transaction_id, CAST(transaction_timestamp AS DATE) AS transaction_date,
       date_trunc('day', transaction_timestamp) AS day_start
FROM ({sqlf.stg_transactions()})
"""

# Per-day transaction, exact-'Success' and fraud counts, in SQL.
CONDITIONAL_COUNTS_SQL = f"""
SELECT CAST(transaction_timestamp AS DATE) AS transaction_date, count(*) AS transaction_count,
       count(*) FILTER (WHERE status = 'Success') AS successful_count,
       count(*) FILTER (WHERE fraud_flag) AS fraud_count
FROM ({sqlf.stg_transactions()})
GROUP BY 1
"""

# Success rate per merchant with integer half-up rounding, in SQL.
MERCHANT_SUCCESS_RATE_SQL = f"""
SELECT merchant_id, count(*) AS total, count(*) FILTER (WHERE status = 'Success') AS successful,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         floor((count(*) FILTER (WHERE status = 'Success') * 20000 + count(*)) / (2 * count(*))) / 10000.0 END
         AS success_rate
FROM ({sqlf.stg_transactions()})
GROUP BY merchant_id
"""

# Rows a refresh reprocesses: silver rows within three days of the newest time before the cut.
LOOKBACK_INCREMENT_SQL = f"""
WITH before AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '1900-01-01') AS m
  FROM ({sqlf.stg_transactions("(SELECT * FROM raw_transactions WHERE _ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00')")})
)
SELECT transaction_id, transaction_timestamp, status, amount, _ingested_at, batch_id
FROM ({sqlf.stg_transactions()}), before
WHERE transaction_timestamp >= m - INTERVAL 3 DAY
"""


# Lateness of landed transactions per landing day, in SQL.
LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT CAST(_ingested_at AS DATE) AS landing_date, _ingested_at, {sqlf.ts('transaction_timestamp')} AS ts
  FROM raw_transactions WHERE transaction_id IS NOT NULL),
h AS (SELECT landing_date, ts, (epoch_us(_ingested_at) - epoch_us(ts)) / 3.6e9 AS lateness FROM t)
SELECT landing_date, count(*) AS landed_rows, count(ts) AS timed_rows,
       count(*) FILTER (WHERE lateness > 72) AS late_rows, max(lateness) AS max_lateness_hours,
       CASE WHEN count(ts) = 0 THEN NULL ELSE
         floor((count(*) FILTER (WHERE lateness > 72) * 20000 + count(ts)) / (2 * count(ts))) / 10000.0 END
         AS late_share
FROM h GROUP BY landing_date
"""

# Landed rows later than the refresh lookback (three days) may be missed by the incremental fact.
LATE_AFTER_HOURS = 72


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows landed, rows with a time, rows landed more than three days after
    their event (outside the fact refresh's lookback), the worst lateness and the late share."""
    raw = Warehouse(spark, root).raw("raw_transactions").where(F.col("transaction_id").isNotNull())
    ts = parse_timestamp_multi("transaction_timestamp")
    lateness = (F.unix_micros("_ingested_at") - F.unix_micros(ts)) / F.lit(3.6e9)
    rows = raw.select(F.to_date("_ingested_at").alias("landing_date"), ts.alias("_ts"), lateness.alias("_late"))
    agg = rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count("_ts").alias("timed_rows"),
        F.count_if(F.col("_late") > LATE_AFTER_HOURS).alias("late_rows"),
        F.max("_late").cast("double").alias("max_lateness_hours"),
    )
    return agg.withColumn("late_share", safe_rate("late_rows", "timed_rows"))


def day_bucket(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).stg_transactions
    return t.select(
        "transaction_id",
        day_date("transaction_timestamp").alias("transaction_date"),
        day_start("transaction_timestamp").alias("day_start"),
    )


def conditional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: transactions, exact-'Success' count and fraud count (NULL counts as false)."""
    t = Warehouse(spark, root).stg_transactions
    return t.groupBy(day_date("transaction_timestamp").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("status") == "Success").alias("successful_count"),
        F.count_if(F.col("fraud_flag") == F.lit(True)).alias("fraud_count"),
    )


def merchant_success_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).stg_transactions
    agg = t.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "Success").alias("successful")
    )
    return agg.withColumn("success_rate", safe_rate("successful", "total"))
