"""Gold tables on behaviour over time; each is fully replaced on every run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators.publish import publish_table
from ledgerloom.plans import activity

#: Days that the balance table covers.
FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2024, 3, 31)

# Customers by first week and week of activity, in SQL.
CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('week', f.transaction_timestamp) AS DATE) AS week
  FROM ({sqlf.fact()}) f JOIN ({sqlf.snapshot_customers()}) c ON c.scd_id = f.customer_sk),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, week AS activity_week, cohort_size, count(*) AS active_customers
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY ALL
"""

# Every wallet's state on every day, then totals, in SQL.
DAILY_WALLET_BALANCES_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) r(d)),
state AS (
  SELECT day, h.* FROM days JOIN ({sqlf.snapshot_wallets()}) h ON h.valid_from < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY day, wallet_id ORDER BY h.valid_from DESC) = 1)
SELECT day AS balance_date, currency, wallet_status, count(*) AS wallet_count, sum(current_balance) AS total_balance
FROM state GROUP BY day, currency, wallet_status
"""

# Each transaction against all earlier ones of its wallet, in SQL.
FRAUD_FEATURES_SQL = f"""
WITH t AS ({sqlf.stg_transactions()})
SELECT t.transaction_id, any_value(t.wallet_id), any_value(t.transaction_timestamp), max(e.transaction_timestamp),
       CASE WHEN any_value(k)
         THEN count(*) FILTER (WHERE e.transaction_timestamp >= t.transaction_timestamp - INTERVAL 1 HOUR) END,
       CASE WHEN any_value(k)
         THEN count(*) FILTER (WHERE e.transaction_timestamp >= t.transaction_timestamp - INTERVAL 24 HOUR) END,
       CASE WHEN any_value(k) THEN coalesce(sum(e.amount) FILTER (WHERE e.currency IS NOT DISTINCT FROM t.currency
         AND e.transaction_timestamp >= t.transaction_timestamp - INTERVAL 24 HOUR), 0) END,
       CASE WHEN any_value(k) AND any_value(t.merchant_id) IS NOT NULL
         THEN count(*) FILTER (WHERE e.merchant_id = t.merchant_id) = 0 END,
       CASE WHEN any_value(k) AND any_value(t.device_id) IS NOT NULL
         THEN count(*) FILTER (WHERE e.device_id = t.device_id) = 0 END,
       any_value(t.fraud_flag)
FROM (SELECT *, wallet_id IS NOT NULL AND transaction_timestamp IS NOT NULL AS k FROM t) t
LEFT JOIN t e ON e.wallet_id = t.wallet_id AND e.transaction_timestamp < t.transaction_timestamp
GROUP BY t.transaction_id
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first transacted in a week, how many transact in each later week."""
    resolved = Warehouse(spark, root).with_wallet_and_customer_keys().where("customer_sk is not null")
    active = resolved.select(F.col("_owner_id").alias("customer_id"), "transaction_timestamp")
    return spark.table(publish_table(spark, activity.weekly_retention(active), "gold", "customer_retention"))


def daily_wallet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Money held in wallets at the end of each day, by currency and wallet status."""
    balances = activity.daily_balances(Warehouse(spark, root).wallet_history, FIRST_DAY, LAST_DAY)
    return spark.table(publish_table(spark, balances, "gold", "daily_wallet_balances"))


def fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with its wallet's behaviour up to that moment, for fraud models."""
    staged = Warehouse(spark, root)
    features = activity.fraud_features(staged.materialize(staged.stg_transactions))
    return spark.table(publish_table(spark, features, "gold", "fraud_features"))
