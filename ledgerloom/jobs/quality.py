"""Quality jobs: declared checks over the silver, history and gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators import checks
from ledgerloom.operators.checks import Check
from ledgerloom.operators.publish import RowRule
from ledgerloom.plans.gold import FACT_SCHEMA
from ledgerloom.plans.contracts import DIMENSION_CONTRACTS

UTC = dt.timezone.utc

# Accepted values per silver column, with the check's severity.
ACCEPTED_VALUES = (
    ("stg_transactions", "status", ("Success", "Failed", "Pending", "Reversed"), "error"),
    ("stg_customers", "kyc_status", ("Verified", "Failed", "Pending", "Expired"), "error"),
    ("stg_customers", "risk_level", ("Low", "Medium", "High"), "warn"),
    ("stg_wallet_accounts", "wallet_status", ("Active", "Inactive", "Suspended", "Closed"), "warn"),
)

# Silver foreign keys: (child view, column, parent view, parent column).
RELATIONSHIPS = (
    ("stg_transactions", "wallet_id", "stg_wallet_accounts", "wallet_id"),
    ("stg_transactions", "merchant_id", "stg_merchants", "merchant_id"),
    ("stg_transactions", "device_id", "stg_devices", "device_id"),
    ("stg_transactions", "payment_method_id", "stg_payment_methods", "payment_method_id"),
    ("stg_wallet_accounts", "customer_id", "stg_customers", "customer_id"),
)

# Fact columns declared not null, with severity.
FACT_NOT_NULL = {
    "transaction_id": "error",
    "transaction_timestamp": "error",
    "transaction_date": "error",
    "device_sk": "error",
    "payment_method_sk": "error",
    "wallet_sk": "warn",
    "customer_sk": "warn",
    "merchant_sk": "warn",
}

# Freshness thresholds in hours (warn, error) per landed table.
FRESHNESS = (
    ("customers", "raw_customers", 24, 48),
    ("wallet_accounts", "raw_wallets", 24, 48),
    ("transactions", "raw_transactions", 6, 24),
)
FRESHNESS_AS_OF = dt.datetime(2024, 4, 1, 6, 0, tzinfo=UTC)


# Values outside the accepted lists of four silver columns, in SQL.
SILVER_ACCEPTED_VALUES_SQL = f"""
SELECT 'stg_transactions' AS table_name, 'status' AS column_name, status AS value, count(*) AS row_count,
       'error' AS severity
FROM ({sqlf.stg_transactions()}) WHERE status NOT IN ('Success', 'Failed', 'Pending', 'Reversed') GROUP BY status
UNION ALL
SELECT 'stg_customers', 'kyc_status', kyc_status, count(*), 'error'
FROM ({sqlf.stg_customers()}) WHERE kyc_status NOT IN ('Verified', 'Failed', 'Pending', 'Expired') GROUP BY kyc_status
UNION ALL
SELECT 'stg_customers', 'risk_level', risk_level, count(*), 'warn'
FROM ({sqlf.stg_customers()}) WHERE risk_level NOT IN ('Low', 'Medium', 'High') GROUP BY risk_level
UNION ALL
SELECT 'stg_wallet_accounts', 'wallet_status', wallet_status, count(*), 'warn'
FROM ({sqlf.stg_wallets()}) WHERE wallet_status NOT IN ('Active', 'Inactive', 'Suspended', 'Closed')
GROUP BY wallet_status
"""


def _orphans_sql(child: str, child_sql: str, col: str, parent_sql: str, pcol: str) -> str:
    return f"""SELECT '{child}' AS child_table, '{col}' AS column_name, c.{col} AS value, count(*) AS row_count
FROM ({child_sql}) c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {pcol} FROM ({parent_sql}) p
                                                                   WHERE {pcol} IS NOT NULL)
GROUP BY c.{col}"""


# Silver foreign keys without a parent row, in SQL.
SILVER_ORPHANS_SQL = "\nUNION ALL\n".join([
    _orphans_sql("stg_transactions", sqlf.stg_transactions(), "wallet_id", sqlf.stg_wallets(), "wallet_id"),
    _orphans_sql("stg_transactions", sqlf.stg_transactions(), "merchant_id", sqlf.stg_merchants(), "merchant_id"),
    _orphans_sql("stg_transactions", sqlf.stg_transactions(), "device_id",
                 sqlf.stg_simple("raw_devices", "device_id", ["device_type", "operating_system"]), "device_id"),
    _orphans_sql("stg_transactions", sqlf.stg_transactions(), "payment_method_id",
                 sqlf.stg_simple("raw_payment_methods", "payment_method_id", ["payment_method", "provider"]),
                 "payment_method_id"),
    _orphans_sql("stg_wallet_accounts", sqlf.stg_wallets(), "customer_id", sqlf.stg_customers(), "customer_id"),
])

# Freshness of the three incremental landed tables at the fixed check time, in SQL.
LANDED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, max(_ingested_at) AS max_ingested_at,
       (epoch_us(TIMESTAMPTZ '2024-04-01 06:00:00+00') - epoch_us(max(_ingested_at))) / 3.6e9 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2024-04-01 06:00:00+00') - epoch_us(max(_ingested_at))) / 3.6e9 > {err}
            THEN 'error'
            WHEN (epoch_us(TIMESTAMPTZ '2024-04-01 06:00:00+00') - epoch_us(max(_ingested_at))) / 3.6e9 > {warn}
            THEN 'warn' ELSE 'pass' END AS status
FROM {raw}"""
    for table, raw, warn, err in FRESHNESS
)


# Fact rows with a NULL in a declared not-null column, in SQL.
FACT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, transaction_id, '{sev}' AS severity FROM ({sqlf.fact()}) WHERE {c} IS NULL"
    for c, sev in FACT_NOT_NULL.items()
)

# Transaction ids occurring more than once in the fact, in SQL.
FACT_FANOUT_SQL = f"""
SELECT transaction_id, count(*) AS row_count FROM ({sqlf.fact()}) GROUP BY transaction_id HAVING count(*) > 1
"""

# Natural keys with more than one current version, in SQL.
MULTIPLE_CURRENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, {key} AS natural_key, count(*) AS current_count
FROM ({hist}) WHERE valid_to IS NULL GROUP BY {key} HAVING count(*) > 1"""
    for entity, key, hist in (("customers", "customer_id", sqlf.snapshot_customers()),
                              ("wallets", "wallet_id", sqlf.snapshot_wallets()),
                              ("merchants", "merchant_id", sqlf.snapshot_merchants()))
)

# Overlapping version pairs of one key, by a plain self-join, in SQL.
HISTORY_OVERLAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity}' AS entity, a.{key} AS natural_key, a.valid_from AS a_valid_from, b.valid_from AS b_valid_from
FROM ({hist}) a JOIN ({hist}) b ON a.{key} = b.{key} AND a.valid_from < b.valid_from
 AND coalesce(a.valid_to, TIMESTAMP '9999-12-31 00:00:00') > b.valid_from"""
    for entity, key, hist in (("customers", "customer_id", sqlf.snapshot_customers()),
                              ("wallets", "wallet_id", sqlf.snapshot_wallets()),
                              ("merchants", "merchant_id", sqlf.snapshot_merchants()))
)


def fact_not_null(spark: SparkSession, root: str) -> DataFrame:
    fact = Warehouse(spark, root).fact
    return checks.not_null(fact, list(FACT_NOT_NULL), "transaction_id", FACT_NOT_NULL)


# Transaction ids repeated within one landed batch, in SQL.
BATCH_DUPLICATE_IDS_SQL = """
SELECT source_system, batch_id, transaction_id, count(*) AS occurrences
FROM raw_transactions
WHERE transaction_id IS NOT NULL
GROUP BY source_system, batch_id, transaction_id
HAVING count(*) > 1
"""


def batch_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids landed more than once within one batch."""
    raw = Warehouse(spark, root).raw("raw_transactions")
    return checks.duplicates(
        raw, ["source_system", "batch_id", "transaction_id"], count_name="occurrences", skip_null=True
    )


def silver_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    out = None
    for view, col, values, sev in ACCEPTED_VALUES:
        part = checks.accepted_values(getattr(wh, view), view, col, values, sev)
        out = part if out is None else out.unionByName(part)
    return out


def silver_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orphan foreign keys; each child view is read once for all of its key columns."""
    wh = Warehouse(spark, root)
    by_child: dict[str, dict[str, DataFrame]] = {}
    for child, col, parent, pcol in RELATIONSHIPS:
        by_child.setdefault(child, {})[col] = getattr(wh, parent).select(pcol)
    out = None
    for child, parents in by_child.items():
        part = checks.orphans_many(getattr(wh, child), child, parents)
        out = part if out is None else out.unionByName(part)
    return out


def history_overlaps(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return (
        checks.overlapping_windows(wh.customer_history, "customer_id", "customers")
        .unionByName(checks.overlapping_windows(wh.wallet_history, "wallet_id", "wallets"))
        .unionByName(checks.overlapping_windows(wh.merchant_history, "merchant_id", "merchants"))
    )


def multiple_current_versions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return (
        checks.multiple_current(wh.dim_customers, "customer_id", "customers")
        .unionByName(checks.multiple_current(wh.dim_wallet, "wallet_id", "wallets"))
        .unionByName(checks.multiple_current(wh.dim_merchant, "merchant_id", "merchants"))
    )


def fact_fanout(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicates(Warehouse(spark, root).fact, ["transaction_id"])


def landed_freshness(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    out = None
    for table, raw, warn, err in FRESHNESS:
        part = checks.freshness(wh.raw(raw), table, FRESHNESS_AS_OF, warn, err)
        out = part if out is None else out.unionByName(part)
    return out


def gold_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Schema differences of the fact and five dimensions against their contracts."""
    return contract_gaps(Warehouse(spark, root))


def contract_gaps(wh: Warehouse) -> DataFrame:
    """Columns of a warehouse's gold tables that differ from their declared names and types."""
    tables = {
        "fact_transactions_full": (wh.planned_fact, FACT_SCHEMA),
        "dim_customers": (wh.dim_customers, DIMENSION_CONTRACTS["dim_customers"]),
        "dim_wallet": (wh.dim_wallet, DIMENSION_CONTRACTS["dim_wallet"]),
        "dim_merchant": (wh.dim_merchant, DIMENSION_CONTRACTS["dim_merchant"]),
        "dim_device": (wh.dim_device, DIMENSION_CONTRACTS["dim_device"]),
        "dim_payment_method": (wh.dim_payment_method, DIMENSION_CONTRACTS["dim_payment_method"]),
    }
    out = None
    for name, (df, expected) in tables.items():
        part = checks.contract_differences(wh.spark, name, df.schema, expected)
        out = part if out is None else out.unionByName(part)
    return out


# The key of each silver view.
SILVER_KEYS = {
    "stg_transactions": "transaction_id",
    "stg_customers": "customer_id",
    "stg_wallet_accounts": "wallet_id",
    "stg_merchants": "merchant_id",
    "stg_devices": "device_id",
    "stg_payment_methods": "payment_method_id",
}


def row_rules(table: str) -> list[RowRule]:
    """The declared checks of a table that look at one row at a time, named as in ``declared_checks``."""
    rules = []
    if table in SILVER_KEYS:
        key = SILVER_KEYS[table]
        rules.append(RowRule(f"not_null_{table}_{key}", F.col(key).isNotNull()))
    for view, col, values, severity in ACCEPTED_VALUES:
        if view == table:
            rules.append(RowRule(f"accepted_values_{view}_{col}", F.col(col).isin(*values), severity))
    if table == "fact_transactions":
        rules += [RowRule(f"not_null_fact_{c}", F.col(c).isNotNull(), sev) for c, sev in FACT_NOT_NULL.items()]
    return rules


def declared_checks(spark: SparkSession, root: str, wh: Warehouse | None = None) -> list[Check]:
    """Every declared check over silver, histories, dimensions and the fact of a warehouse."""
    wh = wh or Warehouse(spark, root)
    out: list[Check] = []
    for view, key in SILVER_KEYS.items():
        out.append(Check(f"unique_{view}_{key}", view, "error",
                         lambda v=view, k=key: checks.duplicates(getattr(wh, v), [k], skip_null=True)))
        out.append(Check(f"not_null_{view}_{key}", view, "error",
                         lambda v=view, k=key: getattr(wh, v).where(F.col(k).isNull())))
    for view, col, values, sev in ACCEPTED_VALUES:
        out.append(Check(f"accepted_values_{view}_{col}", view, sev,
                         lambda v=view, c=col, vals=values, s=sev: checks.accepted_values(getattr(wh, v), v, c, vals, s),
                         count_col="row_count"))
    for child, col, parent, pcol in RELATIONSHIPS:
        out.append(Check(f"relationships_{child}_{col}", child, "error",
                         lambda c=child, k=col, p=parent, pk=pcol: checks.orphans(getattr(wh, c), c, k, getattr(wh, p), pk),
                         count_col="row_count"))
    out.append(Check("bronze_unique_transaction_per_batch", "raw_transactions", "error",
                     lambda: checks.duplicates(wh.raw("raw_transactions"), ["source_system", "batch_id", "transaction_id"],
                                               skip_null=True)))
    for hist, key, entity in (("customer_history", "customer_id", "customers"),
                              ("wallet_history", "wallet_id", "wallets"),
                              ("merchant_history", "merchant_id", "merchants")):
        out.append(Check(f"no_overlapping_windows_{entity}", f"snapshot_{entity}", "error",
                         lambda h=hist, k=key, e=entity: checks.overlapping_windows(getattr(wh, h), k, e)))
        out.append(Check(f"unique_version_start_{entity}", f"snapshot_{entity}", "error",
                         lambda h=hist, k=key: checks.duplicates(getattr(wh, h), [k, "valid_from"])))
    for dim, key, entity in (("dim_customers", "customer_id", "customers"),
                             ("dim_wallet", "wallet_id", "wallets"),
                             ("dim_merchant", "merchant_id", "merchants")):
        out.append(Check(f"at_most_one_current_{entity}", dim, "error",
                         lambda d=dim, k=key, e=entity: checks.multiple_current(getattr(wh, d), k, e)))
    for col, sev in FACT_NOT_NULL.items():
        out.append(Check(f"not_null_fact_{col}", "fact_transactions", sev,
                         lambda c=col: wh.fact.where(F.col(c).isNull())))
    out.append(Check("fact_no_fanout", "fact_transactions", "error",
                     lambda: checks.duplicates(wh.fact, ["transaction_id"]), count_col="row_count"))
    out.append(Check("fact_row_count_parity", "fact_transactions", "error",
                     lambda: checks.row_count_parity(wh.fact, wh.stg_transactions, "transaction_id")))
    out.append(Check("gold_contracts", "gold", "error", lambda: contract_gaps(wh)))
    for table, raw, warn, err in FRESHNESS:
        out.append(Check(f"freshness_{table}", raw, "warn",
                         lambda r=raw, t=table, w=warn, e=err: checks.freshness(wh.raw(r), t, FRESHNESS_AS_OF, w, e)
                         .where(F.col("status") == "warn")))
        out.append(Check(f"freshness_error_{table}", raw, "error",
                         lambda r=raw, t=table, w=warn, e=err: checks.freshness(wh.raw(r), t, FRESHNESS_AS_OF, w, e)
                         .where(F.col("status") == "error")))
    return out


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check with severity, failure count and pass/warn/fail.

    Staged transactions and the fact are read by many checks, so they are built once.
    """
    wh = Warehouse(spark, root)
    wh.stg_transactions = wh.materialize(wh.stg_transactions)
    wh.fact = wh.materialize(wh.fact)
    return checks.run_suite(spark, declared_checks(spark, root, wh))
