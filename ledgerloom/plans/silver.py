"""Silver layer: typed, deduplicated views of the landed tables.

Each ``type_*`` function types raw rows without removing any; each ``stg_*``
function adds the one-row-per-key rule.  Histories replay the typed rows run
by run, so the typing is kept separate from the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.parsing import (
    cast_decimal,
    normalize_email,
    parse_bool,
    parse_date_multi,
    parse_int,
    parse_timestamp_multi,
)
from ledgerloom.operators.dedup import latest_per_key
from ledgerloom.plans.schema import (
    DEVICE_COLUMNS,
    LINEAGE,
    PAYMENT_METHOD_COLUMNS,
    TRANSACTION_COLUMNS,
    WALLET_COLUMNS,
)


def _lineage():
    return [F.col(c) for c in LINEAGE]


def type_transactions(raw: DataFrame) -> DataFrame:
    return raw.select(
        "transaction_id",
        "wallet_id",
        "merchant_id",
        "payment_method_id",
        "device_id",
        parse_timestamp_multi("transaction_timestamp").alias("transaction_timestamp"),
        cast_decimal("amount", 18, 2).alias("amount"),
        cast_decimal("transaction_fee", 18, 4).alias("transaction_fee"),
        cast_decimal("cashback", 18, 4).alias("cashback"),
        parse_int("loyalty_points").alias("loyalty_points"),
        "status",
        "transaction_type",
        "location_city",
        "currency",
        parse_bool("fraud_flag").alias("fraud_flag"),
        *_lineage(),
    )


def type_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        "first_name",
        "last_name",
        "gender",
        parse_date_multi("date_of_birth").alias("date_of_birth"),
        normalize_email("email").alias("email"),
        "phone",
        "occupation",
        "income_level",
        "risk_level",
        "kyc_status",
        "city",
        "country",
        parse_date_multi("registration_date").alias("registration_date"),
        parse_timestamp_multi("created_at").alias("created_at"),
        parse_timestamp_multi("updated_at").alias("updated_at"),
        *_lineage(),
    )


def type_wallets(raw: DataFrame) -> DataFrame:
    return raw.select(
        "wallet_id",
        "customer_id",
        "wallet_type",
        "wallet_status",
        "currency",
        cast_decimal("current_balance", 18, 2).alias("current_balance"),
        parse_timestamp_multi("created_at").alias("created_at"),
        parse_timestamp_multi("updated_at").alias("updated_at"),
        *_lineage(),
    )


def type_merchants(raw: DataFrame) -> DataFrame:
    return raw.select(
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "city",
        "country",
        cast_decimal("merchant_rating", 3, 2).alias("merchant_rating"),
        parse_date_multi("joined_date").alias("joined_date"),
        *_lineage(),
    )


def type_devices(raw: DataFrame) -> DataFrame:
    return raw.select(*DEVICE_COLUMNS, *_lineage())


def type_payment_methods(raw: DataFrame) -> DataFrame:
    return raw.select(*PAYMENT_METHOD_COLUMNS, *_lineage())


def stg_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id: the most recently ingested version, typed.

    Rows are shuffled by id before they are typed: the dedup needs that
    shuffle anyway, and parsing then runs in every reduce task instead of in
    however few tasks read the landed files.  Ids hold a handful of rows each,
    so no partial top-1 is needed before the shuffle.
    """
    return latest_per_key(type_transactions(raw.repartition("transaction_id")), ["transaction_id"], ["_ingested_at"])


def stg_customers(raw: DataFrame) -> DataFrame:
    """One row per customer: newest parsed ``updated_at``, then latest ingested."""
    return latest_per_key(type_customers(raw), ["customer_id"], ["updated_at", "_ingested_at"])


def stg_wallet_accounts(raw: DataFrame) -> DataFrame:
    """One row per wallet: newest parsed ``updated_at``, then latest ingested."""
    return latest_per_key(type_wallets(raw), ["wallet_id"], ["updated_at", "_ingested_at"])


def stg_merchants(raw: DataFrame) -> DataFrame:
    """One row per merchant from its most recently ingested file line; none ever leave."""
    return latest_per_key(type_merchants(raw), ["merchant_id"], ["_ingested_at"])


def stg_devices(raw: DataFrame) -> DataFrame:
    return latest_per_key(type_devices(raw), ["device_id"], ["_ingested_at"])


def stg_payment_methods(raw: DataFrame) -> DataFrame:
    return latest_per_key(type_payment_methods(raw), ["payment_method_id"], ["_ingested_at"])


def dedup_latest_ingested(raw: DataFrame) -> DataFrame:
    """Raw transaction rows, untouched, reduced to the latest ingested per id."""
    rows = raw.select(*TRANSACTION_COLUMNS, *LINEAGE).repartition("transaction_id")
    return latest_per_key(rows, ["transaction_id"], ["_ingested_at"])


def dedup_latest_version(raw: DataFrame) -> DataFrame:
    """Raw wallet rows reduced to the newest parsed version, then latest ingested."""
    typed = raw.select(
        *WALLET_COLUMNS,
        parse_timestamp_multi("updated_at").alias("updated_at_parsed"),
        *LINEAGE,
    )
    return latest_per_key(typed, ["wallet_id"], ["updated_at_parsed", "_ingested_at"])


SILVER_VIEWS = {
    "stg_transactions": ("raw_transactions", stg_transactions),
    "stg_customers": ("raw_customers", stg_customers),
    "stg_wallet_accounts": ("raw_wallets", stg_wallet_accounts),
    "stg_merchants": ("raw_merchants", stg_merchants),
    "stg_devices": ("raw_devices", stg_devices),
    "stg_payment_methods": ("raw_payment_methods", stg_payment_methods),
}
