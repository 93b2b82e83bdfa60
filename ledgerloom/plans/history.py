"""Type 2 histories of customers, wallets and merchants, and the five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.scd2 import (
    backdate_first_version,
    check_history,
    presence_history,
    timestamp_history,
)
from ledgerloom.plans import silver

CUSTOMER_ATTRS = (
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "email",
    "phone",
    "occupation",
    "income_level",
    "risk_level",
    "kyc_status",
    "city",
    "country",
    "registration_date",
    "created_at",
    "updated_at",
)
WALLET_ATTRS = (
    "customer_id",
    "wallet_type",
    "wallet_status",
    "currency",
    "current_balance",
    "created_at",
    "updated_at",
)
MERCHANT_TRACKED = ("merchant_name", "merchant_category", "city", "country", "merchant_rating")


def snapshot_customers(raw_customers: DataFrame) -> DataFrame:
    """A new customer version whenever the update time advances between daily runs."""
    return timestamp_history(silver.type_customers(raw_customers), "customer_id", CUSTOMER_ATTRS)


def snapshot_wallets(raw_wallets: DataFrame) -> DataFrame:
    """A new wallet version whenever the update time advances between daily runs."""
    return timestamp_history(silver.type_wallets(raw_wallets), "wallet_id", WALLET_ATTRS)


def _typed_merchants(raw_merchants: DataFrame) -> DataFrame:
    return silver.type_merchants(raw_merchants).withColumn("joined_date", F.col("joined_date").cast("timestamp"))


def snapshot_merchants(raw_merchants: DataFrame) -> DataFrame:
    """A new merchant version whenever a tracked attribute differs at a run."""
    return check_history(
        _typed_merchants(raw_merchants), "merchant_id", MERCHANT_TRACKED, (*MERCHANT_TRACKED, "joined_date")
    )


def snapshot_merchants_hard_delete(raw_merchants: DataFrame) -> DataFrame:
    """Merchant history from each weekly file alone: absent merchants are closed."""
    return presence_history(
        _typed_merchants(raw_merchants), "merchant_id", MERCHANT_TRACKED, (*MERCHANT_TRACKED, "joined_date")
    )


def dim_customers(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("scd_id").alias("customer_sk"),
        "customer_id",
        *[c for c in CUSTOMER_ATTRS if c not in ("created_at", "updated_at")],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_wallet(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("scd_id").alias("wallet_sk"),
        "wallet_id",
        *[c for c in WALLET_ATTRS if c not in ("created_at", "updated_at")],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_merchant(history: DataFrame) -> DataFrame:
    return history.select(
        F.col("scd_id").alias("merchant_sk"),
        "merchant_id",
        *MERCHANT_TRACKED,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_device(stg_devices: DataFrame) -> DataFrame:
    """Type 1: latest state, surrogate key equal to the natural key."""
    return stg_devices.select(
        F.col("device_id").alias("device_sk"), "device_id", "device_type", "operating_system"
    )


def dim_payment_method(stg_payment_methods: DataFrame) -> DataFrame:
    return stg_payment_methods.select(
        F.col("payment_method_id").alias("payment_method_sk"), "payment_method_id", "payment_method", "provider"
    )


def wallet_windows(history: DataFrame) -> DataFrame:
    """Wallet windows as the fact build uses them: backdated first start, closed ends."""
    return backdate_first_version(history, "wallet_id").select(
        F.col("scd_id").alias("wallet_sk"), "wallet_id", "customer_id", "valid_from", "valid_to"
    )


def customer_windows(history: DataFrame) -> DataFrame:
    return backdate_first_version(history, "customer_id").select(
        F.col("scd_id").alias("customer_sk"), "customer_id", "valid_from", "valid_to"
    )
