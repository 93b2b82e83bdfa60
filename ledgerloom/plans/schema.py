"""Column lists and natural keys of the six source tables."""

from __future__ import annotations

LINEAGE = ("_ingested_at", "source_system", "batch_id")

TRANSACTION_COLUMNS = (
    "transaction_id",
    "wallet_id",
    "merchant_id",
    "payment_method_id",
    "device_id",
    "transaction_timestamp",
    "amount",
    "transaction_fee",
    "cashback",
    "loyalty_points",
    "status",
    "transaction_type",
    "location_city",
    "currency",
    "fraud_flag",
)
CUSTOMER_COLUMNS = (
    "customer_id",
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
WALLET_COLUMNS = (
    "wallet_id",
    "customer_id",
    "wallet_type",
    "wallet_status",
    "currency",
    "current_balance",
    "created_at",
    "updated_at",
)
MERCHANT_COLUMNS = (
    "merchant_id",
    "merchant_name",
    "merchant_category",
    "city",
    "country",
    "merchant_rating",
    "joined_date",
)
DEVICE_COLUMNS = ("device_id", "device_type", "operating_system")
PAYMENT_METHOD_COLUMNS = ("payment_method_id", "payment_method", "provider")

# Source table name -> (raw table, natural key, declared columns)
SOURCES = {
    "customers": ("raw_customers", "customer_id", CUSTOMER_COLUMNS),
    "wallet_accounts": ("raw_wallets", "wallet_id", WALLET_COLUMNS),
    "transactions": ("raw_transactions", "transaction_id", TRANSACTION_COLUMNS),
    "merchants": ("raw_merchants", "merchant_id", MERCHANT_COLUMNS),
    "devices": ("raw_devices", "device_id", DEVICE_COLUMNS),
    "payment_methods": ("raw_payment_methods", "payment_method_id", PAYMENT_METHOD_COLUMNS),
}

# Columns an extract must carry before it may land (lineage is added later).
REQUIRED_COLUMNS = {
    "raw_customers": ("customer_id", "updated_at"),
    "raw_wallets": WALLET_COLUMNS,
    "raw_transactions": TRANSACTION_COLUMNS,
    "raw_merchants": MERCHANT_COLUMNS,
    "raw_devices": DEVICE_COLUMNS,
    "raw_payment_methods": PAYMENT_METHOD_COLUMNS,
}

# Reference files are reloaded in full; the other tables load incrementally.
FULL_LOAD_TABLES = ("raw_merchants", "raw_devices", "raw_payment_methods")
