"""Declared column names and types of the published dimensions."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


S, TS = StringType(), TimestampType()

DIMENSION_CONTRACTS = {
    "dim_customers": _schema(
        ("customer_sk", S), ("customer_id", S), ("first_name", S), ("last_name", S), ("gender", S),
        ("date_of_birth", DateType()), ("email", S), ("phone", S), ("occupation", S), ("income_level", S),
        ("risk_level", S), ("kyc_status", S), ("city", S), ("country", S), ("registration_date", DateType()),
        ("valid_from", TS), ("valid_to", TS), ("is_current", BooleanType()),
    ),
    "dim_wallet": _schema(
        ("wallet_sk", S), ("wallet_id", S), ("customer_id", S), ("wallet_type", S), ("wallet_status", S),
        ("currency", S), ("current_balance", DecimalType(18, 2)), ("valid_from", TS), ("valid_to", TS),
        ("is_current", BooleanType()),
    ),
    "dim_merchant": _schema(
        ("merchant_sk", S), ("merchant_id", S), ("merchant_name", S), ("merchant_category", S), ("city", S),
        ("country", S), ("merchant_rating", DecimalType(3, 2)), ("valid_from", TS), ("valid_to", TS),
        ("is_current", BooleanType()),
    ),
    "dim_device": _schema(("device_sk", S), ("device_id", S), ("device_type", S), ("operating_system", S)),
    "dim_payment_method": _schema(
        ("payment_method_sk", S), ("payment_method_id", S), ("payment_method", S), ("provider", S)
    ),
}
