"""Gold layer: the transaction fact with point-in-time surrogate keys, and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions.columns import day_date, day_start, pack_digests, safe_rate, unpack_digests
from ledgerloom.operators.asof import point_in_time_join
from ledgerloom.operators.intervals import chained_windows

FACT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("wallet_sk", StringType()),
        StructField("customer_sk", StringType()),
        StructField("merchant_sk", StringType()),
        StructField("device_sk", StringType()),
        StructField("payment_method_sk", StringType()),
        StructField("transaction_timestamp", TimestampType()),
        StructField("transaction_date", DateType()),
        StructField("status", StringType()),
        StructField("transaction_type", StringType()),
        StructField("location_city", StringType()),
        StructField("currency", StringType()),
        StructField("fraud_flag", BooleanType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("transaction_fee", DecimalType(18, 4)),
        StructField("cashback", DecimalType(18, 4)),
        StructField("loyalty_points", IntegerType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)
# Surrogate keys that are digests of a version; the other two are natural keys.
VERSION_KEYS = ("wallet_sk", "customer_sk", "merchant_sk")


def resolve_wallet_and_customer(
    transactions: DataFrame, wallet_windows: DataFrame, customer_windows: DataFrame
) -> DataFrame:
    """Wallet version at the event time and its owner's customer version at the same time.

    No wallet version means no customer.  The windows of both are intersected first, so
    each transaction is looked up once.
    """
    both = chained_windows(wallet_windows, customer_windows, "wallet_id", "customer_id").select(
        "wallet_id",
        "valid_from",
        "valid_to",
        "outer.wallet_sk",
        F.col("outer.customer_id").alias("_owner_id"),
        F.col("outer.valid_from").alias("wallet_valid_from"),
        "inner.customer_sk",
        F.col("inner.valid_from").alias("customer_valid_from"),
    )
    found = ("wallet_sk", "_owner_id", "wallet_valid_from", "customer_sk", "customer_valid_from")
    return point_in_time_join(
        transactions, both, "wallet_id", "transaction_timestamp", "wallet_id", {c: c for c in found}
    )


def lookup_type1(events: DataFrame, dim: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    """Left join to a current-state dimension.

    No hint is given: the planner broadcasts the side when its estimated
    size is under the broadcast threshold, and adaptive execution re-checks
    the measured size after the shuffle, so a dimension that outgrows the
    threshold falls back to a sort-merge join instead of overloading memory.
    """
    d = dim.select(F.col(key).alias("_d_key"), *[F.col(c).alias(o) for c, o in cols.items()])
    return events.join(d, F.col(key) == F.col("_d_key"), "left").drop("_d_key")


def fact_transactions(
    stg_transactions: DataFrame,
    wallet_windows: DataFrame,
    customer_windows: DataFrame,
    merchant_history: DataFrame,
    dim_device: DataFrame,
    dim_payment_method: DataFrame,
) -> DataFrame:
    """One row per staged transaction with five surrogate keys resolved at its time."""
    f = point_in_time_join(
        stg_transactions, pack_digests(merchant_history, ["scd_id"]), "merchant_id", "transaction_timestamp",
        "merchant_id", {"scd_id": "merchant_sk"},
    )
    f = resolve_wallet_and_customer(
        f, pack_digests(wallet_windows, ["wallet_sk"]), pack_digests(customer_windows, ["customer_sk"])
    )
    f = lookup_type1(f, dim_device, "device_id", {"device_sk": "device_sk"})
    f = lookup_type1(f, dim_payment_method, "payment_method_id", {"payment_method_sk": "payment_method_sk"})
    f = f.withColumn("transaction_date", day_date("transaction_timestamp"))
    return unpack_digests(f, VERSION_KEYS).select(*FACT_COLUMNS)


def gathered_by_date(fact: DataFrame) -> DataFrame:
    """The fact with each date's rows in few tasks, to be written by date; busy dates are split."""
    packed = pack_digests(fact, VERSION_KEYS).hint("rebalance", F.col("transaction_date"))
    return unpack_digests(packed, VERSION_KEYS)


def mart_daily_transaction_summary(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Daily totals by as-was merchant category, city and currency; NULL is a group."""
    m = dim_merchant.select(F.col("merchant_sk").alias("_m_sk"), "merchant_category")
    return daily_totals(fact.join(m, F.col("merchant_sk") == F.col("_m_sk"), "left"))


def daily_totals(transactions: DataFrame) -> DataFrame:
    """The daily mart's rows from transactions that carry their merchant category."""
    agg = transactions.groupBy(
        day_start("transaction_timestamp").alias("transaction_date"),
        "merchant_category",
        "location_city",
        "currency",
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("transaction_fee").cast("decimal(28,4)").alias("total_fees"),
        F.sum("cashback").cast("decimal(28,4)").alias("total_cashback"),
        F.sum("loyalty_points").cast("bigint").alias("total_loyalty_points"),
        F.count_if(F.col("fraud_flag") == F.lit(True)).alias("fraud_count"),
        F.count_if(F.col("status") == "Success").alias("successful_count"),
    )
    return agg.withColumn("success_rate", safe_rate("successful_count", "transaction_count"))


def customer_totals(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Lifetime totals per customer id over all versions.

    Transactions are added up per version first, so the join with the
    dimension sees one row per version.
    """
    per_version = (
        fact.where(F.col("customer_sk").isNotNull())
        .groupBy(F.col("customer_sk").alias("_c_sk"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("amount").alias("_spend"),
            F.count("amount").alias("_n_amount"),
            F.min("transaction_timestamp").alias("_first"),
            F.max("transaction_timestamp").alias("_last"),
            F.count_if(F.col("fraud_flag") == F.lit(True)).alias("_fraud"),
            F.count_if(F.col("status") == "Success").alias("_success"),
        )
    )
    versions = dim_customers.select("customer_sk", "customer_id")
    sums = [F.sum(c).alias(c) for c in ("_n", "_spend", "_n_amount", "_fraud", "_success")]
    return per_version.join(versions, F.col("customer_sk") == F.col("_c_sk")).groupBy("customer_id").agg(
        *sums, F.min("_first").alias("first_transaction_at"), F.max("_last").alias("last_transaction_at")
    )


def _avg_decimal(total, count) -> F.Column:
    return F.try_divide(F.col(total).cast("decimal(28,2)"), F.nullif(F.col(count), F.lit(0))).cast(
        "decimal(22,6)"
    )


def mart_customer_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per current customer with lifetime totals; none gives zeros and NULLs."""
    totals = customer_totals(fact, dim_customers)
    current = dim_customers.where("is_current").select(
        "customer_id", "first_name", "last_name", "risk_level", "kyc_status", "country"
    )
    j = current.join(totals, "customer_id", "left")
    return j.select(
        "customer_id",
        "first_name",
        "last_name",
        "risk_level",
        "kyc_status",
        "country",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("lifetime_transaction_count"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(28,2)").alias("lifetime_spend"),
        _avg_decimal("_spend", "_n_amount").alias("avg_transaction_amount"),
        "first_transaction_at",
        "last_transaction_at",
        F.coalesce("_fraud", F.lit(0)).cast("bigint").alias("fraud_transaction_count"),
        F.coalesce("_success", F.lit(0)).cast("bigint").alias("successful_transaction_count"),
    )


def current_wallet_totals(fact: DataFrame, dim_wallet: DataFrame) -> DataFrame:
    """Current wallets with lifetime count and amount over every version; zero when none."""
    per_version = (
        fact.where(F.col("wallet_sk").isNotNull())
        .groupBy(F.col("wallet_sk").alias("_w_sk"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"), F.count("amount").alias("_n_amount"))
    )
    versions = dim_wallet.select("wallet_sk", "wallet_id")
    totals = (
        per_version.join(versions, F.col("wallet_sk") == F.col("_w_sk"))
        .groupBy("wallet_id")
        .agg(*[F.sum(c).alias(c) for c in ("_n", "_sum", "_n_amount")])
    )
    current = dim_wallet.where("is_current").select("wallet_id", "wallet_status")
    j = current.join(totals, "wallet_id", "left")
    return j.select(
        "wallet_id",
        "wallet_status",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        _avg_decimal("_sum", "_n_amount").alias("avg_amount"),
    )
