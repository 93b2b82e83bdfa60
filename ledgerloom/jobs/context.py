"""The warehouse built lazily over one folder of landed tables.

Each property is a lazy DataFrame; jobs compose them and Catalyst plans the
whole chain at once, pruning the columns and pushing the filters each job
needs into the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import gold, history, silver
from ledgerloom.session import prepare, scratch_path
from ledgerloom.sources.tables import Tables


class Warehouse:
    """Silver views, histories, dimensions and the fact over landed tables.

    ``ingested_before`` restricts every landed table to rows ingested before a
    cut, which rebuilds the warehouse as it stood at that time.  ``without_day`` leaves
    out the rows ingested on one UTC day.
    """

    def __init__(self, spark: SparkSession, root: str, ingested_before: dt.datetime | None = None,
                 ingested_until: dt.datetime | None = None, ingested_from: dt.datetime | None = None,
                 without_day: dt.date | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.tables = Tables(spark, root)
        self.ingested_before = ingested_before
        self.ingested_until = ingested_until
        self.ingested_from = ingested_from
        self.without_day = without_day

    def raw(self, name: str) -> DataFrame:
        df = getattr(self.tables, name)
        if self.ingested_before is not None:
            df = df.where(F.col("_ingested_at") < F.lit(self.ingested_before).cast("timestamp"))
        if self.ingested_until is not None:
            df = df.where(F.col("_ingested_at") <= F.lit(self.ingested_until).cast("timestamp"))
        if self.ingested_from is not None:
            df = df.where(F.col("_ingested_at") >= F.lit(self.ingested_from).cast("timestamp"))
        if self.without_day is not None:
            df = df.where(F.to_date("_ingested_at") != F.lit(self.without_day))
        return df

    # silver
    @cached_property
    def stg_transactions(self) -> DataFrame:
        return silver.stg_transactions(self.raw("raw_transactions"))

    @cached_property
    def landed_transaction_ids(self) -> DataFrame:
        """The id of every landed transaction row: without repeats and NULL, the ids that staging holds."""
        return self.raw("raw_transactions").select("transaction_id")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return silver.stg_customers(self.raw("raw_customers"))

    @cached_property
    def stg_wallet_accounts(self) -> DataFrame:
        return silver.stg_wallet_accounts(self.raw("raw_wallets"))

    @cached_property
    def stg_merchants(self) -> DataFrame:
        return silver.stg_merchants(self.raw("raw_merchants"))

    @cached_property
    def stg_devices(self) -> DataFrame:
        return silver.stg_devices(self.raw("raw_devices"))

    @cached_property
    def stg_payment_methods(self) -> DataFrame:
        return silver.stg_payment_methods(self.raw("raw_payment_methods"))

    # histories
    @cached_property
    def customer_history(self) -> DataFrame:
        return history.snapshot_customers(self.raw("raw_customers"))

    @cached_property
    def wallet_history(self) -> DataFrame:
        return history.snapshot_wallets(self.raw("raw_wallets"))

    @cached_property
    def merchant_history(self) -> DataFrame:
        return history.snapshot_merchants(self.raw("raw_merchants"))

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return history.dim_customers(self.customer_history)

    @cached_property
    def dim_wallet(self) -> DataFrame:
        return history.dim_wallet(self.wallet_history)

    @cached_property
    def dim_merchant(self) -> DataFrame:
        return history.dim_merchant(self.merchant_history)

    @cached_property
    def dim_device(self) -> DataFrame:
        return history.dim_device(self.stg_devices)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return history.dim_payment_method(self.stg_payment_methods)

    @cached_property
    def wallet_windows(self) -> DataFrame:
        return history.wallet_windows(self.wallet_history)

    @cached_property
    def customer_windows(self) -> DataFrame:
        return history.customer_windows(self.customer_history)

    # gold
    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a frame read several times once, as Parquet in the shared checkpoint folder.

        Unlike an RDD checkpoint this computes the frame once, and later reads
        prune columns and push filters into the files.
        """
        path = scratch_path(self.spark, "stage")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def fact_for(self, transactions: DataFrame) -> DataFrame:
        """Resolve staged transactions into fact rows against this warehouse's dimensions."""
        return gold.fact_transactions(
            transactions,
            self.wallet_windows,
            self.customer_windows,
            self.merchant_history,
            self.dim_device,
            self.dim_payment_method,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_for(self.stg_transactions)

    @property
    def planned_fact(self) -> DataFrame:
        """The fact without any intermediate table, to look at its columns before any job runs."""
        return gold.fact_transactions(
            self.stg_transactions,
            self.wallet_windows,
            self.customer_windows,
            self.merchant_history,
            self.dim_device,
            self.dim_payment_method,
        )

    def with_merchant_category(self) -> DataFrame:
        """Staged transactions with the merchant category in force (all the daily mart needs).

        Each key of the fact is resolved independently of the others, so a
        job that needs one version's columns skips the other lookups.
        """
        return gold.point_in_time_join(
            self.stg_transactions, self.merchant_history, "merchant_id", "transaction_timestamp", "merchant_id",
            {"merchant_category": "merchant_category"},
        )

    def with_wallet_and_customer_keys(self) -> DataFrame:
        """Staged transactions with ``wallet_sk`` and ``customer_sk`` resolved."""
        return gold.resolve_wallet_and_customer(self.stg_transactions, self.wallet_windows, self.customer_windows)
