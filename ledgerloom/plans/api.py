"""Flattening landed responses of the paged transactions API.

A run's pages are read from page 1 until the sequence ends: after a page
whose ``links.next`` is NULL; when ``pagination`` is present, after page
``total_pages``; with neither, after the first page holding fewer than
``page_size`` elements.  Later pages are never used.  The end page of each run
is found with one aggregate over page metadata, and pages are then exploded
in parallel; no run's pages pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerloom.functions.parsing import cast_decimal, parse_bool, parse_int, parse_iso_timestamp
from ledgerloom.plans.schema import TRANSACTION_COLUMNS

API_SOURCE = "transactions_api"

PAGE_BODY_SCHEMA = StructType(
    [
        StructField("data", ArrayType(StructType([StructField(c, StringType()) for c in TRANSACTION_COLUMNS]))),
        StructField("links", StructType([StructField("next", StringType())])),
        StructField(
            "pagination",
            StructType(
                [
                    StructField("page", IntegerType()),
                    StructField("total_pages", IntegerType()),
                    StructField("page_size", IntegerType()),
                ]
            ),
        ),
    ]
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parsed body and whether each one ends its run's sequence."""
    p = pages.withColumn("_body", F.from_json("body", PAGE_BODY_SCHEMA))
    n = F.size(F.coalesce(F.col("_body.data"), F.array()))
    ends = (
        F.when(F.col("_body.links").isNotNull(), F.col("_body.links.next").isNull())
        .when(F.col("_body.pagination").isNotNull(), F.col("page") >= F.col("_body.pagination.total_pages"))
        .otherwise(n < F.col("page_size"))
    )
    return p.withColumn("_ends", ends)


def pages_in_sequence(pages: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Pages of each run up to and including the first page that ends it."""
    parsed = parse_pages(pages)
    stop = parsed.where("_ends").groupBy(run_col).agg(F.min("page").alias("_stop"))
    joined = parsed.join(stop, run_col, "left")
    return joined.where(F.col("_stop").isNull() | (F.col("page") <= F.col("_stop")))


def type_api_rows(rows: DataFrame) -> DataFrame:
    """Type exploded API elements like the database extract (ISO times in UTC)."""
    return rows.select(
        "transaction_id",
        "wallet_id",
        "merchant_id",
        "payment_method_id",
        "device_id",
        parse_iso_timestamp("transaction_timestamp").alias("transaction_timestamp"),
        cast_decimal("amount", 18, 2).alias("amount"),
        cast_decimal("transaction_fee", 18, 4).alias("transaction_fee"),
        cast_decimal("cashback", 18, 4).alias("cashback"),
        parse_int("loyalty_points").alias("loyalty_points"),
        "status",
        "transaction_type",
        "location_city",
        "currency",
        parse_bool("fraud_flag").alias("fraud_flag"),
        *[c for c in rows.columns if c not in TRANSACTION_COLUMNS],
    )


def flatten_pages(pages: DataFrame, run_col: str = "run_id") -> DataFrame:
    """One typed row per data element of every page in sequence, repeats kept.

    Keeps ``run_col`` and ``fetched_at`` of the page; NULL keys are kept.
    """
    seq = pages_in_sequence(pages, run_col)
    rows = seq.select(run_col, "page", "fetched_at", F.explode("_body.data").alias("_r")).select(
        run_col, "page", "fetched_at", *[F.col("_r." + c).alias(c) for c in TRANSACTION_COLUMNS]
    )
    return type_api_rows(rows)


def api_bronze_rows(pages: DataFrame) -> DataFrame:
    """Flattened rows with the API's lineage: source ``transactions_api``, batch = run id."""
    return flatten_pages(pages).select(
        *TRANSACTION_COLUMNS,
        F.lit(API_SOURCE).alias("source_system"),
        F.col("run_id").alias("batch_id"),
        F.col("fetched_at").alias("_fetched_at"),
        "page",
    )
