"""Split off rows with a NULL natural key and record them in a quarantine log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerloom.functions.columns import null_key_reason, row_to_json

QUARANTINE_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("table_name", StringType()),
        StructField("source_system", StringType()),
        StructField("quarantined_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("row_data", StringType()),
    ]
)


def present_keys(df: DataFrame, key_cols: Sequence[str]) -> list[str]:
    """The key columns; none if any of them is absent from the frame, which then rejects nothing."""
    return list(key_cols) if set(key_cols) <= set(df.columns) else []


def null_key_condition(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """True for rows where any present key column is NULL (or NaN for floats)."""
    keys = present_keys(df, key_cols)
    if not keys:
        return F.lit(False)
    types = dict(df.dtypes)
    cond = F.lit(False)
    for k in keys:
        c = F.col(k).isNull()
        if types[k] in ("double", "float"):
            c = c | F.isnan(k)
        cond = cond | c
    return cond


def with_reject_reason(df: DataFrame, key_cols: Sequence[str], name: str = "reason") -> DataFrame:
    """Add ``reason``: NULL for clean rows, the NULL key names for rejected ones."""
    keys = present_keys(df, key_cols)
    if not keys:
        return df.withColumn(name, F.lit(None).cast("string"))
    types = dict(df.dtypes)
    floats = {k: F.nanvl(F.col(k), F.lit(None)) for k in keys if types[k] in ("double", "float")}
    return df.withColumn(name, null_key_reason(keys, floats))


def split_quarantined(df: DataFrame, key_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): complementary filters, rejected rows carry ``reason``.

    Together they hold every input row exactly once.
    """
    bad = null_key_condition(df, key_cols)
    clean = df.where(~bad)
    rejected = with_reject_reason(df.where(bad), key_cols)
    return clean, rejected


def quarantine_records(
    rejected: DataFrame,
    table_name: str,
    run_id=None,
    source_system=None,
    quarantined_at=None,
    row_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Rejected rows in the quarantine log shape, the original row kept as JSON.

    ``run_id``, ``source_system`` and ``quarantined_at`` are literals or columns
    of ``rejected``; by default they come from its lineage columns.
    """
    cols = list(row_cols) if row_cols is not None else [c for c in rejected.columns if c != "reason"]

    def val(v, default: str) -> Column:
        if v is None:
            return F.col(default)
        return v if isinstance(v, Column) else F.lit(v)

    return rejected.select(
        val(run_id, "batch_id").cast("string").alias("run_id"),
        F.lit(table_name).alias("table_name"),
        val(source_system, "source_system").cast("string").alias("source_system"),
        val(quarantined_at, "_ingested_at").cast("timestamp").alias("quarantined_at"),
        F.col("reason").cast("string"),
        row_to_json(cols).alias("row_data"),
    )
