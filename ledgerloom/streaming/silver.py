"""Streaming upsert of landed transactions into a latest-state silver table.

Each micro-batch is typed like the silver view, reduced to its latest row per
transaction id, and merged into a table partitioned by transaction date: a row
replaces the stored one only when its ingestion time is later or equal, so
arrival order and micro-batch boundaries do not change the final table, and a
replayed micro-batch after a restart is harmless.  NULL-key rows go to a
quarantine table, written per micro-batch id so replays overwrite themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import day_date
from ledgerloom.operators.dedup import latest_per_key
from ledgerloom.operators.merge_index import MergeIndex
from ledgerloom.operators.quarantine import quarantine_records, split_quarantined
from ledgerloom.operators.upsert import among, upsert_table
from ledgerloom.plans.silver import type_transactions
from ledgerloom.session import stored_copy

STATE_COLUMNS = ("transaction_id", "transaction_timestamp", "amount", "status", "fraud_flag", "_ingested_at",
                 "batch_id", "transaction_date")


def merge_latest(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Merge one micro-batch of typed rows, keeping the latest ingested per id."""
    latest = latest_per_key(batch, ["transaction_id"], ["_ingested_at"]).withColumn(
        "transaction_date", day_date("transaction_timestamp")
    ).select(*STATE_COLUMNS)
    index = MergeIndex(spark, f"{table}_dates", ["transaction_id"], "transaction_date")
    if not spark.catalog.tableExists(table):
        latest.limit(0).write.partitionBy("transaction_date").saveAsTable(table)
    if not spark.catalog.tableExists(index.name):
        index.build(table)
    latest = stored_copy(latest, "stream-batch")
    # Only the days on which the batch's transactions are already stored are read.
    days = {r[0] for r in index.places(latest).collect()}
    current = spark.table(table).where(among("transaction_date", days))
    current = current.select("transaction_id", F.col("_ingested_at").alias("_stored_at"))
    newer = latest.join(current, "transaction_id", "left").where(
        F.col("_stored_at").isNull() | (F.col("_ingested_at") >= F.col("_stored_at"))
    ).drop("_stored_at")
    upsert_table(spark, table, newer, ["transaction_id"], "transaction_date", index)


def start_silver_stream(spark: SparkSession, landed_path: str, table: str, quarantine_table: str,
                        checkpoint: str, schema, max_files_per_trigger: int | None = 1,
                        file_glob: str | None = None):
    """Start the stream with ``availableNow``; returns the streaming query.

    Without ``max_files_per_trigger`` all that has landed since the last run is merged at
    once.  Every further micro-batch rewrites the days that it shares with earlier ones.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        clean, rejected = split_quarantined(batch, ["transaction_id"])
        rec = quarantine_records(rejected, "transactions", row_cols=batch.columns).withColumn(
            "epoch_id", F.lit(epoch_id)
        )
        session = batch.sparkSession
        prev = session.conf.get("spark.sql.sources.partitionOverwriteMode")
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if spark.catalog.tableExists(quarantine_table):
                rec.write.option("partitionOverwriteMode", "dynamic").insertInto(quarantine_table, overwrite=True)
            else:
                rec.write.partitionBy("epoch_id").saveAsTable(quarantine_table)
        finally:
            session.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
        merge_latest(spark, table, type_transactions(clean))

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(landed_path)
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
