"""Streaming landing of API response pages into bronze transactions.

Pages arrive in micro-batches in fetch order.  Every page is kept in a page
store (overwritten per micro-batch id, so replays are idempotent); after each
micro-batch the runs it touched are re-examined and the rows of pages that
are now reachable (pages 1..n all present and none before n ending the
sequence) and not yet landed are appended, clean and rejected rows together,
to one landing table in a single write.  Which pages are landed is read back
from that table, so a micro-batch replayed after a crash finds its pages
landed (the write committed) or not (it did not) and never lands them twice.
Bronze and the quarantine log are the two sides of the landing table.
After the whole table has streamed through, bronze equals the batch flatten
of the same pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.quarantine import split_quarantined
from ledgerloom.plans.api import API_SOURCE, parse_pages, type_api_rows
from ledgerloom.plans.schema import TRANSACTION_COLUMNS


def reachable_pages(pages: DataFrame) -> DataFrame:
    """(run_id, page) pages whose whole prefix is present and before the stop page.

    Only page metadata enters the per-run window, never bodies.
    """
    meta = parse_pages(pages).select("run_id", "page", "_ends").dropDuplicates(["run_id", "page"])
    w = Window.partitionBy("run_id").orderBy("page")
    meta = meta.withColumn("_pos", F.row_number().over(w))
    contiguous = meta.where(F.col("_pos") == F.col("page"))
    stop = contiguous.where("_ends").groupBy("run_id").agg(F.min("page").alias("_stop"))
    return contiguous.join(stop, "run_id", "left").where(
        F.col("_stop").isNull() | (F.col("page") <= F.col("_stop"))
    ).select("run_id", "page")


def start_api_stream(spark: SparkSession, pages_path: str, page_store: str, landing: str,
                     checkpoint: str, schema, max_files_per_trigger: int = 1,
                     file_glob: str | None = None):
    """Start the stream with ``availableNow``; returns the streaming query."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        runs = batch.select("run_id").distinct()
        stored = batch.withColumn("epoch_id", F.lit(epoch_id))
        session = batch.sparkSession
        prev = session.conf.get("spark.sql.sources.partitionOverwriteMode")
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if spark.catalog.tableExists(page_store):
                stored.write.option("partitionOverwriteMode", "dynamic").insertInto(page_store, overwrite=True)
            else:
                stored.write.partitionBy("epoch_id").saveAsTable(page_store)
        finally:
            session.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
        pages = spark.table(page_store).join(runs, "run_id", "left_semi").dropDuplicates(["fetch_id"])
        reach = reachable_pages(pages)
        if spark.catalog.tableExists(landing):
            done = spark.table(landing).select(F.col("batch_id").alias("run_id"), "page").distinct()
            reach = reach.join(done, ["run_id", "page"], "left_anti")
        new_pages = pages.join(reach, ["run_id", "page"], "left_semi")
        parsed = parse_pages(new_pages)
        rows = parsed.select("run_id", "page", F.explode("_body.data").alias("_r"), "fetched_at").select(
            "run_id", "page", "fetched_at", *[F.col("_r." + c).alias(c) for c in TRANSACTION_COLUMNS]
        )
        typed = type_api_rows(rows).select(
            *TRANSACTION_COLUMNS, F.lit(API_SOURCE).alias("source_system"), F.col("run_id").alias("batch_id"),
            "page", F.col("fetched_at").alias("_fetched_at"),
        )
        clean, rejected = split_quarantined(typed, ["transaction_id"])
        landed = clean.withColumn("_rejected", F.lit(False)).withColumn("reason", F.lit(None).cast("string")).withColumn(
            "row_data", F.lit(None).cast("string")
        ).unionByName(
            rejected.withColumn("_rejected", F.lit(True)).withColumn(
                "row_data", F.to_json(F.struct(*[F.col(c) for c in [*TRANSACTION_COLUMNS, "source_system", "batch_id"]]),
                                      {"ignoreNullFields": "false"})
            )
        )
        landed.write.mode("append").partitionBy("source_system", "batch_id").saveAsTable(landing)

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(pages_path)
    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def bronze_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Clean landed rows: the bronze side of the landing table."""
    return spark.table(landing).where(~F.col("_rejected")).select(*TRANSACTION_COLUMNS, "source_system", "batch_id")


def quarantined_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Rejected landed rows in the quarantine log shape."""
    t = spark.table(landing).where(F.col("_rejected"))
    return t.select(
        F.col("batch_id").alias("run_id"), F.lit("transactions").alias("table_name"), "source_system",
        F.col("_fetched_at").alias("quarantined_at"), "reason", "row_data",
    )
