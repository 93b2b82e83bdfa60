"""Streaming the transactions API day by day into Parquet files.

The file sink lists a micro-batch's files when the batch is complete, and readers of the
folder see listed files only.  Together with the source's offsets this lands every day
exactly once, also if the query stops and starts again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.plans.api import type_api_rows


def start_day_stream(spark: SparkSession, source: str, options: dict[str, str], path: str, checkpoint: str):
    """Land all days that are over and not landed yet, then stop; returns the streaming query.

    ``source`` is the registered name of a ``paged_source``.
    """
    rows = type_api_rows(spark.readStream.format(source).options(**options).load())
    sink = rows.withColumnRenamed("request", "day").writeStream.format("parquet").option("path", path)
    return sink.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
