"""Crash-safe incremental loads into bronze with a two-phase cursor.

One load of one source table:

1. **recover**: a pending marker left by a stopped load means its batch may
   be partly landed; that batch's rows (this source only) and its quarantine
   records are removed, and only then is the marker cleared.
2. **extract** rows after the committed cursor and write them once to the
   shared checkpoint folder, so every later count and the new cursor describe
   the same rows however often the source is re-read.
3. **probe** the new cursor (the greatest value over extracted rows,
   quarantined ones included); no rows means nothing to commit.
4. **begin** (pending marker), **append** clean rows and quarantine records,
   **commit** the cursor, then reconcile and log.

A failure anywhere after ``begin`` leaves the marker, so the next run rolls
the batch back before extracting again.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.bronze import append_batch, rollback_batch
from ledgerloom.operators.lineage import stamp_lineage
from ledgerloom.operators.quarantine import quarantine_records, split_quarantined
from ledgerloom.operators.upsert import drop_partition
from ledgerloom.operators.watermark import ControlTable
from ledgerloom.session import scratch_path


@dataclass
class LoadResult:
    table_name: str
    source_system: str
    batch_id: str
    status: str
    extracted_count: int | None = None
    written_count: int | None = None
    quarantined_count: int | None = None
    watermark_after: str | None = None
    duration_seconds: float | None = None
    error_message: str | None = None


@dataclass
class LoadTarget:
    """Where a source table lands: bronze table, quarantine log and cursor key."""

    table_name: str
    source_system: str
    bronze_table: str
    quarantine_table: str
    key_columns: Sequence[str]
    cursor: Column | None = None

    @property
    def watermark_key(self) -> str:
        return f"{self.source_system}.{self.table_name}"


def recover_pending(spark: SparkSession, control: ControlTable, target: LoadTarget, now: dt.datetime) -> str | None:
    """Roll back a stopped load's batch, then clear its marker; returns the batch id rolled back."""
    pending = control.get_pending(target.watermark_key)
    if pending is None:
        return None
    batch_id = pending[0]
    rollback_batch(spark, target.bronze_table, batch_id, source_system=target.source_system)
    if spark.catalog.tableExists(target.quarantine_table):
        drop_partition(spark, target.quarantine_table, {"source_system": target.source_system, "run_id": batch_id})
    control.discard(target.watermark_key, now)
    return batch_id


def load_increment(
    spark: SparkSession,
    control: ControlTable,
    target: LoadTarget,
    extract: Callable[[str | None], DataFrame],
    batch_id: str,
    clock: Callable[[], dt.datetime],
    allow_empty: bool = True,
) -> LoadResult:
    """Run one crash-safe incremental load (see module docstring)."""
    started = time.time()
    recover_pending(spark, control, target, clock())
    committed = control.get(target.watermark_key)
    path = scratch_path(spark, f"extract-{target.table_name}")
    extract(committed).write.parquet(path)
    rows = spark.read.parquet(path)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        (F.max(target.cursor).cast("string") if target.cursor is not None else F.lit(None).cast("string")).alias("wm"),
    ).first()
    extracted, new_wm = stats["n"], stats["wm"]
    if extracted == 0:
        if not allow_empty:
            raise ValueError(f"{target.table_name}: full load returned no rows")
        return LoadResult(target.table_name, target.source_system, batch_id, "success", 0, 0, 0, committed,
                          time.time() - started)
    # Without a readable cursor the committed one stays, but the batch is marked all the same,
    # so that a stopped load can be rolled back.
    control.begin(target.watermark_key, batch_id, new_wm if new_wm is not None else committed, clock())
    clean, rejected = split_quarantined(rows, target.key_columns)
    run_time = clock()
    written = append_batch(spark, target.bronze_table, stamp_lineage(clean, run_time, target.source_system, batch_id))
    quarantined = rejected.count()
    if quarantined:
        rec = quarantine_records(rejected, target.table_name, run_id=batch_id, source_system=target.source_system,
                                 quarantined_at=F.lit(run_time), row_cols=rows.columns)
        rec = rec.select("table_name", "quarantined_at", "reason", "row_data", "source_system", "run_id")
        if spark.catalog.tableExists(target.quarantine_table):
            rec.write.insertInto(target.quarantine_table)
        else:
            rec.write.partitionBy("source_system", "run_id").saveAsTable(target.quarantine_table)
    control.commit(target.watermark_key, batch_id, clock())
    return LoadResult(target.table_name, target.source_system, batch_id, "success", extracted, written, quarantined,
                      control.get(target.watermark_key), time.time() - started)


def load_tables(loads: Sequence[Callable[[], LoadResult]], names: Sequence[str], source_system: str,
                batch_id: str) -> list[LoadResult]:
    """Run several table loads; one failing is reported and does not stop the others."""
    out = []
    for name, load in zip(names, loads):
        try:
            out.append(load())
        except Exception as e:
            out.append(LoadResult(name, source_system, batch_id, "failed", error_message=str(e)))
    return out


def with_fallback(primary: Callable[[], LoadResult], fallback: Callable[[], LoadResult]) -> list[LoadResult]:
    """Load from the primary source; only if it fails, from the fallback (its own cursor key).

    Returns one result per attempt, so a failover shows both.  Reads are lazy,
    so the failure is caught around the whole load, writes included.
    """
    try:
        first = primary()
        if first.status == "success":
            return [first]
    except Exception as e:
        first = LoadResult("", "", "", "failed", error_message=str(e))
    try:
        second = fallback()
    except Exception as e:
        second = LoadResult("", "", "", "failed", error_message=str(e))
    return [first, second]
