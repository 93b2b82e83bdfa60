"""Observability jobs over the run log, load counts, quarantine log and stage results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators import observe
from ledgerloom.operators.watermark import stopped_loads, watermark_state

# Watermark key table part -> landed table holding that load's rows.
KEY_TABLES = {
    "customers": "raw_customers",
    "wallet_accounts": "raw_wallets",
    "transactions": "raw_transactions",
}


# Reconciliation per load in SQL, over the landed load_counts table.
RECONCILIATION_SQL = """
SELECT run_id, table_name, source_system, max(checked_at) AS checked_at,
       sum(extracted_count) AS extracted_count, sum(written_count) AS written_count,
       sum(quarantined_count) AS quarantined_count,
       sum(extracted_count) - (sum(written_count) + sum(quarantined_count)) AS unexplained_gap,
       sum(extracted_count) - (sum(written_count) + sum(quarantined_count)) = 0 AS matched
FROM load_counts
GROUP BY run_id, table_name, source_system
"""

# Quarantined row count and latest time per run and table, in SQL.
QUARANTINE_SUMMARY_SQL = """
SELECT run_id, table_name, count(*) AS quarantined_row_count, max(quarantined_at) AS last_quarantined_at
FROM quarantine_log
GROUP BY run_id, table_name
"""


# Latest control row per load key, in SQL.
WATERMARK_STATE_SQL = """
SELECT key, value, pending_batch_id, pending_value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY recorded_at DESC NULLS LAST, value ASC NULLS FIRST,
                               pending_batch_id ASC NULLS FIRST, pending_value ASC NULLS FIRST) AS rn
  FROM watermark_log WHERE key IS NOT NULL) WHERE rn = 1
"""

# Pass, fail and warn counts and the outcome per build stage run, in SQL.
STAGE_ROLLUP_SQL = """
WITH r AS (
  SELECT run_id, stage, started_at, run_results,
         json_extract_string(run_results, '$.results[*].status') AS st
  FROM stage_results)
SELECT run_id, stage, started_at,
       CASE WHEN run_results IS NULL OR len(list_filter(coalesce(st, []), lambda x: x IN ('fail', 'error'))) > 0
            THEN 'failed' ELSE 'success' END AS status,
       len(list_filter(coalesce(st, []), lambda x: x IN ('pass', 'success'))) AS tests_passed,
       len(list_filter(coalesce(st, []), lambda x: x IN ('fail', 'error'))) AS tests_failed,
       len(list_filter(coalesce(st, []), lambda x: x = 'warn')) AS tests_warned
FROM r
"""

# One row per build node that did not pass, in SQL.
STAGE_DETAIL_SQL = """
WITH r AS (SELECT run_id, stage, started_at, unnest(json_extract(run_results, '$.results[*]')) AS n
           FROM stage_results WHERE run_results IS NOT NULL)
SELECT run_id, stage, json_extract_string(n, '$.unique_id') AS table_name, json_extract_string(n, '$.status') AS status,
       started_at,
       CASE WHEN json_extract_string(n, '$.execution_time') IS NOT NULL
            THEN started_at + to_microseconds(CAST(round(CAST(json_extract_string(n, '$.execution_time') AS DOUBLE)
                                                       * 1000000) AS BIGINT)) END AS ended_at,
       TRY_CAST(json_extract_string(n, '$.failures') AS BIGINT) AS rows_processed,
       json_extract_string(n, '$.message') AS error_message
FROM r
WHERE json_extract_string(n, '$.status') IS NULL OR json_extract_string(n, '$.status') NOT IN ('pass', 'success')
"""

# Loads that began and never committed, with the landed rows to remove, in SQL.
PENDING_RECOVERY_SQL = r"""
WITH w AS (
  SELECT *, lead(value) OVER k AS next_value, lead(pending_batch_id) OVER k AS next_pb,
         lead(pending_value) OVER k AS next_pv, lead(recorded_at) OVER k IS NULL AS still_pending
  FROM watermark_log WINDOW k AS (PARTITION BY key ORDER BY recorded_at)),
stopped AS (
  SELECT key, pending_batch_id, pending_value, still_pending,
         regexp_extract(key, '/([^.]*)\.', 1) AS src, regexp_extract(key, '/[^.]*\.(.*)$', 1) AS tbl
  FROM w WHERE pending_batch_id IS NOT NULL
   AND NOT (next_pb IS NULL AND next_pv IS NULL AND next_value IS NOT DISTINCT FROM pending_value
            AND NOT still_pending)),
landed AS (
  SELECT 'customers' AS tbl, source_system, batch_id, count(*) AS n FROM raw_customers GROUP BY ALL
  UNION ALL SELECT 'wallet_accounts', source_system, batch_id, count(*) FROM raw_wallets GROUP BY ALL
  UNION ALL SELECT 'transactions', source_system, batch_id, count(*) FROM raw_transactions GROUP BY ALL)
SELECT s.key, s.pending_batch_id, s.pending_value, s.still_pending, coalesce(l.n, 0) AS rows_to_remove
FROM stopped s LEFT JOIN landed l ON l.tbl = s.tbl AND l.source_system = s.src AND l.batch_id = s.pending_batch_id
"""

# Batch health per run and table from the run log, reconciliation and quarantine summary, in SQL.
BATCH_HEALTH_SQL = f"""
WITH p AS (SELECT * FROM run_log WHERE stage = 'ingestion' AND table_name IS NOT NULL),
r AS ({RECONCILIATION_SQL}),
q AS ({QUARANTINE_SUMMARY_SQL}),
pr AS (
  SELECT coalesce(p.run_id, r.run_id) AS run_id, coalesce(p.table_name, r.table_name) AS table_name,
         p.pipeline_name, p.status AS pipeline_status, p.started_at, p.ended_at, p.duration_seconds,
         p.error_message AS pipeline_error_message, r.source_system, r.extracted_count, r.written_count,
         r.unexplained_gap, r.matched AS reconciliation_matched, r.checked_at AS reconciled_at,
         r.quarantined_count AS r_quarantined
  FROM p FULL OUTER JOIN r ON p.run_id = r.run_id AND p.table_name = r.table_name)
SELECT coalesce(pr.run_id, q.run_id) AS run_id, coalesce(pr.table_name, q.table_name) AS table_name,
       pipeline_name, pipeline_status, started_at, ended_at, duration_seconds, pipeline_error_message,
       source_system, extracted_count, written_count, unexplained_gap, reconciliation_matched, reconciled_at,
       coalesce(q.quarantined_row_count, r_quarantined, 0) AS quarantined_row_count, q.last_quarantined_at,
       CASE WHEN pipeline_status = 'failed' THEN 'pipeline_failed'
            WHEN reconciliation_matched = false THEN 'reconciliation_mismatch'
            WHEN q.quarantined_row_count > 0 THEN 'quarantined_rows_present'
            WHEN pipeline_status = 'success' AND reconciliation_matched THEN 'clean'
            ELSE 'incomplete_data' END AS batch_health_status
FROM pr FULL OUTER JOIN q ON pr.run_id = q.run_id AND pr.table_name = q.table_name
"""

# Health rows per status, in SQL.
HEALTH_STATUS_SQL = f"""
SELECT batch_health_status, count(*) AS row_count FROM ({BATCH_HEALTH_SQL}) GROUP BY batch_health_status
"""


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return observe.reconcile(Warehouse(spark, root).raw("load_counts"))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return observe.quarantine_summary(Warehouse(spark, root).raw("quarantine_log"))


def batch_health(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return observe.batch_health(
        wh.raw("run_log"),
        observe.reconcile(wh.raw("load_counts")),
        observe.quarantine_summary(wh.raw("quarantine_log")),
    )


def health_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return batch_health(spark, root).groupBy("batch_health_status").agg(F.count(F.lit(1)).alias("row_count"))


def stage_rollup(spark: SparkSession, root: str) -> DataFrame:
    return observe.stage_rollup(Warehouse(spark, root).raw("stage_results"))


def stage_detail(spark: SparkSession, root: str) -> DataFrame:
    return observe.stage_detail(Warehouse(spark, root).raw("stage_results"))


def stage_metrics(spark: SparkSession, root: str) -> DataFrame:
    return observe.stage_metrics(Warehouse(spark, root).raw("stage_results"))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log with stage metrics appended, in the 13-column shape."""
    wh = Warehouse(spark, root)
    return observe.to_run_log(wh.raw("run_log")).unionByName(observe.stage_metrics(wh.raw("stage_results")))


def watermark_state_now(spark: SparkSession, root: str) -> DataFrame:
    return watermark_state(Warehouse(spark, root).raw("watermark_log"))


def pending_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Loads that began and never committed, with how many landed rows must be removed."""
    wh = Warehouse(spark, root)
    stopped = stopped_loads(wh.raw("watermark_log"))
    source = F.regexp_extract("key", r"/([^.]*)\.", 1)
    table = F.regexp_extract("key", r"/[^.]*\.(.*)$", 1)
    stopped = stopped.withColumn("_source", source).withColumn("_table", table)
    counts = None
    for name, raw in KEY_TABLES.items():
        c = wh.raw(raw).groupBy("source_system", "batch_id").agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(name).alias("_table"), F.col("source_system").alias("_source"),
            F.col("batch_id").alias("pending_batch_id"), "_n",
        )
        counts = c if counts is None else counts.unionByName(c)
    j = stopped.join(counts, ["_table", "_source", "pending_batch_id"], "left")
    return j.select(
        "key", "pending_batch_id", "pending_value", "still_pending",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows_to_remove"),
    )
