"""Jobs that write warehouse tables: merges, partitioned writes, publishing, compaction.

Each job writes into catalog tables of its own (unique names in the session's
warehouse) and returns what it reads back, so the result shows the table as
readers see it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import day_date, pack_digests, unpack_digests
from ledgerloom.jobs import sql_fragments as sqlf
from ledgerloom.jobs.context import Warehouse
from ledgerloom.operators import checks
from ledgerloom.operators.bronze import append_batch, rollback_batch
from ledgerloom.operators.group_loads import BronzeStore, load_batches
from ledgerloom.operators.layout import zorder_rewrite
from ledgerloom.operators.merge_index import MergeIndex
from ledgerloom.operators.publish import publish_table
from ledgerloom.operators.lookback import lookback_slice
from ledgerloom.operators.upsert import upsert_table
from ledgerloom.plans.gold import VERSION_KEYS, gathered_by_date
from ledgerloom.plans.schema import LINEAGE, TRANSACTION_COLUMNS
from ledgerloom.session import checkpoint_dir

UTC = dt.timezone.utc
FACT_CUT = dt.datetime(2024, 3, 1, tzinfo=UTC)
MERGE_CUT = dt.datetime(2024, 2, 15, tzinfo=UTC)


# Merging later batches into the earlier table gives silver over all rows, in SQL.
MERGE_UPSERT_SQL = f"""SELECT transaction_id, transaction_timestamp, amount, status, _ingested_at, batch_id
FROM ({sqlf.stg_transactions()})"""
MERGE_NEW_COLUMNS_SQL = f"""
SELECT t.transaction_id, t.transaction_timestamp, t.amount, t.status, s.location_city
FROM ({sqlf.stg_transactions()}) t
LEFT JOIN ({sqlf.stg_transactions("(SELECT * FROM raw_transactions WHERE _ingested_at >= TIMESTAMPTZ '2024-02-15 00:00:00+00')")}) s
  ON s.transaction_id = t.transaction_id
"""
PARTITIONED_FACT_SQL = f"SELECT transaction_id, transaction_date, amount, status FROM ({sqlf.fact()})"
BRONZE_TRANSACTIONS_SQL = """SELECT transaction_id, wallet_id, merchant_id, payment_method_id, device_id,
       transaction_timestamp, amount, transaction_fee, cashback, loyalty_points, status, transaction_type,
       location_city, currency, fraud_flag, _ingested_at, source_system, batch_id FROM raw_transactions"""
ROLLED_BACK_TRANSACTIONS_SQL = f"""{BRONZE_TRANSACTIONS_SQL}
WHERE batch_id IS DISTINCT FROM (
  SELECT batch_id FROM raw_transactions WHERE NOT starts_with(batch_id, 'backfill-')
  GROUP BY batch_id ORDER BY min(_ingested_at), batch_id LIMIT 1)"""


_CUT = "(SELECT * FROM {t} WHERE _ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00')"


def _fact_before_cut() -> str:
    return sqlf.fact(
        stg_sql=sqlf.stg_transactions(_CUT.format(t="raw_transactions")),
        wallets=sqlf.timestamp_snapshot(sqlf.typed_wallets(_CUT.format(t="raw_wallets")), _CUT.format(t="raw_wallets"),
                                        "wallet_id", sqlf.WALLET_ATTRS, sqlf.WALLET_TIES),
        customers=sqlf.timestamp_snapshot(sqlf.typed_customers(_CUT.format(t="raw_customers")),
                                          _CUT.format(t="raw_customers"), "customer_id", sqlf.CUSTOMER_ATTRS,
                                          sqlf.CUSTOMER_TIES),
        merchants=sqlf.snapshot_merchants(_CUT.format(t="raw_merchants")),
        devices=sqlf.stg_simple(_CUT.format(t="raw_devices"), "device_id", ["device_type", "operating_system"]),
        methods=sqlf.stg_simple(_CUT.format(t="raw_payment_methods"), "payment_method_id",
                                ["payment_method", "provider"]),
    )


# The fact at the cut merged with a three-day lookback slice resolved today, in SQL.
INCREMENTAL_FACT_SQL = f"""
WITH target AS ({_fact_before_cut()}),
bound AS (SELECT coalesce(max(transaction_timestamp), TIMESTAMP '1900-01-01') - INTERVAL 3 DAY AS b FROM target),
slice AS (SELECT f.* FROM ({sqlf.fact()}) f, bound WHERE f.transaction_timestamp >= bound.b)
SELECT * FROM target WHERE transaction_id NOT IN (SELECT transaction_id FROM slice)
UNION ALL SELECT * FROM slice
"""
FACT_ROW_COUNT_PARITY_SQL = f"""
SELECT * FROM (
  SELECT (SELECT count(*) FROM ({INCREMENTAL_FACT_SQL})) AS fact_row_count,
         (SELECT count(DISTINCT transaction_id) FROM raw_transactions) AS staging_row_count)
WHERE fact_row_count <> staging_row_count
"""


# Compaction moves rows without changing them: row counts before and after, in SQL.
COMPACT_GOLD_SQL = f"""
SELECT 'fact_transactions' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM ({sqlf.fact()})
UNION ALL SELECT 'dim_customers', count(*), count(*) FROM ({sqlf.snapshot_customers()})
UNION ALL SELECT 'dim_wallet', count(*), count(*) FROM ({sqlf.snapshot_wallets()})
UNION ALL SELECT 'dim_merchant', count(*), count(*) FROM ({sqlf.snapshot_merchants()})
"""


def _table(spark: SparkSession, db: str, name: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return f"{db}.{name}_{uuid.uuid4().hex[:10]}"


def _create_partitioned(spark: SparkSession, table: str, df: DataFrame, partition_col: str) -> None:
    cols = [c for c in df.columns if c != partition_col] + [partition_col]
    df.select(*cols).write.mode("overwrite").partitionBy(partition_col).saveAsTable(table)


def _transaction_index(spark: SparkSession, table: str) -> MergeIndex:
    """A new index of the dates under which a table keeps each transaction."""
    index = MergeIndex(spark, f"{table}_dates", ["transaction_id"], "transaction_date")
    index.build(table)
    return index


def incremental_fact(spark: SparkSession, root: str) -> DataFrame:
    """Merge a three-day lookback slice into the fact as it stood at the cut.

    The fact before the cut is written partitioned by date; the slice
    (staged rows at or after its newest time minus three days, resolved
    against today's dimensions) replaces matched ids and adds new ones,
    rewriting only the touched date partitions.
    """
    checkpoint_dir(spark)
    before = Warehouse(spark, root, ingested_before=FACT_CUT).fact
    table = _table(spark, "gold", "fact_transactions")
    _create_partitioned(spark, table, before, "transaction_date")
    now = Warehouse(spark, root)
    fact_now = spark.table(table)
    slice_rows = now.fact_for(lookback_slice(now.stg_transactions, fact_now, "transaction_timestamp"))
    upsert_table(spark, table, slice_rows, ["transaction_id"], "transaction_date", _transaction_index(spark, table))
    from ledgerloom.plans.gold import FACT_COLUMNS

    return spark.table(table).select(*FACT_COLUMNS)


def fact_row_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows after the incremental merge against distinct staged ids."""
    fact = incremental_fact(spark, root)
    return checks.row_count_parity(fact, Warehouse(spark, root).landed_transaction_ids, "transaction_id")


_MERGE_COLS = ("transaction_id", "transaction_timestamp", "amount", "status", "_ingested_at", "batch_id")


def _merge_demo(spark: SparkSession, root: str, target_cols, source_cols) -> str:
    checkpoint_dir(spark)
    target = Warehouse(spark, root, ingested_before=MERGE_CUT).stg_transactions
    source = Warehouse(spark, root, ingested_from=MERGE_CUT).stg_transactions
    table = _table(spark, "silver", "transactions_merged")
    day = day_date("transaction_timestamp")
    _create_partitioned(spark, table, target.select(*target_cols).withColumn("transaction_date", day), "transaction_date")
    src = source.select(*source_cols).withColumn("transaction_date", day)
    upsert_table(spark, table, src, ["transaction_id"], "transaction_date", _transaction_index(spark, table))
    return table


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Later batches merged into the earlier table by transaction id."""
    table = _merge_demo(spark, root, _MERGE_COLS, _MERGE_COLS)
    return spark.table(table).select(*_MERGE_COLS)


_NARROW = ("transaction_id", "transaction_timestamp", "amount", "status")


def merge_new_columns(spark: SparkSession, root: str) -> DataFrame:
    """Merge whose source carries ``location_city`` the target lacks; old rows read NULL."""
    table = _merge_demo(spark, root, _NARROW, (*_NARROW, "location_city"))
    return spark.table(table).select(*_NARROW, "location_city")


def stored_fact(spark: SparkSession, root: str) -> str:
    """Name of a new table with the fact, one folder per transaction date; busy dates are written by several tasks."""
    table = _table(spark, "gold", "fact_transactions")
    gathered_by_date(Warehouse(spark, root).fact).write.partitionBy("transaction_date").saveAsTable(table)
    return table


def partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact written with one folder per transaction date, read back."""
    return spark.table(stored_fact(spark, root)).select("transaction_id", "transaction_date", "amount", "status")


def publish_silver_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Publish stg_merchants as silver.stg_merchants, replacing previous content atomically."""
    table = publish_table(spark, Warehouse(spark, root).stg_merchants, "silver", "stg_merchants")
    return spark.table(table)


def _raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).raw("raw_transactions").select(*TRANSACTION_COLUMNS, *LINEAGE)


def bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Land every transaction batch into a new bronze table partitioned by source and batch.

    All rows are kept, also those without an id.  The reconciliation log beside the table
    holds each batch's row count.
    """
    store, landed = BronzeStore(spark, _table(spark, "bronze", "append")), _raw_transactions(spark, root)
    load_batches(store, landed, "transactions", None, "all")
    if not spark.catalog.tableExists(store.rows("transactions")):  # nothing has landed
        return landed
    return spark.table(store.rows("transactions")).select(*TRANSACTION_COLUMNS, *LINEAGE)


def rolled_back_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Bronze transactions after removing the earliest scheduled (non-backfill) batch."""
    raw = _raw_transactions(spark, root)
    first = (
        raw.where(~F.col("batch_id").startswith("backfill-"))
        .groupBy("batch_id")
        .agg(F.min("_ingested_at").alias("t"))
        .orderBy("t", "batch_id")
        .limit(1)
        .collect()
    )
    table = _table(spark, "bronze", "transactions")
    append_batch(spark, table, raw, count=False)
    if first:
        rollback_batch(spark, table, first[0]["batch_id"])
    return spark.table(table).select(*TRANSACTION_COLUMNS, *LINEAGE)


def compact_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the fact and type 2 dimensions clustered on their lookup keys."""
    wh = Warehouse(spark, root)
    plan = {
        "fact_transactions": (wh.fact, ["transaction_id", "customer_sk", "merchant_sk"], VERSION_KEYS),
        "dim_customers": (wh.dim_customers, ["customer_id"], ["customer_sk"]),
        "dim_wallet": (wh.dim_wallet, ["wallet_id"], ["wallet_sk"]),
        "dim_merchant": (wh.dim_merchant, ["merchant_id"], ["merchant_sk"]),
    }
    rows = []
    for name, (df, cols, digests) in plan.items():
        table = _table(spark, "gold", name)
        df.write.saveAsTable(table)
        before = spark.table(table).count()
        rewritten = _table(spark, "gold", name + "_compacted")
        zorder_rewrite(spark.table(table), cols, digests=digests).write.saveAsTable(rewritten)
        after = spark.table(rewritten).count()
        rows.append((name, before, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def incremental_fact_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the daily lookback-and-merge over every landing run; returns the final fact."""
    from ledgerloom.plans.gold import FACT_COLUMNS

    return spark.table(replayed_fact_table(spark, root)).select(*FACT_COLUMNS)


def replayed_fact_table(spark: SparkSession, root: str) -> str:
    """Name of a table with the fact that the daily refreshes leave, partitioned by transaction date.

    See ``ledgerloom.plans.replay`` for the two phases of the replay.
    """
    from ledgerloom.operators.dedup import latest_per_key
    from ledgerloom.operators.scd2 import RUN_DAY, check_history, run_times, timestamp_history
    from ledgerloom.plans import history, replay, silver
    from ledgerloom.plans.gold import FACT_COLUMNS, FACT_SCHEMA

    checkpoint_dir(spark)
    wh = Warehouse(spark, root)
    raw_tx = wh.raw("raw_transactions")
    runs = F.broadcast(replay.numbered_runs(raw_tx))
    run_count = runs.count()
    typed = silver.type_transactions(raw_tx).where(F.col("transaction_id").isNotNull())
    typed = typed.withColumn(RUN_DAY, F.to_date("_ingested_at")).join(runs.select(RUN_DAY, "_seq"), RUN_DAY)
    # Bucketed by id, the states are shuffled once however often the replay goes through them.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    typed = typed.drop(RUN_DAY).repartition(buckets, "transaction_id")
    states = latest_per_key(typed, ["transaction_id", "_seq"], ["_ingested_at"], drop_null_keys=False)
    states_table = _table(spark, "silver", "replay_states")
    states.drop(*LINEAGE).write.bucketBy(buckets, "transaction_id").saveAsTable(states_table)
    last = replay.last_writes(spark, spark.table(states_table), run_count, "transaction_timestamp")
    cut_of_run = runs.select(F.col("_seq").alias("_last_run"), F.col("_run_at").alias("_cut"))
    rows = last.join(cut_of_run, "_last_run")

    raw_w, raw_c, raw_m = wh.raw("raw_wallets"), wh.raw("raw_customers"), wh.raw("raw_merchants")
    cuts = rows.select("_cut").distinct()
    partial = None
    for landed in (raw_w, raw_c, raw_m, wh.raw("raw_devices"), wh.raw("raw_payment_methods")):
        p = replay.partial_day_cuts(landed, cuts)
        partial = p if partial is None else partial.unionByName(p)
    partial_cuts = [r[0] for r in partial.distinct().collect()]

    wallets = replay.visible_versions(
        timestamp_history(silver.type_wallets(raw_w), "wallet_id", history.WALLET_ATTRS, keep_open_day=True),
        "wallet_id", run_times(raw_w))
    customers = replay.visible_versions(
        timestamp_history(silver.type_customers(raw_c), "customer_id", history.CUSTOMER_ATTRS, keep_open_day=True),
        "customer_id", run_times(raw_c))
    typed_m = silver.type_merchants(raw_m).withColumn("joined_date", F.col("joined_date").cast("timestamp"))
    merchants = replay.visible_versions(
        check_history(typed_m, "merchant_id", history.MERCHANT_TRACKED, (*history.MERCHANT_TRACKED, "joined_date"),
                      keep_open_day=True),
        "merchant_id", run_times(raw_m))

    wallets, customers, merchants = (pack_digests(v, ["scd_id"]) for v in (wallets, customers, merchants))
    exact = rows.where(~F.col("_cut").isin(*partial_cuts)) if partial_cuts else rows
    f = replay.join_as_of_cut(exact, merchants, "merchant_id", "merchant_id", "transaction_timestamp", "_cut",
                              {"scd_id": "merchant_sk"}, backdate=False)
    f = replay.join_as_of_cut(f, wallets, "wallet_id", "wallet_id", "transaction_timestamp", "_cut",
                              {"scd_id": "wallet_sk", "customer_id": "_owner_id"}, backdate=True)
    f = replay.join_as_of_cut(f, customers, "_owner_id", "customer_id", "transaction_timestamp", "_cut",
                              {"scd_id": "customer_sk"}, backdate=True)
    for key, sk, landed in (("device_id", "device_sk", wh.raw("raw_devices")),
                            ("payment_method_id", "payment_method_sk", wh.raw("raw_payment_methods"))):
        seen = replay.first_seen(landed, key).withColumnRenamed(key, "_seen_key")
        f = f.join(seen, (F.col(key) == F.col("_seen_key")) & (F.col("_first_seen") <= F.col("_cut")), "left")
        f = f.withColumn(sk, F.col("_seen_key")).drop("_seen_key", "_first_seen")
    f = unpack_digests(f, VERSION_KEYS).withColumn("transaction_date", F.to_date("transaction_timestamp"))
    out = f.select(*[F.col(c).cast(FACT_SCHEMA[c].dataType) for c in FACT_COLUMNS])
    for cut in partial_cuts:
        ids = rows.where(F.col("_cut") == F.lit(cut)).drop("_state_seq", "_last_run", "_cut")
        at_cut = Warehouse(spark, root, ingested_until=cut)
        out = out.unionByName(at_cut.fact_for(ids))
    table = _table(spark, "gold", "fact_replayed")
    gathered_by_date(out).write.partitionBy("transaction_date").saveAsTable(table)
    spark.sql(f"DROP TABLE {states_table}")
    return table
