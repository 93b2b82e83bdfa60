"""The scheduled daily run: ingest, build silver, histories, gold and marts, check, and log.

Each stage publishes its tables under fixed names, in place of the day before's, and adds
one run-log row with its outcome, timing and row count.  Later stages read what earlier ones
published.  Checks of single rows are counted during these writes; the test stage adds the
others, over the published tables.  A failed stage is logged and stops the run, so later
stages never build on a broken layer.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import ingest
from ledgerloom.jobs.context import Warehouse
from ledgerloom.jobs.quality import SILVER_KEYS, declared_checks, row_rules
from ledgerloom.operators import checks
from ledgerloom.operators.histories import BUCKET, store_history
from ledgerloom.operators.observe import RUN_LOG_COLUMNS, RUN_LOG_TYPES
from ledgerloom.operators.publish import publish_checked
from ledgerloom.plans import gold
from ledgerloom.plans.contracts import DIMENSION_CONTRACTS
from ledgerloom.plans.schema import SOURCES
from ledgerloom.session import checkpoint_dir

PIPELINE = "daily_warehouse_build"
GOLD_CONTRACTS = DIMENSION_CONTRACTS | {"fact_transactions": gold.FACT_SCHEMA}


def daily_build(spark: SparkSession, root: str) -> DataFrame:
    """Run every stage in order over the landed tables and return the run log."""
    checkpoint_dir(spark)
    run_id = f"daily-{uuid.uuid4().hex[:10]}"
    wh = Warehouse(spark, root)
    log: list[tuple] = []
    failures: dict[str, tuple[str, int]] = {}  # severity and number of broken rows per row check

    def publish(schema: str, tables: dict[str, str]) -> int:
        """Publish parts of the warehouse and let it read the published tables from then on."""
        rows = 0
        for part, name in tables.items():
            rules = row_rules(name)
            done = publish_checked(spark, getattr(wh, part), schema, name, rules, GOLD_CONTRACTS.get(name))
            failures.update({r.name: (r.severity, done.broken[r.name]) for r in rules})
            setattr(wh, part, spark.table(done.table))
            rows += done.rows
        return rows

    def stage(name: str, work) -> bool:
        started = dt.datetime.now(dt.timezone.utc)
        t = time.time()
        try:
            rows, passed, failed, warned = work()
            status, err = ("failed" if failed else "success"), None
        except Exception as e:
            rows = passed = failed = warned = None
            status, err = "failed", str(e)
        ended = dt.datetime.now(dt.timezone.utc)
        log.append((run_id, name, PIPELINE, None, status, started, ended, time.time() - t, rows, passed, failed,
                    warned, err))
        return status == "success"

    def ingestion():
        store = ingest.bronze_store(spark)
        errors = ingest.land_tables(spark, root, list(SOURCES), store, run_id)
        if errors:
            raise ingest.TablesFailed(errors)
        landed = ingest.loaded_batches(store, SOURCES).where(F.col("load_id") == run_id)
        return landed.agg(F.coalesce(F.sum("written_count"), F.lit(0))).first()[0], None, None, None

    def silver():
        return publish("silver", {view: view for view in SILVER_KEYS}), None, None, None

    def snapshots():
        rows = 0
        for entity, key in (("customer", "customer_id"), ("wallet", "wallet_id"), ("merchant", "merchant_id")):
            table, part = f"silver.snapshot_{entity}s", f"{entity}_history"
            store_history(spark, table, getattr(wh, part), key)
            setattr(wh, part, spark.table(table).drop(BUCKET))
            rows += spark.table(table).count()
        return rows, None, None, None

    def gold_stage():
        rows = publish("gold", {dim: dim for dim in DIMENSION_CONTRACTS})
        return rows + publish("gold", {"fact": "fact_transactions"}), None, None, None

    def marts():
        daily = gold.mart_daily_transaction_summary(wh.fact, wh.dim_merchant)
        customers = gold.mart_customer_summary(wh.fact, wh.dim_customers)
        n = publish_checked(spark, daily, "gold", "mart_daily_transaction_summary").rows
        return n + publish_checked(spark, customers, "gold", "mart_customer_summary").rows, None, None, None

    def tests():
        others = [c for c in declared_checks(spark, root, wh) if c.name not in failures]
        found = [(r.severity, r.failures) for r in checks.run_suite(spark, others).collect()] + list(failures.values())
        failed = sum(n > 0 and severity == "error" for severity, n in found)
        warned = sum(n > 0 and severity != "error" for severity, n in found)
        return None, len(found) - failed - warned, failed, warned

    for name, work in (("ingestion", ingestion), ("staging", silver), ("snapshot", snapshots),
                       ("gold", gold_stage), ("marts", marts), ("test", tests)):
        if not stage(name, work):
            break
    schema = ", ".join(f"{c} {RUN_LOG_TYPES[c]}" for c in RUN_LOG_COLUMNS)
    return spark.createDataFrame(log, schema)
