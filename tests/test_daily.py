import os
import shutil

from ledgerloom.jobs.daily import daily_build


def test_failed_stage_is_logged_and_stops_the_run(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(src):
        if name.startswith("raw_") and name != "raw_merchants.parquet":
            path = os.path.join(src, name)
            if os.path.isdir(path):
                shutil.copytree(path, tmp_path / name)
            else:
                shutil.copy(path, tmp_path / name)
    log = daily_build(spark, str(tmp_path)).collect()
    stages = [(r.stage, r.status) for r in log]
    assert stages == [("ingestion", "failed")]
    assert log[0].error_message.startswith("merchants: ") and log[0].rows_processed is None


def test_daily_run_publishes_one_copy_of_each_table(spark, data_dir):
    log = {r.stage: r for r in daily_build(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert list(log) == ["ingestion", "staging", "snapshot", "gold", "marts", "test"]
    assert all(log[s].status == "success" for s in list(log)[:-1])
    names = {t.name for t in spark.catalog.listTables("gold")}
    published = [t for t in names if t in ("dim_customers", "dim_wallet", "dim_merchant", "dim_device",
                                           "dim_payment_method", "fact_transactions")]
    assert len(published) == 6
    assert log["gold"].rows_processed == sum(spark.table(f"gold.{t}").count() for t in published)
    assert log["test"].tests_passed > 20 and log["test"].error_message is None
