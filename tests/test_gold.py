import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.plans import gold, history

D = dt.datetime
FAR = D(9999, 12, 31)


def _windows(spark, rows, key):
    schema = f"scd_id string, {key} string, customer_id string, valid_from timestamp, valid_to timestamp, created_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_wallet_owner_change_sends_earlier_facts_to_old_owner(spark):
    wallets = spark.createDataFrame(
        [("w-v1", "w1", "c_old", D(2024, 1, 5), D(2024, 1, 10), D(2024, 1, 1)),
         ("w-v2", "w1", "c_new", D(2024, 1, 10), None, D(2024, 1, 1))],
        "scd_id string, wallet_id string, customer_id string, valid_from timestamp, valid_to timestamp, "
        "created_at timestamp")
    customers = spark.createDataFrame(
        [("c_old-v1", "c_old", D(2023, 12, 1), None, None), ("c_new-v1", "c_new", D(2023, 12, 1), None, None)],
        "scd_id string, customer_id string, valid_from timestamp, valid_to timestamp, created_at timestamp")
    tx = spark.createDataFrame([("t4", "w1", D(2024, 1, 4)), ("t5", "w1", D(2024, 1, 5)), ("t10", "w1", D(2024, 1, 10)),
                                ("tx", "w_missing", D(2024, 1, 6))],
                               "transaction_id string, wallet_id string, transaction_timestamp timestamp")
    got = gold.resolve_wallet_and_customer(tx, history.wallet_windows(wallets), history.customer_windows(customers))
    res = {r.transaction_id: (r.wallet_sk, r._owner_id, r.customer_sk) for r in got.collect()}
    # the first wallet version is backdated to its creation on Jan 1, so the Jan 4 fact finds it
    assert res["t4"] == ("w-v1", "c_old", "c_old-v1")
    assert res["t5"] == ("w-v1", "c_old", "c_old-v1")
    assert res["t10"] == ("w-v2", "c_new", "c_new-v1")
    assert res["tx"] == (None, None, None)


def test_customer_without_facts_gets_zeros_and_nulls(spark):
    dim = spark.createDataFrame(
        [("c1-v1", "c1", "A", "B", "Low", "Verified", "NG", D(2024, 1, 1), None, True),
         ("c2-v1", "c2", "C", "D", "High", "Pending", "KE", D(2024, 1, 1), None, True)],
        "customer_sk string, customer_id string, first_name string, last_name string, risk_level string, "
        "kyc_status string, country string, valid_from timestamp, valid_to timestamp, is_current boolean")
    fact = spark.createDataFrame(
        [("t1", "c1-v1", D(2024, 1, 2), Decimal("10.00"), True, "Success"),
         ("t2", "c1-v1", D(2024, 1, 3), None, False, "success"),
         ("t3", None, D(2024, 1, 3), Decimal("5.00"), False, "Success")],
        "transaction_id string, customer_sk string, transaction_timestamp timestamp, amount decimal(18,2), "
        "fraud_flag boolean, status string")
    got = {r.customer_id: r for r in gold.mart_customer_summary(fact, dim).collect()}
    c1, c2 = got["c1"], got["c2"]
    assert (c1.lifetime_transaction_count, c1.lifetime_spend, c1.avg_transaction_amount) == (2, Decimal("10.00"),
                                                                                            Decimal("10.000000"))
    assert (c1.fraud_transaction_count, c1.successful_transaction_count) == (1, 1)
    assert (c2.lifetime_transaction_count, c2.lifetime_spend) == (0, Decimal("0.00"))
    assert c2.avg_transaction_amount is None and c2.first_transaction_at is None


def test_daily_mart_groups_null_and_rounds_rate(spark):
    dim = spark.createDataFrame([("m-v1", "Food")], "merchant_sk string, merchant_category string")
    fact = spark.createDataFrame(
        [("m-v1", D(2024, 1, 2, 5), "X", "USD", Decimal("1.00"), Decimal("0.0100"), Decimal("0"), 1, False, "Success"),
         ("m-v1", D(2024, 1, 2, 9), "X", "USD", Decimal("2.00"), Decimal("0.0200"), Decimal("0"), 2, True, "Failed"),
         ("m-v1", D(2024, 1, 2, 9), "X", "USD", None, None, None, None, None, " Success"),
         (None, D(2024, 1, 2, 9), None, None, Decimal("3.00"), Decimal("0.0300"), Decimal("0"), 3, False, "Success")],
        "merchant_sk string, transaction_timestamp timestamp, location_city string, currency string, "
        "amount decimal(18,2), transaction_fee decimal(18,4), cashback decimal(18,4), loyalty_points int, "
        "fraud_flag boolean, status string")
    rows = {(r.merchant_category, r.location_city): r for r in gold.mart_daily_transaction_summary(fact, dim).collect()}
    food = rows[("Food", "X")]
    assert food.transaction_date == D(2024, 1, 2)
    assert (food.transaction_count, food.total_amount, food.fraud_count, food.successful_count) == (3, Decimal("3.00"), 1, 1)
    assert food.success_rate == 0.3333
    assert rows[(None, None)].transaction_count == 1


def test_fact_gathered_by_date_keeps_its_rows(spark):
    digest = F.md5(F.col("id").cast("string"))
    fact = spark.range(50).select(
        "id", digest.alias("wallet_sk"), F.when(F.col("id") % 2 > 0, digest).alias("customer_sk"),
        F.lit(None).cast("string").alias("merchant_sk"), F.date_add(F.lit("2024-01-01"), (F.col("id") % 3).cast("int")).alias("transaction_date"))
    gathered = gold.gathered_by_date(fact)
    assert gathered.schema.names == fact.schema.names
    assert {tuple(r) for r in gathered.collect()} == {tuple(r) for r in fact.collect()}
