import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    cast_decimal,
    normalize_email,
    null_key_reason,
    parse_bool,
    parse_date_multi,
    parse_int,
    parse_timestamp_multi,
    safe_rate,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {typ}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_date_multi(spark):
    got = _one(spark, ["3/7/2024", "2024-03-07", "13/7/2024", "2/30/2024", "2024", None, " 3/7/2024"],
               parse_date_multi)
    d = dt.date(2024, 3, 7)
    assert got == [d, d, None, None, None, None, None]


def test_parse_timestamp_multi(spark):
    got = _one(
        spark,
        ["3/7/2024 9:05", "2024-03-07T09:05:00+08:00", "3/7/2024 9:05:11", "N/A", "2024-03-07 09:05:00.123456",
         "2024-03-07T09:05:00Z", "2024-03-07", None],
        parse_timestamp_multi,
    )
    assert got[0] == dt.datetime(2024, 3, 7, 9, 5)
    assert got[1] == dt.datetime(2024, 3, 7, 1, 5)
    assert got[2] is None and got[3] is None
    assert got[4] == dt.datetime(2024, 3, 7, 9, 5, 0, 123456)
    assert got[5] == dt.datetime(2024, 3, 7, 9, 5)
    assert got[6] is None and got[7] is None


def test_normalize_email_keeps_tabs_and_is_idempotent(spark):
    got = _one(spark, ["  Alice@Example.COM ", "\tBob@x.org", "ÉMILE@x.fr"], normalize_email)
    assert got == ["alice@example.com", "\tbob@x.org", "émile@x.fr"]
    again = _one(spark, got, normalize_email)
    assert again == got


def test_cast_decimal_rounds_half_up_and_nulls_bad_text(spark):
    got = _one(spark, ["12.345", "4.5", "abc", None, "12.344"], lambda c: cast_decimal(c, 18, 2))
    assert got == [Decimal("12.35"), Decimal("4.50"), None, None, Decimal("12.34")]
    rating = _one(spark, ["4.5", "12.5"], lambda c: cast_decimal(c, 3, 2))
    assert rating == [Decimal("4.50"), None]


def test_parse_bool_and_int(spark):
    got = _one(spark, ["true", " True ", "1", "yes", "N", "0", "false", "unknown", None], parse_bool)
    assert got == [True, True, True, True, False, False, False, None, None]
    ints = _one(spark, ["7", "x", "99999999999", None], parse_int)
    assert ints == [7, None, None, None]


def test_null_key_reason_in_declared_order(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None)], "transaction_id string, wallet_id string")
    got = [r[0] for r in df.select(null_key_reason(["transaction_id", "wallet_id"])).collect()]
    assert got == [
        None,
        "null natural key column(s): transaction_id",
        "null natural key column(s): wallet_id",
        "null natural key column(s): transaction_id, wallet_id",
    ]


def test_safe_rate_rounds_half_up_and_handles_zero(spark):
    df = spark.createDataFrame([(3, 20000), (1, 3), (0, 0), (11, 222), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(safe_rate("a", "b")).collect()]
    # 11/222 = 0.049549...: rounding through six places first would give 0.0496
    assert got == [0.0002, 0.3333, None, 0.0495, 0.6667]
