"""Behaviour over time: customers who return, money held per day, and features of transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import day_date

HOUR = 3_600_000_000  # in microseconds


def weekly_retention(activity: DataFrame) -> DataFrame:
    """Active customers per week of first activity and week of activity.

    ``activity`` has customer_id and transaction_timestamp.  Each customer is reduced to
    the set of weeks (from Monday, UTC) in which they were active, which is as long as
    the calendar at most; this is the only shuffle of the activity.
    """
    week = F.to_date(F.date_trunc("week", "transaction_timestamp"))
    known = activity.where("customer_id is not null and transaction_timestamp is not null")
    weeks = known.groupBy("customer_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("activity_week"))
    counts = active.groupBy("cohort_week", "activity_week").agg(F.count(F.lit(1)).alias("active_customers"))
    first = F.when(F.col("activity_week") == F.col("cohort_week"), F.col("active_customers"))
    size = F.max(first).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "activity_week", size.alias("cohort_size"), "active_customers")


def daily_balances(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Wallets and money at the end of each day by currency and status, from the wallet history.

    A sweep over changes: a wallet's last version of a day is added on that day and taken
    off again on the day of its next one.  Running sums over these changes give every
    day, so no wallet is repeated for days on which it did not change.
    """
    state = F.struct("currency", "wallet_status", "current_balance")
    day = F.greatest(F.to_date("valid_from"), F.lit(first))
    ends = (
        history.where(F.to_date("valid_from") <= F.lit(last))
        .groupBy("wallet_id", day.alias("day"))
        .agg(F.max_by(state, F.col("valid_from")).alias("state"))
        .withColumn("until", F.lead("day").over(Window.partitionBy("wallet_id").orderBy("day")))
    )
    moves = [F.struct(F.col(c).alias("day"), F.lit(sign).alias("sign")) for c, sign in (("day", 1), ("until", -1))]
    changes = ends.select("state.*", F.explode(F.array(*moves)).alias("move")).where("move.day is not null")
    sign, group = F.col("move.sign"), ["currency", "wallet_status"]
    per_day = changes.groupBy(*group, F.col("move.day").alias("day")).agg(
        F.sum(sign).alias("wallets"),
        F.sum(F.when(F.col("current_balance").isNotNull(), sign).otherwise(0)).alias("valued"),
        F.sum(F.col("current_balance") * sign).alias("balance"),
    )
    order = Window.partitionBy(*group).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = per_day.select(
        *group,
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(order), 1), F.lit(last)).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in ("wallets", "valued", "balance")],
    )
    return held.where("wallets > 0").select(
        F.explode(F.sequence("day", "until")).alias("balance_date"),
        *group,
        F.col("wallets").cast("long").alias("wallet_count"),
        F.when(F.col("valued") > 0, F.col("balance")).cast("decimal(28,2)").alias("total_balance"),
    )


def _first_seen(rows: DataFrame, transactions: DataFrame, key: str) -> DataFrame:
    """Is this the first of the ``transactions`` in which the wallet uses ``key``?  NULL where the key is."""
    used = transactions.where(F.col(key).isNotNull()).groupBy("wallet_id", key)
    first = used.agg(F.min("transaction_timestamp").alias("_first"))
    name, is_new = f"new_{key.removesuffix('_id')}", F.col("_first") == F.col("transaction_timestamp")
    return rows.join(first, ["wallet_id", key], "left").withColumn(name, is_new).drop("_first")


def _window_changes(rows: DataFrame) -> DataFrame:
    """What each row adds to its group's running totals, and when it leaves the hour's or the day's window.

    ``rows`` have the group's ``_day``, which is their own or, if ``_later`` is 1, the next one.
    The change at which a row of the group's own day comes in carries the whole row.
    """
    at, amount = F.unix_micros("transaction_timestamp"), F.coalesce("amount", F.lit(0))
    own_day = F.col("_later") == 0
    leaves_hour = day_date(F.timestamp_micros(at + HOUR)) == F.col("_day")

    def change(when: Column, hour: Column, day: int) -> Column:
        return F.struct(when.alias("_at"), hour.alias("_hour"), F.lit(day).alias("_whole"), (amount * day).alias("_amount"))

    comes = change(at, (own_day | leaves_hour).cast("int"), 1)
    goes = [F.when(leaves_hour, change(at + HOUR, F.lit(-1), 0)), F.when(~own_day, change(at + 24 * HOUR, F.lit(0), -1))]
    return rows.select(
        "wallet_id", "_day", "currency", F.struct(*rows.columns).alias("_row"), F.explode(F.array_compact(F.array(comes, *goes))).alias("_change")
    ).select(
        "wallet_id", "_day", "currency", F.when((F.col("_row._later") == 0) & (F.col("_change._whole") == 1), F.col("_row")).alias("_row"), "_change.*"
    )


def fraud_features(transactions: DataFrame) -> DataFrame:
    """Each staged transaction with what its wallet did strictly before it.

    A wallet with a large share of all transactions is spread over its days: every row
    also joins the next day's group, where it only serves as the past 24 hours.  Counts and
    sums are running totals that rows enter and leave, so their cost does not depend on how
    many transactions a window holds.
    """
    measures = ("amount", "currency", "merchant_id", "device_id", "fraud_flag")
    columns = ("transaction_id", "wallet_id", "transaction_timestamp", *measures)
    rows = transactions.select(*columns)
    timed = F.col("wallet_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    spread = rows.where(timed).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))
    spread = spread.withColumn("_day", F.date_add(day_date("transaction_timestamp"), F.col("_later")))
    # In the next day's group a row only counts, so the rest of it stays behind.
    own = ("transaction_id", "merchant_id", "device_id", "fraud_flag")
    spread = spread.withColumns({c: F.when(F.col("_later") == 0, F.col(c)) for c in own})
    changes = _window_changes(spread.repartition("wallet_id", "_day"))
    group = Window.partitionBy("wallet_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    same_currency = Window.partitionBy("wallet_id", "_day", "currency").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    came = F.when(F.col("_whole") == 1, F.timestamp_micros("_at"))
    recent = changes.select(
        "_row",
        F.max(came).over(group).alias("_recent"),
        *[F.coalesce(F.sum(c).over(group), F.lit(0)).alias(n) for c, n in (("_hour", "count_1h"), ("_whole", "count_24h"))],
        F.coalesce(F.sum("_amount").over(same_currency), F.lit(0)).alias("amount_24h"),
    )
    recent = recent.where("_row is not null").select("_row.*", "_recent", "count_1h", "count_24h", "amount_24h")
    days = rows.where(timed).groupBy("wallet_id", day_date("transaction_timestamp").alias("_day"))
    days = days.agg(F.max("transaction_timestamp").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy("wallet_id").orderBy("_day"))
    days = days.select("wallet_id", "_day", earlier.alias("_earlier"))
    found = recent.join(days, ["wallet_id", "_day"])
    found = found.withColumn("previous_transaction_at", F.coalesce("_recent", "_earlier"))
    found = _first_seen(_first_seen(found, rows.where(timed), "merchant_id"), rows.where(timed), "device_id")
    return found.unionByName(rows.where(~timed), allowMissingColumns=True).select(
        "transaction_id",
        "wallet_id",
        "transaction_timestamp",
        "previous_transaction_at",
        "count_1h",
        "count_24h",
        F.col("amount_24h").cast("decimal(28,2)").alias("amount_24h"),
        "new_merchant",
        "new_device",
        "fraud_flag",
    )
