"""Type 2 (SCD2) histories: half-open validity windows per natural key.

Two ways to build the same history:

* ``snapshot_step`` merges one run's source into an existing history (the
  daily job): a full outer join of the source with the open versions.
* ``timestamp_history`` / ``check_history`` / ``presence_history`` replay every
  daily run of a landed table at once.  Run ``d``'s source is the silver view
  over rows ingested up to that run, so the source state of a key only changes
  on days where the key has landed rows.  The replay therefore reduces the
  landed rows to one candidate per (key, run day) with a grouped top-1, and
  compares consecutive candidates of a key with ``lag``.  Per-key windows then
  hold at most one row per run day, however hot the key is.

Versions carry ``valid_from``, ``valid_to`` (NULL while open) and ``scd_id``,
a digest of key and start that is stable across reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import close_open_interval, scd_version_key
from ledgerloom.operators.dedup import latest_per_key

RUN_DAY = "_run_day"


def run_times(landed: DataFrame, ingested_col: str = "_ingested_at") -> DataFrame:
    """One row per UTC run day: ``_run_day`` and its run time ``_run_at`` (latest landing)."""
    return landed.groupBy(F.to_date(ingested_col).alias(RUN_DAY)).agg(F.max(ingested_col).alias("_run_at"))


def _with_run_day(df: DataFrame, ingested_col: str) -> DataFrame:
    return df.withColumn(RUN_DAY, F.to_date(ingested_col))


def _finish(versions: DataFrame, key: str, attr_cols: Sequence[str], keep_open_day: bool = False) -> DataFrame:
    # Later runs open later versions, and the rows are still in the order of their runs.
    w = Window.partitionBy(key).orderBy(RUN_DAY)
    extra = [F.col(RUN_DAY).alias("opened_day")] if keep_open_day else []
    return versions.select(
        key,
        *attr_cols,
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        scd_version_key([key], "valid_from").alias("scd_id"),
        *extra,
    )


def timestamp_history(
    typed: DataFrame,
    key: str,
    attr_cols: Sequence[str],
    updated_col: str = "updated_at",
    ingested_col: str = "_ingested_at",
    keep_open_day: bool = False,
) -> DataFrame:
    """Replay daily runs with the timestamp strategy.

    A version opens when a key's newest ``updated_col`` advances past the open
    version's start; it starts at that update time and carries the values of
    the newest row (latest ingested among equal update times) of its opening
    run.  Several changes between runs collapse into the last one.
    """
    rows = _with_run_day(typed.where(F.col(key).isNotNull() & F.col(updated_col).isNotNull()), ingested_col)
    per_day = latest_per_key(rows, [key, RUN_DAY], [updated_col, ingested_col], drop_null_keys=False)
    w = Window.partitionBy(key).orderBy(RUN_DAY).rowsBetween(Window.unboundedPreceding, -1)
    opened = per_day.withColumn("_prev_max", F.max(updated_col).over(w)).where(
        F.col("_prev_max").isNull() | (F.col(updated_col) > F.col("_prev_max"))
    )
    return _finish(opened.withColumn("valid_from", F.col(updated_col)), key, attr_cols, keep_open_day)


def _changed(tracked_cols: Sequence[str], prefix: str = "_prev_") -> Column:
    cond = F.lit(False)
    for c in tracked_cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def check_history(
    typed: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    attr_cols: Sequence[str],
    ingested_col: str = "_ingested_at",
    keep_open_day: bool = False,
) -> DataFrame:
    """Replay daily runs with the check strategy over cumulative sources.

    A key with no version opens one at the run time; a key whose tracked
    columns differ (NULL-safe) from its open version closes it at the run
    time and opens a new one.  Other column changes open nothing.
    """
    rows = _with_run_day(typed.where(F.col(key).isNotNull()), ingested_col)
    per_day = latest_per_key(rows, [key, RUN_DAY], [ingested_col], drop_null_keys=False)
    # One row per UTC day of landing: bounded by the calendar, not the data.
    runs = F.broadcast(run_times(typed, ingested_col))
    w = Window.partitionBy(key).orderBy(RUN_DAY)
    staged = per_day.join(runs, RUN_DAY).select(
        "*", *[F.lag(c).over(w).alias("_prev_" + c) for c in tracked_cols], F.row_number().over(w).alias("_n")
    )
    opened = staged.where((F.col("_n") == 1) | _changed(tracked_cols)).withColumn("valid_from", F.col("_run_at"))
    return _finish(opened, key, attr_cols, keep_open_day)


def presence_history(
    typed: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    attr_cols: Sequence[str],
    ingested_col: str = "_ingested_at",
) -> DataFrame:
    """Check-strategy replay where each run's source is that day's file alone.

    A key absent from a run's file has its open version closed at that run;
    a returning key opens a new version at the run where it reappears.
    """
    runs = run_times(typed, ingested_col)
    # One row per UTC day of landing (bounded by the calendar), so a single
    # ordered window numbers the runs and the table is broadcast.
    runs = F.broadcast(runs.withColumn("_seq", F.row_number().over(Window.orderBy(RUN_DAY))))
    rows = _with_run_day(typed.where(F.col(key).isNotNull()), ingested_col)
    per_day = latest_per_key(rows, [key, RUN_DAY], [ingested_col], drop_null_keys=False).join(runs, RUN_DAY)
    w = Window.partitionBy(key).orderBy("_seq")
    staged = per_day.select(
        "*",
        *[F.lag(c).over(w).alias("_prev_" + c) for c in tracked_cols],
        F.lag("_seq").over(w).alias("_prev_seq"),
    )
    starts = (
        F.col("_prev_seq").isNull() | (F.col("_seq") != F.col("_prev_seq") + 1) | _changed(tracked_cols)
    ).cast("int")
    grouped = staged.withColumn(
        "_version", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = grouped.groupBy(key, "_version").agg(
        F.min_by(F.struct(*attr_cols, F.col("_run_at").alias("valid_from")), F.col("_seq")).alias("_first"),
        F.max("_seq").alias("_last_seq"),
    )
    ends = runs.select((F.col("_seq") - 1).alias("_last_seq"), F.col("_run_at").alias("valid_to"))
    closed = versions.join(F.broadcast(ends), "_last_seq", "left")
    return closed.select(
        key,
        *[F.col("_first." + c).alias(c) for c in attr_cols],
        F.col("_first.valid_from").alias("valid_from"),
        "valid_to",
        scd_version_key([key], "_first.valid_from").alias("scd_id"),
    )


def backdate_first_version(history: DataFrame, key: str, created_col: str = "created_at") -> DataFrame:
    """Windows as fact lookups use them.

    Each key's earliest version starts at ``least(created_at, valid_from)``
    (a NULL creation time changes nothing) and open ends become the far-future
    sentinel.  The key window holds one row per version.
    """
    w = Window.partitionBy(key)
    first = F.col("valid_from") == F.min("valid_from").over(w)
    return history.withColumn(
        "valid_from",
        F.when(first & F.col(created_col).isNotNull(), F.least(created_col, "valid_from")).otherwise(
            F.col("valid_from")
        ),
    ).withColumn("valid_to", close_open_interval("valid_to"))


def snapshot_transitions(
    history: DataFrame,
    source: DataFrame,
    key: str,
    attr_cols: Sequence[str],
    run_ts,
    strategy: str = "timestamp",
    updated_col: str = "updated_at",
    tracked_cols: Sequence[str] = (),
    invalidate_hard_deletes: bool = False,
) -> DataFrame:
    """One row per key that has an open version or a source row, with what one run does to it.

    ``_close_at`` is when the open version ends and ``_open_at`` when a new one starts; both
    are NULL for keys that stay as they are.  See ``snapshot_step`` for the rules.
    """
    run_lit = F.lit(run_ts).cast("timestamp")
    src = source.where(F.col(key).isNotNull())
    if strategy == "timestamp":
        src = src.where(F.col(updated_col).isNotNull())
    open_v = history.where(F.col("valid_to").isNull())
    last_end = history.where(F.col("valid_to").isNotNull()).groupBy(key).agg(F.max("valid_to").alias("_last_end"))

    o = open_v.select(key, *[F.col(c).alias("_o_" + c) for c in [*attr_cols, "valid_from", "scd_id"]])
    s = src.select(key, *[F.col(c).alias("_s_" + c) for c in attr_cols], F.lit(True).alias("_in_src"))
    j = o.join(s, key, "full_outer").join(last_end, key, "left")
    t = F.col("_s_" + updated_col) if strategy == "timestamp" else run_lit
    has_open = F.col("_o_valid_from").isNotNull()
    in_src = F.col("_in_src").isNotNull()
    if strategy == "timestamp":
        changed = t > F.col("_o_valid_from")
    else:
        changed = F.lit(False)
        for c in tracked_cols:
            changed = changed | ~F.col("_s_" + c).eqNullSafe(F.col("_o_" + c))
    return j.withColumns(
        {
            "_close_at": F.when(has_open & in_src & changed, t).when(
                has_open & ~in_src & F.lit(invalidate_hard_deletes), run_lit
            ),
            "_open_at": F.when(in_src & ~has_open, F.greatest(t, F.col("_last_end"))).when(
                in_src & has_open & changed, t
            ),
        }
    )


def snapshot_step(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    attr_cols: Sequence[str],
    run_ts,
    strategy: str = "timestamp",
    updated_col: str = "updated_at",
    tracked_cols: Sequence[str] = (),
    invalidate_hard_deletes: bool = False,
) -> DataFrame:
    """Merge one run's source (one row per key) into a history; rerunning changes nothing.

    Transitions: a new key opens ``[t, NULL)``; a changed key closes its open
    version at ``t`` and opens ``[t, NULL)``; with ``invalidate_hard_deletes`` a
    key missing from the source is closed at ``run_ts``; a returning key opens
    at ``greatest(t, its last end)`` so versions never overlap.  ``t`` is the
    source's ``updated_col`` for the timestamp strategy and ``run_ts`` for check.
    """
    run_lit = F.lit(run_ts).cast("timestamp")
    src = source.where(F.col(key).isNotNull()).select(key, *attr_cols)
    if strategy == "timestamp":
        src = src.where(F.col(updated_col).isNotNull())
    if history is None:
        t = F.col(updated_col) if strategy == "timestamp" else run_lit
        return src.select(key, *attr_cols, t.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")).withColumn(
            "scd_id", scd_version_key([key], "valid_from")
        )
    hist = history.select(key, *attr_cols, "valid_from", "valid_to", "scd_id")
    closed_v = hist.where(F.col("valid_to").isNotNull())
    j = snapshot_transitions(hist, src, key, attr_cols, run_ts, strategy, updated_col, tracked_cols,
                             invalidate_hard_deletes)
    kept_open = j.where(F.col("_o_valid_from").isNotNull()).select(
        key,
        *[F.col("_o_" + c).alias(c) for c in attr_cols],
        F.col("_o_valid_from").alias("valid_from"),
        F.col("_close_at").alias("valid_to"),
        F.col("_o_scd_id").alias("scd_id"),
    )
    opened = j.where(F.col("_open_at").isNotNull()).select(
        key,
        *[F.col("_s_" + c).alias(c) for c in attr_cols],
        F.col("_open_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        scd_version_key([key], "_open_at").alias("scd_id"),
    )
    return closed_v.unionByName(kept_open).unionByName(opened)
