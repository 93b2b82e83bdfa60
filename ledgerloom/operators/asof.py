"""Point-in-time (as-of) join of events to half-open version windows.

An event at time ``t`` for key ``k`` takes the version of ``k`` with
``valid_from <= t < valid_to`` (NULL ``valid_to`` = no end); events without a
version keep their row with NULL version columns.

A plain ``key = key AND t BETWEEN ...`` join compares every event of a key
with every version of that key, which is quadratic for a hot key (a wallet
with a large share of the events and thousands of versions).  Here the versions
of a key are first packed, in time order, into runs of up to 16, so an event is
compared with its key's runs and then with the versions of one run.

Events are shuffled once, by key; nothing is derived from them.  Adaptive
execution splits the events of a hot key over several tasks, or joins by
broadcast when the packed versions are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_LENGTH = 16


def version_runs(versions: DataFrame) -> DataFrame:
    """Versions (``_k``, ``_vf``, ``_vt`` and others) packed into runs that follow each other in time.

    A run reaches from its first version's start to the next run's (``_until``, NULL for the last).
    One pass over each key's versions in time order makes the runs, so a task sorts them once at
    most, and not at all if they come in this order.
    """
    # No time lies in a version that ends as it starts; without those, starts differ within a key.
    versions = versions.where(F.col("_vt").isNull() | (F.col("_vf") < F.col("_vt")))
    in_order = Window.partitionBy("_k").orderBy("_vf")
    version = F.struct(*[c for c in versions.columns if c != "_k"])
    runs = versions.select("_k", "_vf", version.alias("_version")).select(
        "_k",
        F.col("_vf").alias("_from"),
        F.collect_list("_version").over(in_order.rowsBetween(0, RUN_LENGTH - 1)).alias("_versions"),
        F.lead("_vf", RUN_LENGTH).over(in_order).alias("_until"),
        F.row_number().over(in_order).alias("_number"),
    )
    return runs.where(F.col("_number") % RUN_LENGTH == 1).drop("_number")


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    event_key: str,
    event_time: str,
    version_key: str,
    payload: Mapping[str, str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left as-of join; ``payload`` maps version columns to output names.

    Versions of one key must not overlap (histories guarantee it), so each
    event row matches at most one version and the row count is preserved.
    """
    versions = versions.where(F.col(version_key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(version_key).alias("_k"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(src).alias(f"_p{i}") for i, src in enumerate(payload)],
    )
    t = F.col(event_time)
    # With the hash as a second key the runs are shuffled like the events, which splitting a hot key requires.
    runs = version_runs(versions).withColumn("_hash", F.xxhash64("_k"))
    same_run = (
        (F.col(event_key) == F.col("_k"))
        & (F.xxhash64(event_key) == F.col("_hash"))
        & (F.col("_from") <= t)
        & (F.col("_until").isNull() | (t < F.col("_until")))
    )
    in_force = F.filter("_versions", lambda v: (v["_vf"] <= t) & (v["_vt"].isNull() | (t < v["_vt"])))
    found = events.join(runs, same_run, "left").withColumn("_found", F.get(in_force, F.lit(0)))
    found = found.withColumns({out: F.col(f"_found._p{i}") for i, out in enumerate(payload.values())})
    return found.drop(*runs.columns, "_found")
