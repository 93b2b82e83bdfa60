"""Keep one row per key: the latest by a list of ordering columns.

Expressed as ``row_number() = 1`` over a key window.  Spark plans this with a
partial top-1 (``WindowGroupLimit``) before the shuffle, so even a key holding a
large share of the rows sends at most one row per map partition to its
reducer.  The remaining columns are appended as tie-breakers so that the
winner among rows tied on the ordering is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Rows of ``df`` that come first per ``keys`` when sorted by ``order_by`` descending.

    NULLs sort last in every ordering column.  With ``drop_null_keys`` rows
    whose key is NULL are removed first.
    """
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    named = {c if isinstance(c, str) else None for c in order_by}
    tie_breakers = [c for c in df.columns if c not in keys and c not in named]
    w = Window.partitionBy(*keys).orderBy(
        *[_desc(c) for c in order_by], *[F.col(c).asc_nulls_first() for c in tie_breakers]
    )
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
