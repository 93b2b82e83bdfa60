"""One table of windows for a lookup that leads through another one.

A transaction reaches its customer through the wallet version in force.  Instead of
two lookups per transaction, the windows of wallets and of their owners are cut into
intervals in which neither changes, each carrying both keys, and looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chained_windows(outer: DataFrame, inner: DataFrame, key: str, via: str) -> DataFrame:
    """Intervals of ``outer`` windows cut wherever the ``inner`` version they lead to changes.

    Both have valid_from and valid_to (not NULL) and do not overlap within a key.  ``key``
    identifies rows of ``outer``, whose column ``via`` names the key of ``inner``.  Returns
    key, valid_from, valid_to, and the structs ``outer`` and ``inner`` (NULL where no inner
    version is in force).  The inner side is joined once per stretch of time in which
    ``via`` stays the same, not per outer version, so every pair makes an interval.
    """
    # A window that ends as it starts comes before the one that replaces it.
    per_key = Window.partitionBy(key).orderBy("valid_from", "valid_to")
    before = F.lag(F.struct(via)).over(per_key)
    turns = outer.where(F.col(key).isNotNull()).select(
        key, via, "valid_from", "valid_to", (~before.eqNullSafe(F.struct(via))).alias("_new")
    )
    # A stretch lasts until the next one starts; what falls into a gap before that is left out at the end.
    stretches = turns.where("_new").select(
        key, via, F.col("valid_from").alias("_from"), F.lead("valid_from").over(per_key).alias("_to")
    )
    versions = inner.select(F.col(via).alias("_via"), F.struct(*inner.columns).alias("_inner"))
    until_next = F.col("_to").isNull() | (F.col("_inner.valid_from") < F.col("_to"))
    overlap = until_next & (F.col("_inner.valid_to") > F.col("_from"))
    met = stretches.join(versions, (F.col(via) == F.col("_via")) & overlap)
    start = F.struct(F.greatest("_from", "_inner.valid_from").alias("at"), F.col("_inner").alias("inner"))
    end = F.struct(F.col("_inner.valid_to").alias("at"), F.lit(None).cast(versions.schema["_inner"].dataType).alias("inner"))
    cuts = met.select(key, F.explode(F.array(start, end)).alias("_cut"), "_to").where("_to IS NULL OR _cut.at < _to")
    points = outer.where(F.col(key).isNotNull()).select(
        key, F.col("valid_from").alias("_at"), F.struct(*outer.columns).alias("outer")
    ).unionByName(cuts.select(key, F.col("_cut.at").alias("_at"), F.col("_cut.inner").alias("inner")), allowMissingColumns=True)
    points = points.groupBy(key, "_at").agg(F.max("outer").alias("outer"), F.max("inner").alias("inner"))
    in_order = Window.partitionBy(key).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    carried = points.withColumnRenamed("_at", "valid_from").select(
        key,
        "valid_from",
        F.lead("valid_from").over(in_order).alias("_next"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("outer", "inner")],
    )
    in_force = (F.col(f"inner.{via}") == F.col(f"outer.{via}")) & (F.col("valid_from") < F.col("inner.valid_to"))
    return carried.where(F.col("valid_from") < F.col("outer.valid_to")).select(
        key,
        "valid_from",
        F.least("_next", "outer.valid_to").alias("valid_to"),
        "outer",
        F.when(in_force, F.col("inner")).alias("inner"),
    )
